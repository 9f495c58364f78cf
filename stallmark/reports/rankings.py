"""Seller revenue rankings, computed without sorting a whole month or all sellers in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, isnotnull, lag, when

from stallmark.functions.measures import ratio_of_sums
from stallmark.functions.money import line_revenue, money_sum
from stallmark.operators.joins import lookup_join
from stallmark.operators.ranking import running_totals, with_rank
from stallmark.schemas import SELLER_MONTH
from stallmark.sources.scratch import materialize

TOP = 10


def monthly_ranks(scorecard: DataFrame) -> DataFrame:
    """Rank sellers by revenue (`rank_now`) within each month of a stored scorecard."""
    revenues = scorecard.select("month", "seller_id", "revenue").dropna(
        subset=SELLER_MONTH
    )
    return with_rank(revenues, ["month"], "revenue", "rank_now")


def rank_movement(ranks: DataFrame, top: int = TOP) -> DataFrame:
    """Return each month's top sellers with their rank in their previous active month, even if outside the top."""
    previous_rank = lag("rank_now").over(
        Window.partitionBy("seller_id").orderBy("month")
    )
    with_previous_rank = ranks.select(
        "month", "seller_id", "revenue", "rank_now", previous_rank.alias("rank_prev")
    )
    return with_previous_rank.filter(col("rank_now") <= top).withColumn(
        "places_gained", expr("rank_prev - rank_now")
    )


def top_sellers(scorecard: DataFrame, top: int = TOP) -> DataFrame:
    """Return each month's top sellers and their rank changes from a stored scorecard. Ties can add extra rows."""
    return rank_movement(monthly_ranks(scorecard), top).orderBy(
        "month", "rank_now", "seller_id"
    )


def revenue_by_punctuality(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each seller's all-time revenue and the portion from orders known to have been delivered on time."""
    on_time_flags = orders.selectExpr(
        "order_id", "delivered_at <= estimated_delivery_at AS on_time"
    )
    priced_lines = lookup_join(
        items.dropna(subset=["quantity", "unit_price"]), on_time_flags, ["order_id"]
    )
    on_time_revenue = money_sum("unit_price", "if(on_time, quantity, 0)")
    return priced_lines.groupBy("seller_id").agg(
        line_revenue().alias("revenue"), on_time_revenue.alias("on_time_revenue")
    )


def reliability_ranking(revenues: DataFrame) -> DataFrame:
    """Rank `revenue_by_punctuality` by total and on-time revenue. A large drop means revenue overrates the seller."""
    seller_revenues = materialize(revenues)
    revenue_ranks = with_rank(seller_revenues, [], "revenue", "revenue_rank")
    on_time_ranks = with_rank(
        seller_revenues, [], "on_time_revenue", "on_time_rank"
    ).select("seller_id", "on_time_rank")
    return revenue_ranks.join(on_time_ranks, "seller_id").withColumn(
        "places_lost", expr("on_time_rank - revenue_rank")
    )


def revenue_concentration(summary: DataFrame, core_percent: int = 80) -> DataFrame:
    """Count the top sellers that earn `core_percent` of monthly revenue and compare their late share with the rest."""
    sellers_with_revenue = summary.filter("revenue > 0").select(
        *SELLER_MONTH, "revenue", "orders", "late_orders"
    )
    cumulative = running_totals(
        sellers_with_revenue, ["month"], [desc("revenue"), "seller_id"], "revenue"
    )
    is_core_seller = col("weight_before") * 100 < col("weight_total") * core_percent

    def compute_late_share(condition):
        is_included = condition & isnotnull("orders") & isnotnull("late_orders")
        return ratio_of_sums(
            when(is_included, col("late_orders")), when(is_included, col("orders"))
        )

    return cumulative.groupBy("month").agg(
        count("*").alias("sellers"),
        F.sum("revenue").alias("revenue"),
        count_if(is_core_seller).alias("core_sellers"),
        compute_late_share(is_core_seller).alias("core_late_share"),
        compute_late_share(~is_core_seller).alias("rest_late_share"),
    )
