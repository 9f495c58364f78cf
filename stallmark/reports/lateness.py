"""Late delivery reports by seller, state and product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    grouping_id,
    isnull,
    lit,
)

from stallmark.functions.measures import ratio_of_sums
from stallmark.functions.times import (
    SECONDS_PER_DAY,
    month_start,
    whole_seconds_between,
)
from stallmark.operators.joins import asof_join, lookup_join
from stallmark.operators.ranking import medians
from stallmark.operators.rows import top_n_per_group
from stallmark.operators.sizes import materialize_if_large
from stallmark.operators.skew import find_hot_keys
from stallmark.plans.silver import with_month
from stallmark.schemas import SELLER_MONTH

# Indexed by grouping ID, which encodes whether state and month are rolled up.
ROLLUP_LEVELS = ("state_month", "state", "month", "total")


def order_counts() -> list[Column]:
    """Return aggregate expressions that count all silver orders and those known to be late."""
    return [count("*").alias("orders"), count_if("late").alias("late_orders")]


def _summed_counts() -> list[Column]:
    share = ratio_of_sums("late_orders", "orders").alias("late_share")
    return [
        F.sum("orders").alias("orders"),
        F.sum("late_orders").alias("late_orders"),
        share,
    ]


def late_share(scorecard: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the all-time share of orders delivered late, highest first. Undelivered orders count as not late."""
    return (
        scorecard.groupBy(*group_columns)
        .agg(*_summed_counts())
        .orderBy(desc_nulls_last("late_share"), *group_columns)
    )


def late_share_by_seller(scorecard: DataFrame) -> DataFrame:
    return late_share(scorecard, ["seller_state", "seller_id"])


def late_share_by_state(scorecard: DataFrame) -> DataFrame:
    return late_share(scorecard, ["seller_state"])


def late_share_by_state_at_purchase(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the monthly late share by the seller's state in the master data as of the purchase time."""
    valid_orders = orders.dropna(subset=["order_id", "order_purchase_ts"])
    purchase_counts = valid_orders.groupBy(
        "seller_id", col("order_purchase_ts").alias("at")
    ).agg(*order_counts())
    seller_versions = sellers.groupBy("seller_id", col("_ingested_at").alias("at"))
    state_history = seller_versions.agg(F.min("seller_state").alias("seller_state"))
    hot_keys = find_hot_keys(
        valid_orders.select("seller_id").union(sellers.select("seller_id")),
        ["seller_id"],
    )
    counts_with_state = asof_join(
        purchase_counts, state_history, "seller_id", "at", "seller_state", hot=hot_keys
    )
    return counts_with_state.groupBy(
        "seller_state", month_start("at").alias("month")
    ).agg(*_summed_counts())


def overdue_open_orders(orders: DataFrame, as_of: Column) -> DataFrame:
    """Count undelivered orders past their estimated delivery time, which the scorecard does not count as late."""
    valid_orders = with_month(orders).dropna(subset=["order_id", *SELLER_MONTH])
    is_open = isnull("delivered_at")
    flagged_orders = valid_orders.withColumn(
        "overdue", is_open & (col("estimated_delivery_at") < as_of)
    )
    counts = flagged_orders.groupBy(*SELLER_MONTH).agg(
        *order_counts(),
        count_if(is_open).alias("open_orders"),
        count_if("overdue").alias("overdue_orders")
    )
    return counts.withColumn(
        "late_or_overdue_rate", expr("(late_orders + overdue_orders) / orders")
    )


def late_share_at_usual_promise(orders: DataFrame) -> DataFrame:
    """Return each seller's late share against its own estimates and the marketplace's median promised lead time.

    Lateness is measured against the seller's own estimate, so a slow seller can appear on time by padding it.
    """
    deliveries = materialize_if_large(
        orders.dropna(subset=["order_id", "seller_id"])
        .filter(
            "delivered_at >= order_purchase_ts AND estimated_delivery_at >= order_purchase_ts"
        )
        .select(
            "seller_id",
            "late",
            whole_seconds_between("order_purchase_ts", "estimated_delivery_at").alias(
                "promised"
            ),
            whole_seconds_between("order_purchase_ts", "delivered_at").alias("taken"),
        )
    )
    median_lead_time = medians(deliveries, [], "promised", "usual").scalar()
    flagged_deliveries = deliveries.withColumn("slow", col("taken") > median_lead_time)
    return flagged_deliveries.groupBy("seller_id").agg(
        count("*").alias("deliveries"),
        (avg("promised") / SECONDS_PER_DAY).alias("promised_days"),
        (avg("taken") / SECONDS_PER_DAY).alias("delivery_days"),
        (count_if("late") / count("*")).alias("late_share"),
        (count_if("slow") / count("*")).alias("late_share_at_usual_promise"),
    )


def late_products(items: DataFrame, orders: DataFrame, top: int = 3) -> DataFrame:
    """Return each seller's top products by late order count. An order counts once per product."""
    lines = items.select("order_id", "seller_id", "product_id").dropna(
        subset="product_id"
    )
    order_products = lookup_join(
        lines, orders.select("order_id", "late"), ["order_id"]
    ).distinct()
    product_counts = (
        order_products.groupBy("seller_id", "product_id")
        .agg(*order_counts())
        .filter("late_orders > 0")
    )
    top_products = top_n_per_group(
        product_counts,
        ["seller_id"],
        [desc("late_orders"), "orders", "product_id"],
        top,
    )
    return top_products.selectExpr(
        "seller_id",
        "position",
        "product_id",
        "orders",
        "late_orders",
        "late_orders / orders AS late_share",
    )


def rollup(summary: DataFrame) -> DataFrame:
    """Aggregate the summary by state and month, with subtotals for each and a grand total."""
    level = lit(list(ROLLUP_LEVELS))[grouping_id().cast("int")].alias("level")
    totals = summary.cube("seller_state", "month").agg(
        level,
        count_distinct("seller_id").alias("sellers"),
        F.sum("revenue").alias("revenue"),
        *_summed_counts()
    )
    return totals.select(
        "level",
        "seller_state",
        "month",
        "sellers",
        "orders",
        "revenue",
        "late_orders",
        "late_share",
    )
