"""Reports on the customer impact of late deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    percentile_approx,
    when,
)

from stallmark.functions.measures import distinct_sketch
from stallmark.functions.times import (
    SECONDS_PER_DAY,
    month_start,
    seconds_between,
    whole_seconds_between,
)
from stallmark.operators.joins import lookup_join
from stallmark.operators.rows import top_n_per_group, union_by_name
from stallmark.plans.silver import with_month
from stallmark.schemas import SELLER_MONTH

SCORES = range(1, 6)

# The rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 1000


def join_reviews_to_orders(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Join reviews that have a valid score to their orders."""
    valid_reviews = reviews.filter(col("review_score").isin(*SCORES)).select(
        "order_id", "review_score"
    )
    return lookup_join(valid_reviews, orders, ["order_id"])


def review_scores_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the review score distribution by delivery outcome and days late (rounded up)."""
    outcome = expr(
        """CASE WHEN delivered_at IS NULL THEN 'undelivered' WHEN late IS NULL THEN 'no_estimate'
                WHEN late THEN 'late' ELSE 'on_time' END"""
    )
    delay_seconds = seconds_between("estimated_delivery_at", "delivered_at")
    days_late = (
        when(delay_seconds <= 0, 0)
        .otherwise(ceil(delay_seconds / SECONDS_PER_DAY))
        .cast("int")
    )
    deliveries = orders.select(
        "order_id", outcome.alias("outcome"), days_late.alias("days_late")
    )
    return (
        join_reviews_to_orders(reviews, deliveries)
        .groupBy("outcome", "days_late")
        .agg(
            count("*").alias("reviews"),
            *(
                count_if(col("review_score") == score).alias(f"score_{score}")
                for score in SCORES
            ),
            avg("review_score").alias("avg_review_score"),
        )
    )


def repeat_purchase_after_late(orders: DataFrame, within_days: int = 90) -> DataFrame:
    """Return the repeat purchase rate within `within_days`, by first-order month and whether that order was late.

    Only each customer's first two purchase timestamps are needed, so no task holds a frequent buyer's full history.
    """
    valid_orders = orders.dropna(
        subset=["order_id", "customer_id", "order_purchase_ts"]
    )
    by_purchase_time = valid_orders.groupBy(
        "customer_id", col("order_purchase_ts").alias("at")
    )
    purchases = by_purchase_time.agg(min_by("late", "order_id").alias("late"))
    customers = (
        top_n_per_group(purchases, ["customer_id"], ["at"], 2)
        .groupBy("customer_id")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("next"),
            min_by("late", "at").alias("first_late"),
        )
    )
    gap_seconds = seconds_between("first", "next")
    cohorts = customers.groupBy(
        month_start("first").alias("cohort_month"), "first_late"
    ).agg(
        count("*").alias("customers"),
        count_if(
            (gap_seconds > 0) & (gap_seconds <= within_days * SECONDS_PER_DAY)
        ).alias("returned"),
    )
    return cohorts.withColumn("return_rate", expr("returned / customers"))


def distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate each seller's distinct customers and those with a late order, monthly and all-time (null month).

    The all-time estimate merges the monthly HyperLogLog sketches, so orders are scanned only once.
    """
    valid_orders = with_month(orders).dropna(subset=["order_id", *SELLER_MONTH])
    monthly_sketches = valid_orders.groupBy(*SELLER_MONTH).agg(
        count("*").alias("orders"),
        distinct_sketch(col("customer_id")).alias("customers"),
        distinct_sketch(when(col("late"), col("customer_id"))).alias("late_customers"),
    )
    with_all_time_rows = monthly_sketches.withColumn(
        "month", expr("explode(array(month, NULL))")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("customers", "late_customers")
    ]
    return with_all_time_rows.groupBy(*SELLER_MONTH).agg(
        F.sum("orders").alias("orders"), *estimates
    )


def delivery_percentiles(
    orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return approximate delivery time percentiles in seconds, per seller and marketplace-wide (null seller)."""
    delivered_orders = orders.dropna(subset=["order_id", "seller_id"]).filter(
        "delivered_at >= order_purchase_ts"
    )
    delivery_seconds = whole_seconds_between("order_purchase_ts", "delivered_at")
    agg_exprs = [
        count("*").alias("deliveries"),
        percentile_approx(
            delivery_seconds,
            [percentile / 100 for percentile in percentiles],
            PERCENTILE_ACCURACY,
        ).alias("at"),
    ]
    stats = union_by_name(
        [
            delivered_orders.groupBy("seller_id").agg(*agg_exprs),
            delivered_orders.agg(*agg_exprs),
        ]
    )
    percentile_columns = [
        col("at")[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(percentiles)
    ]
    return stats.select("seller_id", "deliveries", *percentile_columns)
