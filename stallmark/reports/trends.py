"""Trend reports that detect deteriorating seller performance.

Each window partition holds one seller's monthly rows, so its size is bounded by the month count, not order volume.
"Previous" means the seller's previous row, even if there is a gap of several months.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from stallmark.functions.measures import ratio_of_sums
from stallmark.functions.times import month_start, utc_literal
from stallmark.schemas import SELLER_MONTH

COMPARISON_COLUMNS = ["late_rate_prev", "late_rate", "review_prev", "avg_review_score"]


def _seller_month_window() -> WindowSpec:
    return Window.partitionBy("seller_id").orderBy("month")


def with_previous_metrics(scorecard: DataFrame) -> DataFrame:
    """Add the previous late rate and review score, and a non-null `worse` flag that is true if both deteriorated."""
    lag_columns = {
        "late_rate_prev": lag("late_rate").over(_seller_month_window()),
        "review_prev": lag("avg_review_score").over(_seller_month_window()),
    }
    # Spark treats NaN as greater than any number, so exclude it on the greater side of each comparison.
    is_worse = expr(
        """coalesce(late_rate > late_rate_prev AND NOT isnan(late_rate)
                    AND review_prev > avg_review_score AND NOT isnan(review_prev), false)"""
    )
    return (
        scorecard.dropna(subset=SELLER_MONTH)
        .withColumns(lag_columns)
        .withColumn("worse", is_worse)
    )


def find_deteriorating_months(scorecard: DataFrame) -> DataFrame:
    """Return the months in which a seller's late rate rose while its mean review score fell."""
    return (
        with_previous_metrics(scorecard)
        .filter("worse")
        .select(*SELLER_MONTH, *COMPARISON_COLUMNS)
    )


def deteriorating_sellers(scorecard: DataFrame) -> DataFrame:
    """Return the result of `find_deteriorating_months`, sorted by seller and month."""
    return find_deteriorating_months(scorecard).orderBy(*SELLER_MONTH)


def deterioration_streaks(scorecard: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive deteriorating rows, with the metrics before and at the end of each streak."""
    streak_id = count_if(~col("worse")).over(_seller_month_window())
    deteriorating_months = (
        with_previous_metrics(scorecard).withColumn("run", streak_id).filter("worse")
    )
    streaks = deteriorating_months.groupBy("seller_id", "run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").alias("months"),
        min_by("late_rate_prev", "month").alias("late_rate_before"),
        max_by("late_rate", "month").alias("late_rate_end"),
        min_by("review_prev", "month").alias("score_before"),
        max_by("avg_review_score", "month").alias("score_end"),
    )
    return streaks.filter(col("months") >= min_length).drop("run")


def escalating_sellers(
    orders: DataFrame, reviews: DataFrame, cutoff: str | datetime
) -> DataFrame:
    """Compare late share and review score before and from `cutoff` onward, for sellers with orders in both periods."""
    review_totals = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("points"), count("review_score").alias("scores")
    )
    valid_orders = orders.dropna(subset=["order_id", "seller_id", "order_purchase_ts"])
    period = when(col("order_purchase_ts") < utc_literal(cutoff), "before").otherwise(
        "after"
    )
    period_metrics = (
        valid_orders.join(review_totals, "order_id", "left")
        .groupBy("seller_id", period.alias("period"))
        .agg(
            count("*").alias("orders"),
            (count_if("late") / count("*")).alias("late_share"),
            ratio_of_sums("points", "scores").alias("score"),
        )
    )
    pivot_exprs = [
        expr(
            f"max({measure}) FILTER (WHERE period = '{period_name}') AS {measure}_{period_name}"
        )
        for measure in ("orders", "late_share", "score")
        for period_name in ("before", "after")
    ]
    pivoted = (
        period_metrics.groupBy("seller_id")
        .agg(*pivot_exprs)
        .dropna(subset=["orders_before", "orders_after"])
    )
    escalating_sql = "coalesce(late_share_after > late_share_before AND score_after < score_before, false)"
    return pivoted.withColumn("escalating", expr(escalating_sql))


def rolling_late_rate(summary: DataFrame, window_months: int = 3) -> DataFrame:
    """Return the rolling late rate over `window_months` calendar months, from each seller's first to last month."""
    valid_rows = summary.dropna(subset=["orders", "late_orders"]).repartition(
        "seller_id"
    )
    monthly_counts = valid_rows.groupBy(
        "seller_id", month_start("month").alias("month")
    ).agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"))
    # Fill gaps by expanding each reported month to cover the missing months that follow it.
    span_end = coalesce(
        add_months(lead("month").over(_seller_month_window()), -1), "month"
    )
    spans = monthly_counts.withColumns({"reported": col("month"), "until": span_end})
    gap_filled = spans.withColumn(
        "month", expr("explode(sequence(reported, until, INTERVAL 1 MONTH))")
    )
    is_active = col("month") == col("reported")
    rolling_window = _seller_month_window().rowsBetween(1 - window_months, 0)
    order_count, late_count = (
        F.sum(when(is_active, col(name)).otherwise(0)).over(rolling_window)
        for name in ("orders", "late_orders")
    )
    return gap_filled.select(
        *SELLER_MONTH,
        is_active.alias("active"),
        order_count.alias(f"orders_{window_months}m"),
        late_count.alias(f"late_orders_{window_months}m"),
        try_divide(late_count, order_count).alias(f"late_rate_{window_months}m"),
    )


def late_rate_change_point(summary: DataFrame) -> DataFrame:
    """Find the month of the strongest upward change point in each seller's late rate, if there is one.

    Each month is a candidate split point. The increase in late share is weighted by the order counts on both
    sides, so small samples at either end of the series do not dominate.
    """
    preceding_window = _seller_month_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = _seller_month_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_totals = {}
    for name, column in (("orders", "orders"), ("late", "late_orders")):
        split_totals[f"{name}_before"] = F.sum(column).over(preceding_window)
        split_totals[f"{name}_after"] = (
            F.sum(column).over(full_window) - split_totals[f"{name}_before"]
        )
    weighted_increase_sql = "CAST(late_after AS DECIMAL(19)) * orders_before - CAST(late_before AS DECIMAL(19)) * orders_after"
    splits = summary.filter("orders > 0 AND late_orders IS NOT NULL").withColumns(
        split_totals
    )
    candidates = splits.withColumn("excess", expr(weighted_increase_sql)).filter(
        "excess > 0"
    )
    best_splits = candidates.groupBy("seller_id").agg(
        F.min(struct(-col("excess"), "month", *split_totals)).alias("best")
    )
    return best_splits.select("seller_id", "best.*").selectExpr(
        "seller_id",
        "month AS change_month",
        "orders_before",
        "orders_after",
        "late_before / orders_before AS late_share_before",
        "late_after / orders_after AS late_share_after",
    )
