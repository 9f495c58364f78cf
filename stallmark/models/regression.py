"""Per-group linear regressions, each computed from a single aggregation of moments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from stallmark.functions.measures import is_finite, has_multiple_values
from stallmark.functions.times import (
    SECONDS_PER_DAY,
    month_index,
    month_start,
    seconds_between,
)
from stallmark.operators.joins import lookup_join
from stallmark.plans.silver import build_seller_dimension
from stallmark.reports.customers import join_reviews_to_orders

DECIMALS = 6
MIN_MONTHS = 3


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null instead of an error if either column is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def late_review_correlation(summary: DataFrame) -> DataFrame:
    """Compute the correlation between each seller's monthly review score and late rate."""
    valid_months = summary.filter(
        is_finite("late_rate") & is_finite("avg_review_score")
    )
    correlation = F.round(_correlation("late_rate", "avg_review_score"), DECIMALS)
    sellers = valid_months.groupBy("seller_id").agg(
        count("*").alias("months"), correlation.alias("correlation")
    )
    return sellers.filter(col("months") >= MIN_MONTHS)


def review_delay_regression(
    reviews: DataFrame, orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Regress review score on days of delay for each seller state. The slope is the score change per day."""
    delay_seconds = seconds_between("estimated_delivery_at", "delivered_at").cast(
        "double"
    )
    delays = orders.filter(delay_seconds.isNotNull()).select(
        "order_id",
        "seller_id",
        greatest(delay_seconds / SECONDS_PER_DAY, lit(0.0)).alias("delay"),
    )
    with_state = lookup_join(
        delays, build_seller_dimension(sellers), ["seller_id"], "left"
    )
    slope = when(
        has_multiple_values("delay"),
        try_divide(covar_pop("delay", "review_score"), var_pop("delay")),
    )
    fit_stats = {
        "intercept": avg("review_score") - slope * avg("delay"),
        "slope": slope,
        "r_squared": _correlation("delay", "review_score") ** 2,
    }
    rounded = [
        F.round(value, DECIMALS).alias(name) for name, value in fit_stats.items()
    ]
    return (
        join_reviews_to_orders(reviews, with_state)
        .groupBy("seller_state")
        .agg(count("*").alias("reviews"), *rounded)
    )


def revenue_forecast(summary: DataFrame) -> DataFrame:
    """Fit a linear revenue trend per seller and forecast the month after the seller's latest month.

    Month indices and cents are integers, so the normal equations are summed exactly, with a single final division.
    """
    points = summary.dropna(subset="revenue").select(
        "seller_id",
        "month",
        month_index("month").cast("long").alias("x"),
        (col("revenue") * 100).cast("decimal(18,0)").alias("y"),
    )
    sums = (
        points.repartition("seller_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("months"),
            count_distinct("x").alias("times"),
            add_months(month_start(F.max("month")), 1).alias("forecast_month"),
            expr("count(*) * sum(x * y) - sum(x) * sum(y) AS rise"),
            expr("count(*) * sum(x * x) - sum(x) * sum(x) AS run"),
            expr("count(*) * (max(x) + 1) - sum(x) AS ahead"),
            F.sum("y").alias("total"),
        )
    )
    return sums.filter(col("times") >= MIN_MONTHS).selectExpr(
        "seller_id",
        "months",
        f"round(double(rise) / (100d * run), {DECIMALS}) AS monthly_trend",
        "forecast_month",
        f"round(double(total * run + rise * ahead) / (100d * run * months), {DECIMALS}) AS forecast_revenue",
    )
