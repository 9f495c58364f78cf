"""Empirical Bayes smoothing of late shares, to reduce sampling noise for low-volume sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, lit, struct, try_divide

from stallmark.operators.sizes import materialize_if_large
from stallmark.reports.lateness import order_counts

# Bounds on the between-seller fraction of total variance. They limit the prior weight to between 1 and 999 orders.
LEAST_DISPERSION, GREATEST_DISPERSION = 0.001, 0.5


def _fit_beta_prior(sellers: DataFrame) -> DataFrame:
    """Fit a beta prior by the method of moments, returning its mean and its weight as a pseudo-count of orders."""
    seller_count = count("*")
    order_count = F.sum("orders")
    late_count = F.sum("late_orders")
    prior_mean = late_count / order_count
    between_sum_squares = (
        F.sum(expr("late_orders / orders * late_orders")) - late_count * prior_mean
    )
    chi_square = try_divide(between_sum_squares, prior_mean * (1 - prior_mean))
    dispersion = try_divide(chi_square - seller_count, order_count - seller_count)
    clamped_dispersion = least(
        greatest(dispersion, lit(LEAST_DISPERSION)), lit(GREATEST_DISPERSION)
    )
    return sellers.agg(
        struct(
            prior_mean.alias("prior_share"),
            (1 / clamped_dispersion - 1).alias("prior_orders"),
        )
    )


def smoothed_late_share(orders: DataFrame) -> DataFrame:
    """Shrink each seller's late share towards the global mean, more strongly for sellers with fewer orders."""
    sellers = materialize_if_large(
        orders.dropna(subset=["order_id", "seller_id"])
        .groupBy("seller_id")
        .agg(*order_counts())
    )
    with_prior = sellers.withColumn("prior", _fit_beta_prior(sellers).scalar()).select(
        *sellers.columns, "prior.*"
    )
    smoothed = expr(
        "(late_orders + prior_orders * prior_share) / (orders + prior_orders)"
    )
    return with_prior.withColumn("smoothed_share", smoothed)
