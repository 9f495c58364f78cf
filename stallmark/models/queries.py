"""Entry points that fit each model directly from a folder of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from stallmark.dataset import Dataset
from stallmark.models import (
    delivery_risk,
    peer_groups,
    regression,
    review_effects,
    segments,
    smoothing,
)


def late_review_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each seller's monthly review score and late rate."""
    return regression.late_review_correlation(Dataset(spark, folder).summary)


def review_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the change in review score per day of delay, for each seller state."""
    dataset = Dataset(spark, folder)
    orders = dataset.shared_orders("seller_id", "estimated_delivery_at", "delivered_at")
    return regression.review_delay_regression(dataset.reviews, orders, dataset.sellers)


def seller_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's revenue trend and next-month forecast, for payment planning."""
    return regression.revenue_forecast(Dataset(spark, folder).summary)


def smoothed_late_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's late share, smoothed with a prior fitted on all sellers."""
    return smoothing.smoothed_late_share(Dataset(spark, folder).orders)


def seller_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group sellers by shared products, and return seller and group late shares."""
    dataset = Dataset(spark, folder)
    return peer_groups.peer_groups(dataset.items, dataset.orders)


def bias_adjusted_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return seller review scores adjusted for customer rating bias."""
    dataset = Dataset(spark, folder)
    return review_effects.bias_adjusted_scores(dataset.reviews, dataset.orders)


def late_delivery_risk(
    spark: SparkSession, folder: str, cutoff: str = "2025-05-01"
) -> DataFrame:
    """Predict the late delivery probability of orders from the cutoff onwards, training on earlier orders."""
    return delivery_risk.late_delivery_risk(Dataset(spark, folder).orders, cutoff)


def seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sellers into four segments by order volume, late share and review score."""
    return segments.segment_sellers(Dataset(spark, folder).summary)
