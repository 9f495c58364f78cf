"""Synthetic feeds sized to match a real archive, for load tests that cannot use production data."""

from pyspark.sql import DataFrame, SparkSession

from stallmark.dataset import Dataset
from stallmark.generator.feeds import SyntheticMarketplace
from stallmark.sources.scratch import Scratch


def _create_matching_marketplace(
    spark: SparkSession, folder: str
) -> SyntheticMarketplace:
    return SyntheticMarketplace.of_at_least(
        spark, Dataset(spark, folder).feed("orders").count()
    )


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Generate orders with injected duplicates, undelivered orders and rising late rates for some sellers."""
    return _create_matching_marketplace(spark, folder).orders()


def generate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Generate order lines with injected unknown sellers and invalid prices."""
    return _create_matching_marketplace(spark, folder).order_items()


def generate_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Generate reviews with lower scores for late orders."""
    return _create_matching_marketplace(spark, folder).order_reviews()


def generate_test_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all four feeds as CSV, by default to scratch space, and count their rows and defects."""
    return _create_matching_marketplace(spark, folder).write(
        output or Scratch(spark, "test_feeds").folder.path
    )
