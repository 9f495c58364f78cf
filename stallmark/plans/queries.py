"""Entry points that build each layer directly from a folder of archived tables.

Jobs that write tables use the given namespace, or a temporary one by default.
"""

from pyspark.sql import DataFrame, SparkSession

from stallmark.dataset import Dataset
from stallmark.plans.gold import write_gold
from stallmark.plans.incremental import apply_increment, read_scorecard
from stallmark.plans.quarantine import LineStore
from stallmark.sources.catalog import Namespace
from stallmark.sources.scratch import materialize


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order, typed, with its seller id and late flag."""
    return Dataset(spark, folder).orders


def silver_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed order lines whose seller is in the seller master."""
    return Dataset(spark, folder).items


def silver_rejects(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the lines whose seller is not in the seller master."""
    namespace = namespace or Namespace.temporary(spark, "silver")
    namespace.claim("silver", "rebuilds")
    return namespace.table("silver_rejects").overwrite(Dataset(spark, folder).rejects)


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reviews with typed columns."""
    return Dataset(spark, folder).reviews


def gold_seller_month(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Overwrite the scorecard: orders, revenue, late rate and mean score for each seller and month."""
    namespace = namespace or Namespace.temporary(spark, "gold")
    return write_gold(namespace, Dataset(spark, folder).scorecard)


def gold_incremental_update(
    spark: SparkSession,
    folder: str,
    cutoff: str = "2025-06-01",
    namespace: Namespace | None = None,
) -> DataFrame:
    """Build the tables from the rows ingested before `cutoff`, then apply the rest as one increment.

    Each of the two batches is applied only once. For a growing archive, use `stream_gold_seller_month`.
    """
    data = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "incremental")
    apply_increment(namespace, data.as_of(cutoff).feeds, f"before-{cutoff}")
    apply_increment(namespace, data.feeds.since(cutoff), f"since-{cutoff}")
    return read_scorecard(namespace)


def quarantine_replay(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Backfill the lines as they were routed on arrival, then release those whose seller was listed later.

    Returns every line that was in quarantine, marked as held or released. The backfill runs only once, so a
    second replay in the same namespace returns only the lines that are still held.
    """
    data = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "quarantine")
    namespace.claim("silver", "backfills")
    store = LineStore.of(namespace)
    namespace.once(
        "route_archive",
        lambda: store.route_as_on_arrival(data.lines, data.sellers, "archive"),
    )
    release_report = materialize(store.review(data.sellers))
    store.release(data.sellers)
    return release_report
