"""Streaming jobs that read from a folder of archived tables.

Each call processes the files not yet ingested into its namespace, stops, and returns the stored result. Call it again
with the same namespace to process newly archived files. Without a namespace, it starts from scratch in a temporary one.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from stallmark.dataset import Dataset
from stallmark.plans.bronze import read_bronze
from stallmark.plans.incremental import read_scorecard
from stallmark.plans.order_store import read_orders
from stallmark.plans.quarantine import LineStore
from stallmark.quality.counts import file_fingerprints
from stallmark.quality.revenue import routing_totals
from stallmark.schemas import EXPORT_COLUMNS, FEED_COLUMNS
from stallmark.serving.summary import read_summary
from stallmark.sources.catalog import BATCH, Namespace
from stallmark.sources.feeds import Feeds
from stallmark.sources.scratch import scratch_scope
from stallmark.streaming import complaints, layers, month_close, review_windows, summary


def stream_bronze_ingest(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Append each new feed file to its bronze table exactly once and return per-file fingerprints of stored rows."""
    dataset, namespace = Dataset(spark, folder), namespace or Namespace.temporary(
        spark, "bronze"
    )
    for query in [
        layers.ingest_bronze(dataset.feed_stream(feed), feed, namespace)
        for feed in FEED_COLUMNS
    ]:
        query.awaitTermination()
    return file_fingerprints(read_bronze(namespace).named())


def stream_silver_orders(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Update the silver orders table from a stream that may contain duplicate and out-of-order versions."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "silver")
    layers.maintain_orders(dataset.feed_stream("orders"), namespace).awaitTermination()
    return read_orders(namespace)


def stream_item_quarantine(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Route new order lines to the clean or quarantine table and return per-seller totals for both."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "silver")
    layers.route_lines(
        dataset.feed_stream("order_items"), dataset.sellers, namespace
    ).awaitTermination()
    store = LineStore.of(namespace)
    return routing_totals(store.items.read(), store.rejects.read())


def stream_gold_seller_month(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Incrementally update the scorecard from streams of orders, order lines and reviews."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "gold")
    feeds = Feeds.of(
        lambda feed: dataset.sellers if feed == "sellers" else dataset.feed_stream(feed)
    )
    layers.maintain_scorecard(feeds, namespace).awaitTermination()
    return read_scorecard(namespace)


def stream_month_close(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Close each month once for seller payouts and set aside late-arriving order rows."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "close")
    # Archive files may not be in arrival order, so all new files must be processed in a single batch.
    month_close.close_months(
        dataset.feed_stream("orders", maxBytesPerTrigger=sys.maxsize), namespace
    ).awaitTermination()
    return month_close.closed_months_table(namespace).read().drop(BATCH)


def stream_late_delivery_complaints(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Match late deliveries with the negative reviews that follow them within two weeks."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "complaints")
    orders = dataset.feed_stream("orders")
    reviews = dataset.feed_stream("order_reviews")
    complaints.track_complaints(orders, reviews, namespace).awaitTermination()
    return complaints.match_table(namespace).read().drop(BATCH)


def stream_review_windows(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Incrementally update each seller's average review score over sliding four-week windows."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "reviews")
    with scratch_scope():
        reviews = dataset.feed_stream("order_reviews")
        order_sellers = dataset.shared_orders("seller_id")
        review_windows.track_review_windows(
            reviews, order_sellers, namespace
        ).awaitTermination()
    return review_windows.read_review_windows(namespace)


def serving_change_feed(
    spark: SparkSession,
    folder: str,
    consumer: str = "analysts",
    namespace: Namespace | None = None,
) -> DataFrame:
    """Deliver each serving row to a consumer exactly once and return all delivered rows with their run numbers."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "changes")
    summary.deliver_changes(
        dataset.table_stream("serving_rows"), namespace, consumer
    ).awaitTermination()
    return (
        summary.delivered_table(namespace, consumer)
        .read()
        .select("row_id", "run_no", *EXPORT_COLUMNS)
    )


def summary_refresh_stream(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Upsert the serving table's new rows into the summary."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "summary")
    summary.refresh_summary(
        dataset.table_stream("serving_rows"), namespace
    ).awaitTermination()
    return read_summary(namespace)


def stream_deterioration_alerts(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Raise and clear alerts for sellers with rising lateness and falling review scores as the summary changes."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "alerts")
    summary.refresh_summary(
        dataset.table_stream("serving_rows"), namespace, ["alerts"]
    ).awaitTermination()
    return summary.read_alerts(namespace)


def stream_top_sellers(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Update the monthly top ten sellers and their rank movement as the summary changes."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "leaders")
    summary.refresh_summary(
        dataset.table_stream("serving_rows"), namespace, ["leaderboard"]
    ).awaitTermination()
    return summary.leaderboard_table(namespace).read()
