"""Incrementally update the bronze, silver and gold layers from streams of bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stallmark.plans.bronze import bronze_table, with_row_hash
from stallmark.plans.incremental import apply_increment, seller_table
from stallmark.plans.order_store import upsert_orders
from stallmark.plans.quarantine import LineStore
from stallmark.plans.silver import parse_lines
from stallmark.sources.catalog import BATCH, Namespace
from stallmark.sources.feeds import Feeds, read_feed_files
from stallmark.sources.files import new_files
from stallmark.streaming.runner import append_to, for_each_batch, for_each_joint_batch


def ingest_bronze(
    df: DataFrame, feed: str, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Append each new file of a feed to its bronze table exactly once."""
    namespace.claim("bronze", "table streams")
    return append_to(
        with_row_hash(df),
        bronze_table(namespace, feed),
        namespace.checkpoint(f"bronze_{feed}"),
        every,
    )


def maintain_orders(
    orders: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Upsert one cleaned row per order. An older version never overwrites a newer one, regardless of arrival order."""
    namespace.claim("silver", "table streams")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_orders(namespace, batch_df, f"stream-{batch_id}")

    return for_each_batch(
        orders, upsert_batch, namespace.checkpoint("silver_orders"), every
    )


def route_lines(
    order_items: DataFrame,
    sellers: DataFrame,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Route each order line to the clean or quarantine table, validating against static seller master data."""
    namespace.claim("silver", "table streams")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        LineStore.of(namespace).route(
            parse_lines(batch_df), sellers, f"stream-{batch_id}"
        )

    return for_each_batch(
        order_items, route_batch, namespace.checkpoint("silver_items"), every
    )


def maintain_scorecard(
    feeds: Feeds, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch of orders, order lines and reviews to the silver tables and the scorecard.

    Sellers can be streaming or static. If static, each batch picks up the seller records not yet stored.
    """

    def get_new_sellers(batch_name: str) -> DataFrame:
        existing_df = (
            seller_table(namespace).read().filter(col(BATCH) != batch_name).drop(BATCH)
        )
        return (
            feeds.sellers.select(existing_df.columns).distinct().subtract(existing_df)
        )

    def process_batch(batch_dfs: dict[str, DataFrame], batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        static_dfs = (
            {}
            if feeds.sellers.isStreaming
            else {"sellers": get_new_sellers(batch_name)}
        )
        apply_increment(
            namespace, Feeds(**batch_dfs, **static_dfs), batch_name, stored=True
        )

    streams = {feed: df for feed, df in feeds.named().items() if df.isStreaming}
    return for_each_joint_batch(
        streams,
        process_batch,
        namespace.checkpoint("gold_seller_month"),
        every,
        store=True,
    )


def follow_csv_feeds(
    folder: str, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Apply the new CSV files in `<folder>/<feed>` to the silver tables and the scorecard.

    The stream contains only file paths. Each batch reads the files using their own headers, as a full run does.
    """

    def process_batch(batch_dfs: dict[str, DataFrame], batch_id: int) -> None:
        files = {
            feed: [row.file_path for row in paths_df.collect()]
            for feed, paths_df in batch_dfs.items()
        }
        increment = Feeds.of(
            lambda feed: read_feed_files(namespace.spark, files[feed], feed)
        )
        apply_increment(namespace, increment, f"stream-{batch_id}")

    streams = {
        feed: new_files(namespace.spark, f"{folder}/{feed}") for feed in Feeds._fields
    }
    return for_each_joint_batch(
        streams, process_batch, namespace.checkpoint("gold_seller_month"), every
    )
