"""Bronze layer: raw feeds stored unmodified, so that any downstream metric can be traced to its source file."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from stallmark.functions.text import row_hash
from stallmark.operators.rows import union_by_name
from stallmark.schemas import FEED_COLUMNS, INGESTION_COLUMNS, PROVENANCE_COLUMNS
from stallmark.session import run_concurrently
from stallmark.sources.catalog import Namespace, Table
from stallmark.sources.feeds import Feeds, align_to_feed_schema, read_csv_feed

log = logging.getLogger(__name__)


def bronze_table(namespace: Namespace, feed: str) -> Table:
    return namespace.table(f"bronze_{feed}")


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a hash of each row's source values. This is expensive, so it is only computed at ingestion."""
    return df.withColumn(
        "_row_hash",
        row_hash(name for name in df.columns if name not in PROVENANCE_COLUMNS),
    )


def write_bronze(namespace: Namespace, feeds: Feeds) -> dict[str, int]:
    """Overwrite one bronze table per feed and return the row count per feed, observed during the write."""
    namespace.claim("bronze", "rebuilds")

    def write_feed(feed: str, df: DataFrame) -> tuple[str, int]:
        table = bronze_table(namespace, feed)
        observation = Observation()
        table.overwrite(
            with_row_hash(df).observe(observation, count("*").alias("rows"))
        )
        row_count = observation.get["rows"]
        log.info("landed %d rows in %s", row_count, table.name)
        return feed, row_count

    return dict(
        run_concurrently(
            namespace.spark,
            [partial(write_feed, *item) for item in feeds.named().items()],
        )
    )


def ingest_feeds(
    input_dir: str, namespace: Namespace, ingested_at: str | datetime | None = None
) -> dict[str, int]:
    """Ingest the CSV files in `<input_dir>/<feed>` into the bronze tables and return the row count per feed."""
    read_tasks = [
        partial(read_csv_feed, namespace.spark, input_dir, feed, ingested_at)
        for feed in FEED_COLUMNS
    ]
    return write_bronze(
        namespace, Feeds(*run_concurrently(namespace.spark, read_tasks))
    )


def read_bronze(namespace: Namespace) -> Feeds:
    """Read the bronze tables, aligned to the feed schemas. Columns missing from every source file are null."""
    return Feeds.of(
        lambda feed: align_to_feed_schema(
            bronze_table(namespace, feed).read(), feed, *PROVENANCE_COLUMNS
        )
    )


def read_bronze_lineage(namespace: Namespace) -> DataFrame:
    """Return the ID and provenance of every ingested row, for tracing a record to its source file."""
    return union_by_name(
        df.select(
            lit(feed).alias("feed"),
            df[0].alias("record_id"),
            "_row_hash",
            *INGESTION_COLUMNS,
        )
        for feed, df in read_bronze(namespace).named().items()
    )
