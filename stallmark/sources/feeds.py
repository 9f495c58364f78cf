"""Readers for the four feeds in the bronze schema: source columns as strings, plus source file and ingestion time."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from stallmark.functions.parsing import parse
from stallmark.functions.times import to_utc, utc_literal
from stallmark.schemas import FEED_COLUMNS, FEED_KEYS, INGESTION_COLUMNS, TIMESTAMP
from stallmark.sources.csv_files import files_in, read_text_csv


class Feeds(NamedTuple):
    """One bronze DataFrame per feed."""

    sellers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_reviews: DataFrame

    @classmethod
    def of(cls, read_feed: Callable[[str], DataFrame]) -> "Feeds":
        return cls(*map(read_feed, cls._fields))

    def named(self) -> dict[str, DataFrame]:
        return self._asdict()

    def since(self, start_ts: str | datetime) -> "Feeds":
        """Filter each feed to the rows ingested at or after `start_ts`."""
        return Feeds(
            *(df.filter(col("_ingested_at") >= utc_literal(start_ts)) for df in self)
        )


def from_archive(archive: DataFrame) -> DataFrame:
    """Rename the metadata columns of a batch or streaming feed archive to match the bronze schema."""
    return archive.withColumnsRenamed(
        {"file_name": "_source_file", "arrived_at": "_ingested_at"}
    )


def align_to_feed_schema(df: DataFrame, feed: str, *extra_cols: str) -> DataFrame:
    """Select the feed's source columns in order, then `extra_cols`. Missing source columns are filled with null."""
    missing_cols = {
        name: lit(None).cast("string")
        for name in FEED_COLUMNS[feed]
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(*FEED_COLUMNS[feed], *extra_cols)


def _with_ingestion_metadata(raw_df: DataFrame, ingestion_ts: Column) -> DataFrame:
    """Add `_ingested_at`, preferring the `arrived_at` column that files restored from an archive may have."""
    if "arrived_at" in raw_df.columns:
        ingestion_ts = coalesce(parse("arrived_at", TIMESTAMP), ingestion_ts)
    return raw_df.withColumn("_ingested_at", ingestion_ts).drop(
        "arrived_at", "_written_at"
    )


def read_csv_feed(
    spark: SparkSession,
    folder: str,
    feed: str,
    ingested_at: str | datetime | None = None,
) -> DataFrame:
    """Read all raw CSV files in `<folder>/<feed>` with a single default ingestion time."""
    if not (files := files_in(spark, f"{folder}/{feed}")):
        raise FileNotFoundError(f"no CSV file in {folder}/{feed}")
    ingestion_ts = (
        utc_literal(ingested_at) if ingested_at else to_utc(current_timestamp())
    )
    return _with_ingestion_metadata(
        read_text_csv(spark, files, FEED_KEYS[feed][0]), ingestion_ts
    )


def read_feed_files(spark: SparkSession, files: Sequence[str], feed: str) -> DataFrame:
    """Read zero or more CSV files of a feed. Ingestion time defaults to each file's modification time."""
    raw_df = read_text_csv(spark, files, FEED_KEYS[feed][0])
    return align_to_feed_schema(
        _with_ingestion_metadata(raw_df, col("_written_at")), feed, *INGESTION_COLUMNS
    )
