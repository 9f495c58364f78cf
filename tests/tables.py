"""Helpers for building small test tables from inline rows."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallmark.schemas import ARCHIVE_TABLES
from stallmark.sources.feeds import Feeds, from_archive


def _arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def make_bronze_feeds(
    spark: SparkSession, arrival_date: str = "2025-07-01", **rows_by_feed: list[tuple]
) -> Feeds:
    """Build bronze feeds from source rows that share one file name and arrival date. Omitted feeds are empty."""
    ingest_metadata = (f"{arrival_date}.csv", datetime.fromisoformat(arrival_date))

    def build_feed(name: str) -> DataFrame:
        return from_archive(
            make_df(
                spark,
                ARCHIVE_TABLES[f"feed_{name}"],
                [row + ingest_metadata for row in rows_by_feed.get(name, [])],
            )
        )

    return Feeds.of(build_feed)


def write_archive(archive_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Append one Parquet file to each of the given tables in `archive_dir`."""
    for name, rows in tables.items():
        table_dir = archive_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(ARCHIVE_TABLES[name], rows),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(archive_dir)
