"""Append staged files to the serving table. Each file is loaded exactly once, and each load is atomic.

Files that were uploaded together form a *load*. One bad record aborts its load without affecting other loads;
aborted files are retried on every run until they are fixed or removed. Each load is one partition of the
serving table, so it is committed by a single folder rename.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    lit,
    regexp_replace,
    sha1,
    split,
    when,
)
from pyspark.sql.types import StructType

from stallmark.functions.times import month_start, to_utc
from stallmark.operators.joins import lookup_join
from stallmark.schemas import COUNT, EXPORT_COLUMNS, TEXT, TIMESTAMP, struct_of
from stallmark.serving.stage import (
    CSV_FILE_PATTERN,
    records_from_files,
    records_from_lines,
    compute_file_stats,
)
from stallmark.sources.catalog import BATCH, Namespace, Table, partition_values
from stallmark.sources.csv_files import readable_path
from stallmark.sources.files import list_files
from stallmark.sources.scratch import Scratch

log = logging.getLogger(__name__)

SERVING = "serving_seller_month"

SERVING_SCHEMA = struct_of(
    file_name=TEXT, line_no=COUNT, **EXPORT_COLUMNS, loaded_at=TIMESTAMP, _batch=TEXT
)
LOAD_HISTORY_SCHEMA = struct_of(
    file_name=TEXT,
    staged_at=TIMESTAMP,
    status=TEXT,
    records=COUNT,
    bad_records=COUNT,
    first_bad_line=COUNT,
    attempted_at=TIMESTAMP,
    _batch=TEXT,
)


@dataclass(frozen=True)
class LoadReport:
    """Totals for one run. See the load history for per-file details."""

    files_loaded: int = 0
    rows_loaded: int = 0
    loads_aborted: int = 0
    files_aborted: int = 0


def serving_table(namespace: Namespace, schema: StructType = SERVING_SCHEMA) -> Table:
    """Return the table of all loaded records and their provenance, creating it if needed.

    Loads are ordered by `loaded_at`, the staging time. Consumers use the view `serving_seller_month`, which
    exposes only the eight exported columns.
    """
    table = namespace.table("serving_records", BATCH).ensure(schema)
    namespace.ensure_view(SERVING, table, EXPORT_COLUMNS)
    return table


def restore_serving_table(namespace: Namespace, archived_rows: DataFrame) -> None:
    """Restore a new namespace's serving table from an archive, once. Rows are partitioned by load month."""
    rows = archived_rows.withColumn(BATCH, month_start("loaded_at").cast("string"))
    table = serving_table(namespace, rows.schema)
    namespace.once("restore_serving_table", lambda: table.overwrite_partitions(rows))


def load_history(namespace: Namespace) -> Table:
    """Return the load history table: one row per file and attempt, with status `loaded` or `aborted`."""
    return namespace.table("load_history").ensure(LOAD_HISTORY_SCHEMA)


def _filter_unloaded_files(namespace: Namespace, df: DataFrame) -> DataFrame:
    """Return the rows whose `file_name` has not been loaded yet.

    A run can fail between committing a load and recording it, so loads missing from the history are checked too.
    """
    serving = serving_table(namespace)
    loaded_files = load_history(namespace).read().filter("status = 'loaded'")
    loaded_names = loaded_files.select("file_name")
    if partitions := serving.partitions():
        batches = namespace.spark.range(1).select(
            explode(split(lit("/".join(partitions)), "/")).alias(BATCH)
        )
        unrecorded_batches = partition_values(
            batches.join(loaded_files, BATCH, "left_anti"), BATCH
        )
        serving.announce(unrecorded_batches)
        loaded_names = loaded_names.union(
            serving.read(unrecorded_batches).select("file_name").distinct()
        )
    return lookup_join(df, loaded_names, ["file_name"], "left_anti")


def _record_attempts(namespace: Namespace, files: DataFrame) -> None:
    attempts = files.withColumn("attempted_at", to_utc(current_timestamp()))
    load_history(namespace).append(attempts.to(LOAD_HISTORY_SCHEMA))


def mark_loaded(namespace: Namespace, files: DataFrame) -> None:
    """Record the `file_name`s that were loaded externally, so that they are not loaded again."""
    new_files = _filter_unloaded_files(namespace, files.select("file_name").distinct())
    _record_attempts(namespace, new_files.withColumn("status", lit("loaded")))


def _load_valid_uploads(
    namespace: Namespace, stats: DataFrame, records: DataFrame, scratch: Scratch
) -> LoadReport:
    """Append each `upload` whose per-file `stats` show no bad records, and record every attempt in the history."""
    # No file is loaded twice, so the name of any one of its files identifies a load.
    loads = stats.groupBy("upload").agg(
        when(F.sum("bad_records") > 0, "aborted").otherwise("loaded").alias("status"),
        sha1(F.min("file_name")).alias(BATCH),
    )
    attempts = scratch.store(lookup_join(stats, loads, ["upload"]))
    accepted_files = attempts.filter("status = 'loaded'").selectExpr(
        "file_name", "staged_at AS loaded_at", BATCH
    )
    serving_table(namespace).overwrite_partitions(
        lookup_join(records, accepted_files, ["file_name"])
    )
    _record_attempts(namespace, attempts)
    totals = attempts.selectExpr(
        "count_if(status = 'loaded') AS files_loaded",
        "coalesce(sum(records) FILTER (WHERE status = 'loaded'), 0) AS rows_loaded",
        "count(DISTINCT if(status = 'aborted', upload, NULL)) AS loads_aborted",
        "count_if(status = 'aborted') AS files_aborted",
    )
    report = LoadReport(**totals.first().asDict())
    log.log(
        logging.WARNING if report.loads_aborted else logging.INFO,
        "%s: %s",
        namespace.name,
        report,
    )
    return report


def load_lines(
    namespace: Namespace, lines: DataFrame, pattern: str = CSV_FILE_PATTERN
) -> LoadReport:
    """Load the new files from a table of staged lines. Files of any size are distributed across the cluster."""
    new_lines = _filter_unloaded_files(
        namespace, lines.filter(col("file_name").rlike(pattern))
    )
    records = records_from_lines(new_lines, pattern)
    with Scratch(namespace.spark) as scratch:
        stats = scratch.store(
            compute_file_stats(new_lines, records).withColumn(
                "upload", col("staged_at")
            )
        )
        return _load_valid_uploads(namespace, stats, records, scratch)


def load_folder(
    namespace: Namespace, stage_path: str, pattern: str = CSV_FILE_PATTERN
) -> LoadReport:
    """Load the new files under a staging folder. The new files in each subfolder form one load.

    Files are tracked by path, so a loaded file must not be edited: stage a correction under a new name.
    Files of any size are distributed across the cluster.
    """
    spark = namespace.spark
    all_files = list_files(spark, stage_path).withColumnRenamed(
        "file_path", "file_name"
    )
    new_files = _filter_unloaded_files(
        namespace, all_files.filter(col("file_name").rlike(pattern))
    )
    paths = [
        readable_path(row.file_name) for row in new_files.select("file_name").collect()
    ]
    if not paths:
        return LoadReport()
    folder = regexp_replace("file_name", "[^/]*$", "")
    staged = new_files.withColumn(
        "staged_at",
        to_utc(F.max("file_modification_time").over(Window.partitionBy(folder))),
    )
    with Scratch(spark) as scratch:
        records = records_from_files(spark, paths, scratch)
        stats = scratch.store(
            compute_file_stats(staged, records).withColumn("upload", folder)
        )
        return _load_valid_uploads(namespace, stats, records, scratch)
