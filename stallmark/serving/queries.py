"""Serving jobs, each run against a folder of archived tables.

Jobs that write tables use the given namespace, or a temporary one by default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallmark.dataset import Dataset
from stallmark.functions.times import utc_literal
from stallmark.reports.answers import union_answers, business_answers
from stallmark.schemas import EXPORT_COLUMNS, GOLD_SCHEMA
from stallmark.serving import stage, summary
from stallmark.serving.export import export_scorecard
from stallmark.serving.load import (
    load_lines,
    mark_loaded,
    restore_serving_table,
    serving_table,
)
from stallmark.serving.publish import merge_new_rows, publish_snapshot
from stallmark.serving.rollback import roll_back_loads
from stallmark.sources.catalog import Namespace
from stallmark.sources.csv_files import read_typed_csv
from stallmark.sources.scratch import Scratch, materialize


def gold_export_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the scorecard as a single CSV file, overwriting any previous export, and read it back."""
    output = output or (Scratch(spark, "export").folder / "scorecard").path
    export_scorecard(Dataset(spark, folder).scorecard, output, single_file=True)
    return read_typed_csv(spark, output, GOLD_SCHEMA)


def publish_scorecard(
    spark: SparkSession,
    folder: str,
    earlier: str = "2025-04-01",
    snapshot: str = "whole-archive",
    namespace: Namespace | None = None,
) -> DataFrame:
    """Publish the scorecard as of the date `earlier`, then the current scorecard, and return the summary.

    Each snapshot is published only once, so use a new name when the archive has grown. A snapshot with a bad
    record is reported in the load history and leaves the summary unchanged.
    """
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "published")
    publish_snapshot(namespace, dataset.as_of(earlier).scorecard, f"before-{earlier}")
    publish_snapshot(namespace, dataset.scorecard, snapshot)
    return summary.read_summary(namespace)


def stage_validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the staged files and report which ones would abort a load."""
    return stage.validate_files(Dataset(spark, folder).stage_lines)


def stage_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every staged line that would abort a load, with the reason, so that all can be fixed at once."""
    return stage.bad_records(Dataset(spark, folder).stage_lines)


def stage_repeated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged files that duplicate an earlier file under a new name."""
    return stage.find_duplicate_files(Dataset(spark, folder).stage_lines)


def serving_load_once(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Load the staged files that are not yet in the archived serving table, and return their rows."""
    dataset = Dataset(spark, folder)
    namespace = namespace or Namespace.temporary(spark, "serving")
    mark_loaded(namespace, dataset.serving_rows)
    load_lines(namespace, dataset.stage_lines)
    return (
        serving_table(namespace).read().select("file_name", "line_no", *EXPORT_COLUMNS)
    )


def summary_upsert(
    spark: SparkSession,
    folder: str,
    cutoff: str = "2023-07-01",
    namespace: Namespace | None = None,
) -> DataFrame:
    """Write the latest row per key loaded before `cutoff`, then upsert the remaining changes as one batch."""
    rows = Dataset(spark, folder).serving_rows
    namespace = namespace or Namespace.temporary(spark, "merged")
    is_initial = col("loaded_at") < utc_literal(cutoff)
    columns = ["row_id", *EXPORT_COLUMNS]
    table = namespace.table("merged_seller_month", "month")
    table.overwrite(
        summary.get_latest_changes(rows.filter(is_initial)).select(
            *columns, lit("kept").alias("action")
        )
    )
    summary.merge_changes(table, rows.filter(~is_initial))
    return table.read().select(*columns, "action")


def summary_version_history(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 history of each seller-month's published measures."""
    namespace = namespace or Namespace.temporary(spark, "history")
    history = summary.version_history(Dataset(spark, folder).serving_rows)
    return namespace.table("summary_version_history").overwrite(history)


def _build_serving_namespace(
    spark: SparkSession, folder: str, namespace: Namespace | None
) -> Namespace:
    """Return a namespace populated with the archived serving table and its summary."""
    namespace = namespace or Namespace.temporary(spark, "served")
    restore_serving_table(namespace, Dataset(spark, folder).serving_rows)
    merge_new_rows(namespace)
    return namespace


def summary_business_answers(
    spark: SparkSession, folder: str, namespace: Namespace | None = None
) -> DataFrame:
    """Answer all four business questions from the stored summary, labeling each row with its question."""
    return union_answers(
        business_answers(
            spark,
            summary.summary_name(_build_serving_namespace(spark, folder, namespace)),
        )
    )


def serving_load_rollback(
    spark: SparkSession,
    folder: str,
    since: str = "2023-12-01",
    until: str = "2024-02-01",
    namespace: Namespace | None = None,
) -> DataFrame:
    """Roll back the loads in a period, repair the summary, and report the effect on each of its seller-months."""
    namespace = _build_serving_namespace(spark, folder, namespace)
    before = materialize(summary.read_summary(namespace))
    roll_back_loads(namespace, since, until)
    return summary.compare_summaries(before, summary.read_summary(namespace))
