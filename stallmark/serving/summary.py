"""The summary table, which holds the current measures for each seller-month.

The serving table is append-only and each export repeats most seller-months, so reporting on it double-counts.
The summary takes `seller_state` from a key's first change and all five measures from its latest, nulls included.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, max_by, min_by, struct

from stallmark.functions.times import utc_literal
from stallmark.operators.joins import replace_rows
from stallmark.operators.rows import keep_first
from stallmark.operators.upsert import upsert
from stallmark.operators.versions import build_scd2_history
from stallmark.schemas import EXPORT_COLUMNS, MEASURES, SELLER_MONTH
from stallmark.serving.load import SERVING, serving_table
from stallmark.session import run_concurrently
from stallmark.sources.catalog import BATCH, Namespace, Table, partition_values
from stallmark.sources.files import Location

SUMMARY = "summary_seller_month"

HAS_KEY = "seller_id IS NOT NULL AND month IS NOT NULL"
LACKS_KEY = f"NOT ({HAS_KEY})"


def change_order(changes: DataFrame) -> list[str]:
    """Return the columns that sequence serving rows: by load time, then by position within the load."""
    return (
        ["loaded_at", "row_id"]
        if "row_id" in changes.columns
        else ["loaded_at", "file_name", "line_no"]
    )


def _to_summary_entries(changes: DataFrame) -> DataFrame:
    """Convert each change with a complete key to a summary row, with its sequence as both `_first` and `_last`."""
    sequence = struct(*change_order(changes))
    return changes.filter(HAS_KEY).select(
        *EXPORT_COLUMNS, sequence.alias("_first"), sequence.alias("_last")
    )


def _merge_entries_by_key(entries: DataFrame) -> DataFrame:
    """Reduce the entries to one per key. The merge is commutative, associative and idempotent."""
    latest = max_by(struct(*MEASURES, "_last"), "_last").alias("latest")
    earliest = min_by(struct("seller_state", "_first"), "_first").alias("earliest")
    combined = entries.groupBy(*SELLER_MONTH).agg(earliest, latest)
    return combined.select(*SELLER_MONTH, "earliest.*", "latest.*").select(
        entries.columns
    )


def current_summary(changes: DataFrame) -> DataFrame:
    """Compute the summary from the given serving rows."""
    return _merge_entries_by_key(_to_summary_entries(changes)).select(*EXPORT_COLUMNS)


def summary_table(namespace: Namespace) -> Table:
    """The summary with each key's first and last change. Readers use the view `summary_seller_month`."""
    return namespace.table("summary_state", "month")


def rollback_log_location(namespace: Namespace) -> Location:
    """Return the rollback log folder, which holds one file per rolled-back period."""
    return namespace.folder / "withdrawn"


def is_loaded_in_period(period: str) -> Column:
    """Return a predicate that checks whether `loaded_at` is in the period `since/until`, excluding `until`."""
    since, until = map(utc_literal, period.split("/"))
    return (col("loaded_at") >= since) & (col("loaded_at") < until)


def exclude_rolled_back(namespace: Namespace, changes: DataFrame) -> DataFrame:
    """Filter out the serving rows that were loaded in a rolled-back period."""
    periods = filter(
        None,
        (
            log_file.read_text()
            for log_file in rollback_log_location(namespace).children()
        ),
    )
    return reduce(
        lambda df, period: df.filter(~is_loaded_in_period(period)), periods, changes
    )


def null_key_table(namespace: Namespace) -> Table:
    """Return the quarantine table for changes with a null seller or month, which no later change could match."""
    return namespace.table("summary_keyless_changes", BATCH)


def summary_name(namespace: Namespace) -> str:
    """Return the catalog name of the summary view, re-registering the summary if the catalog is not persistent."""
    if not (table := summary_table(namespace)).is_registered():
        table.ensure(table.read().withColumn("month", col("month").cast("date")).schema)
    namespace.ensure_view(SUMMARY, table, EXPORT_COLUMNS)
    return namespace.table(SUMMARY).name


def read_summary(namespace: Namespace) -> DataFrame:
    """Read the summary, with exactly the eight exported columns."""
    return namespace.read(summary_name(namespace))


def ensure_summary(namespace: Namespace, changes: DataFrame) -> Table:
    """Create the summary table if it is missing, from the serving schema and the sequence columns of `changes`."""
    if not (table := summary_table(namespace)).is_registered():
        serving_table(namespace)
        sequence_schema = changes.select(change_order(changes)).schema
        table.ensure_like(
            namespace.table(SERVING), _first=sequence_schema, _last=sequence_schema
        )
    summary_name(namespace)
    return table


def recompute_keys(namespace: Namespace, keys: DataFrame, months: list) -> None:
    """Recompute the given seller-months, excluding rolled-back serving rows. Keys with no rows left are deleted."""
    rows = exclude_rolled_back(namespace, serving_table(namespace).read()).join(
        keys, SELLER_MONTH, "left_semi"
    )
    entries = _merge_entries_by_key(_to_summary_entries(rows))
    ensure_summary(namespace, rows).rewrite(
        months, lambda target: replace_rows(target, keys, SELLER_MONTH, entries)
    )


def apply_changes(namespace: Namespace, changes: DataFrame, batch_id: int) -> list:
    """Upsert a batch of serving rows into the stored summary, and return the affected months."""
    summary = ensure_summary(namespace, changes)
    entries = _to_summary_entries(changes)

    def merge_entries() -> list:
        months = partition_values(entries, "month")
        summary.rewrite(
            months, lambda target: _merge_entries_by_key(target.unionByName(entries))
        )
        return months

    def quarantine_null_keys() -> None:
        null_key_table(namespace).add_batch(changes.filter(LACKS_KEY), batch_id)

    return run_concurrently(namespace.spark, [merge_entries, quarantine_null_keys])[0]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest serving row for each key, plus all rows with a null key column."""
    latest = keep_first(
        changes.filter(HAS_KEY),
        SELLER_MONTH,
        [desc(name) for name in change_order(changes)],
    )
    return latest.unionByName(changes.filter(LACKS_KEY))


def merge_changes(table: Table, changes: DataFrame) -> None:
    """Run a one-off MERGE of serving rows into a seller-month table that is partitioned by month.

    Matched rows keep `seller_state` and take all other columns from the key's latest change; unmatched changes
    are inserted. If the table has an `action` column, it records the merge action for each row in the affected months.
    """
    columns = table.read().drop("action").columns
    source = get_latest_changes(changes).select(columns)
    update_cols = set(columns) - {"seller_state"}
    table.rewrite(
        partition_values(changes, "month"),
        lambda target: upsert(target, source, SELLER_MONTH, update_cols),
    )


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each key in `before` with its values in `after` and an `action`: kept, changed or removed."""
    values = struct("seller_state", *MEASURES)
    previous = before.select(*SELLER_MONTH, values.alias("former"))
    joined = previous.join(after.withColumn("later", values), SELLER_MONTH, "left")
    action = "CASE WHEN later IS NULL THEN 'removed' WHEN later <=> former THEN 'kept' ELSE 'changed' END AS action"
    return joined.selectExpr(*EXPORT_COLUMNS, action)


def version_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each seller-month. Unchanged measures do not create a new version."""
    tiebreakers = [desc(name) for name in change_order(changes)[1:]]
    history = build_scd2_history(
        changes.filter(HAS_KEY), SELLER_MONTH, "loaded_at", MEASURES, tiebreakers
    )
    return history.select(
        *SELLER_MONTH, "version", "valid_from", "valid_to", "current.*"
    )
