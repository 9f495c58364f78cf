"""Consumers of the serving table's change feed: the summary and its downstream reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType

from stallmark.operators.joins import replace_rows
from stallmark.reports.rankings import TOP, monthly_ranks, rank_movement
from stallmark.reports.trends import COMPARISON_COLUMNS, find_deteriorating_months
from stallmark.schemas import DATE, EXPORT_COLUMNS, TEXT, struct_of
from stallmark.serving.summary import (
    HAS_KEY,
    apply_changes,
    ensure_summary,
    exclude_rolled_back,
    summary_table,
)
from stallmark.sources.catalog import Namespace, Table, partition_values
from stallmark.sources.scratch import Scratch
from stallmark.streaming.runner import append_to, for_each_batch

ALERT_SCHEMA = struct_of(
    seller_id=TEXT, month=DATE, **dict.fromkeys(COMPARISON_COLUMNS, DoubleType())
)
LEADERBOARD_SCHEMA = struct_of(
    month=DATE,
    seller_id=TEXT,
    revenue=EXPORT_COLUMNS["revenue"],
    **dict.fromkeys(["rank_now", "rank_prev", "places_gained"], IntegerType()),
)


def delivered_table(namespace: Namespace, consumer: str) -> Table:
    return namespace.table(f"delivered_to_{consumer}")


def deliver_changes(
    changes: DataFrame, namespace: Namespace, consumer: str
) -> StreamingQuery:
    """Append undelivered rows to the consumer's table, tagged with the current run number."""
    counter_file = namespace.folder / "runs" / consumer
    run_no = int(counter_file.read_text() or 0) + 1
    counter_file.write_text(str(run_no))
    table = delivered_table(namespace, consumer)
    checkpoint = namespace.checkpoint(f"delivered_to_{consumer}")
    return append_to(
        changes.withColumn("run_no", lit(run_no)), table, checkpoint, every=None
    )


def alert_table(namespace: Namespace) -> Table:
    return namespace.table("deterioration_alerts", "month").ensure(ALERT_SCHEMA)


def read_alerts(namespace: Namespace) -> DataFrame:
    return alert_table(namespace).read().select(ALERT_SCHEMA.names)


def update_alerts(namespace: Namespace, changes: DataFrame, months: list[str]) -> None:
    """Raise and clear alerts for the changed sellers, rewriting only the month partitions whose alerts differ.

    A change affects its own month and the seller's next month with data, however much later, but no earlier month.
    """
    table = alert_table(namespace).recover()
    in_affected_range = col("month") >= array_min(lit(months).cast("array<date>"))
    with Scratch(namespace.spark) as scratch:
        changed_sellers = scratch.store(
            changes.filter(HAS_KEY).select("seller_id").distinct()
        )
        seller_history = (
            summary_table(namespace)
            .read()
            .join(changed_sellers, "seller_id", "left_semi")
        )
        recomputed_alerts = scratch.store(
            find_deteriorating_months(seller_history).filter(in_affected_range)
        )
        existing_alerts = (
            table.read()
            .filter(in_affected_range)
            .join(changed_sellers, "seller_id", "left_semi")
        )
        diff = (
            recomputed_alerts.unionByName(existing_alerts)
            .groupBy(ALERT_SCHEMA.names)
            .count()
            .filter("count = 1")
        )
        changed_months = partition_values(diff, "month")
        updates = recomputed_alerts.filter(
            col("month").cast("string").isin(changed_months)
        )
        table.rewrite(
            changed_months,
            lambda existing: replace_rows(
                existing, changed_sellers, ["seller_id"], updates
            ),
        )


def leaderboard_table(namespace: Namespace) -> Table:
    return namespace.table("leaderboard").ensure(LEADERBOARD_SCHEMA)


def update_leaderboard(namespace: Namespace, _changes: DataFrame, months: list) -> None:
    """Update the monthly top ten sellers.

    Every seller's rank is stored, since a top seller may have had any previous rank. Only changed months are
    re-ranked, and only the ranks of sellers who have ever been in the top ten are shuffled.
    """
    updated_ranks = monthly_ranks(summary_table(namespace).read(months))
    table = namespace.table("revenue_ranks", "month").ensure(updated_ranks.schema)
    table.rewrite(months, lambda _: updated_ranks)
    ranks = table.read()
    top_sellers = ranks.filter(col("rank_now") <= TOP).select("seller_id")
    leaderboard_table(namespace).overwrite(
        rank_movement(ranks.join(top_sellers, "seller_id", "left_semi"))
    )


# Update functions for reports derived from the summary. Each receives a batch's changes and the affected months.
REPORT_UPDATERS = {"alerts": update_alerts, "leaderboard": update_leaderboard}


def _register_reports(
    namespace: Namespace, summary: Table, reports: Collection[str]
) -> None:
    """Backfill each new report from the stored summary and register it in the namespace with a marker file."""
    for report in reports:
        update_report = REPORT_UPDATERS[report]
        marker = namespace.folder / "summary_reports" / report
        if not marker.exists():
            if months := summary.recover().partitions():
                update_report(namespace, summary.read(), months)
            marker.write_text("")


def update_reports(namespace: Namespace, changes: DataFrame, months: list[str]) -> None:
    """Propagate summary changes in the given months to every report registered in the namespace."""
    for marker in (namespace.folder / "summary_reports").children() if months else []:
        REPORT_UPDATERS[marker.name](namespace, changes, months)


def refresh_summary(
    changes: DataFrame,
    namespace: Namespace,
    reports: Collection[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert unconsumed changes into the summary. Nothing is written if there are no new changes.

    `reports` lists the `REPORT_UPDATERS` keys of reports to update as well. They stay registered in the
    namespace, so a later refresh cannot leave one stale.
    """
    _register_reports(namespace, ensure_summary(namespace, changes), reports)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = exclude_rolled_back(namespace, batch_df)
        update_reports(
            namespace, batch_df, apply_changes(namespace, batch_df, batch_id)
        )

    return for_each_batch(
        changes, process_batch, namespace.checkpoint("summary_seller_month"), every
    )
