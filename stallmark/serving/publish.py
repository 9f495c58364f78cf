"""Publish a scorecard snapshot: export it, load it exactly once, and merge it into the summary."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from stallmark.serving.export import export_scorecard
from stallmark.serving.load import LoadReport, load_folder, serving_table
from stallmark.serving.summary import rollback_log_location
from stallmark.sources.catalog import Namespace
from stallmark.sources.files import Location
from stallmark.streaming.summary import refresh_summary


def _snapshot_stage_location(namespace: Namespace, snapshot: str) -> Location:
    return namespace.folder / "stage" / snapshot


def stage_snapshot(namespace: Namespace, scorecard: DataFrame, snapshot: str) -> None:
    """Export the scorecard to the stage as a named snapshot. A completed export is never overwritten."""
    location = _snapshot_stage_location(namespace, snapshot)
    if not (location / "_staged").exists():
        export_scorecard(scorecard, location.path)
        (location / "_staged").write_text("")


def load_snapshot(namespace: Namespace, snapshot: str) -> LoadReport:
    """Append a staged snapshot to the serving table, unless it is already loaded or has a bad record."""
    return load_folder(namespace, _snapshot_stage_location(namespace, snapshot).path)


def merge_new_rows(
    namespace: Namespace,
    reports: Collection[str] = (),
    trigger_interval: str | None = None,
) -> None:
    """Merge unprocessed serving rows into the summary, skipping loads that have since been rolled back."""
    changes = serving_table(namespace).read_appends(
        ignoreMissingFiles=bool(rollback_log_location(namespace).children())
    )
    refresh_summary(changes, namespace, reports, trigger_interval).awaitTermination()


def publish_snapshot(
    namespace: Namespace, scorecard: DataFrame, snapshot: str
) -> LoadReport:
    """Publish a snapshot to the summary. Rerunning with the same name only completes any unfinished steps.

    A snapshot with a bad record leaves the serving table and the summary unchanged. The failure appears in the
    report and the load history, and does not block later snapshots.
    """
    stage_snapshot(namespace, scorecard, snapshot)
    report = load_snapshot(namespace, snapshot)
    merge_new_rows(namespace)
    return report
