"""Restartable pipeline from raw CSV directories to the served scorecard and business reports.

Each run records a fingerprint of its input files and the steps it completed. A call with the same files resumes
that run; new or changed files start a new run, which rebuilds the layers and publishes a new snapshot.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from stallmark.functions.money import MONEY_PART_COLUMNS, line_revenue_parts
from stallmark.plans.bronze import ingest_feeds, read_bronze
from stallmark.plans.gold import GOLD_TABLE, build_gold
from stallmark.plans.silver import LEGACY_SELLER_COUNT, build_silver, read_silver
from stallmark.quality import counts, revenue
from stallmark.reports.answers import business_answers
from stallmark.schemas import SELLER_MONTH
from stallmark.serving.load import load_history
from stallmark.serving.publish import load_snapshot, merge_new_rows, stage_snapshot
from stallmark.serving.summary import read_summary, summary_name
from stallmark.session import run_concurrently
from stallmark.sources.catalog import Namespace
from stallmark.sources.files import Location, list_files
from stallmark.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

STEPS = ("bronze", "silver", "gold", "checks", "export", "load", "merge", "reports")

# Health checks that produce only a few rows, regardless of input size.
SUMMARY_CHECKS = ("check_row_counts", "check_nulls", "check_revenue")


class LoadAborted(RuntimeError):
    """Raised when the scorecard contains a record that cannot be loaded into the serving table."""


def _fingerprint_inputs(namespace: Namespace, input_dir: str) -> str:
    """Return a fingerprint that changes when a file under `input_dir` is added, removed or modified."""
    files = list_files(namespace.spark, input_dir)
    file_count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64(*files.columns))
    ).first()
    return f"{file_count} files, digest {digest}"


def build_health_checks(
    namespace: Namespace, ingested_counts: Mapping[str, int] | None = None
) -> dict[str, DataFrame]:
    """Build the data quality checks for manual review of the stored scorecard.

    The checks share one scan of each silver table. Bronze is scanned only if the per-feed `ingested_counts` are omitted.
    """
    bronze = read_bronze(namespace)
    silver = read_silver(namespace)
    gold = namespace.table(GOLD_TABLE).read()
    bronze_dfs = {f"bronze_{feed}": df for feed, df in bronze.named().items()}
    null_check_targets = {
        "silver_orders": (silver.orders, "delivered_at"),
        "silver_items": (silver.items, "unit_price"),
        GOLD_TABLE: (gold, "revenue"),
    }
    totals = materialize(
        counts.null_counts(null_check_targets, {"silver_items": line_revenue_parts()})
    )
    known_counts = dict(totals.select("stage", "row_count").collect())
    known_counts |= {
        f"bronze_{feed}": count for feed, count in (ingested_counts or {}).items()
    }
    return {
        "check_row_counts": counts.row_counts(
            {**bronze_dfs, **silver.named(), GOLD_TABLE: gold}, known_counts
        ),
        "check_nulls": totals.drop(*MONEY_PART_COLUMNS),
        "check_volume": counts.volume_profile(gold),
        "check_revenue": revenue.reconcile_revenue(
            gold, totals.filter("stage = 'silver_items'"), summed=True
        ),
    }


def write_health_checks(
    namespace: Namespace, ingested_counts: Mapping[str, int] | None = None
) -> None:
    """Write the health check tables and log the summary checks."""
    checks = build_health_checks(namespace, ingested_counts)
    run_concurrently(
        namespace.spark,
        [partial(namespace.table(name).overwrite, df) for name, df in checks.items()],
    )
    for name in SUMMARY_CHECKS:
        for row in namespace.table(name).read().collect():
            log.info("%s: %s", name, row.asDict())


def write_reports(namespace: Namespace) -> None:
    """Write the business reports. They read from the summary, which never double-counts."""
    reports = business_answers(namespace.spark, summary_name(namespace))
    run_concurrently(
        namespace.spark,
        [partial(namespace.table(name).overwrite, df) for name, df in reports.items()],
    )


def _load_or_raise(namespace: Namespace, snapshot: str) -> None:
    """Load the snapshot and raise if the load aborts, so that the run does not report stale data."""
    if load_snapshot(namespace, snapshot).loads_aborted:
        raise LoadAborted(
            f"snapshot {snapshot!r} has bad records; see {load_history(namespace).name}"
        )


def run_scorecard(
    input_dir: str,
    namespace: Namespace,
    stop_after: str = STEPS[-1],
    legacy_seller_count: int = LEGACY_SELLER_COUNT,
) -> list[str]:
    """Run the pipeline on `<input_dir>/<feed>` up to and including `stop_after`. Return the steps that ran."""
    requested_steps = STEPS[: STEPS.index(stop_after) + 1]
    run_dir = _resolve_run_location(
        namespace,
        f"{_fingerprint_inputs(namespace, input_dir)}, {legacy_seller_count} legacy sellers",
    )
    ingested_counts: dict[str, int] = {}
    step_funcs: dict[str, Callable[[], object]] = {
        "bronze": lambda: ingested_counts.update(ingest_feeds(input_dir, namespace)),
        "silver": lambda: build_silver(namespace, legacy_seller_count),
        "gold": lambda: build_gold(namespace),
        "checks": lambda: write_health_checks(namespace, ingested_counts),
        "export": lambda: stage_snapshot(
            namespace, namespace.table(GOLD_TABLE).read(), run_dir.name
        ),
        "load": lambda: _load_or_raise(namespace, run_dir.name),
        "merge": lambda: merge_new_rows(namespace),
        "reports": lambda: write_reports(namespace),
    }
    pending_steps = [step for step in requested_steps if not (run_dir / step).exists()]
    for step in pending_steps:
        log.info("run %s: starting %s", run_dir.name, step)
        with scratch_scope():
            step_funcs[step]()
        (run_dir / step).write_text("")
    return pending_steps


def _resolve_run_location(namespace: Namespace, fingerprint: str) -> Location:
    """Return the latest run's progress directory if its input fingerprint matches; otherwise start a new run."""
    runs_dir = namespace.folder / "scorecard_runs"
    run_id = max((int(run_dir.name) for run_dir in runs_dir.children()), default=0)
    if (runs_dir / str(run_id) / "inputs").read_text() != fingerprint:
        run_id += 1
        (runs_dir / str(run_id) / "inputs").write_text(fingerprint)
    return runs_dir / str(run_id)


def annotated_summary(namespace: Namespace) -> DataFrame:
    """Return the summary with a `top_rank` for top sellers and a `deteriorating` flag."""
    summary = read_summary(namespace)
    top_sellers = (
        namespace.table("top_sellers")
        .read()
        .selectExpr(*SELLER_MONTH, "rank_now AS top_rank")
    )
    deteriorating = (
        namespace.table("deteriorating_sellers")
        .read()
        .selectExpr(*SELLER_MONTH, "true AS deteriorating")
    )
    annotated = summary.join(top_sellers, SELLER_MONTH, "left").join(
        deteriorating, SELLER_MONTH, "left"
    )
    return annotated.select(*summary.columns, "top_rank", "deteriorating").fillna(
        False, ["deteriorating"]
    )
