"""End-to-end CLI tests, from synthetic CSV input to the scorecard in the serving layer."""

import re
from pathlib import Path

import pytest

from stallmark import cli
from stallmark.plans.end_to_end import STEPS, annotated_summary, run_scorecard
from stallmark.plans.incremental import read_scorecard
from stallmark.registry import QUERIES
from stallmark.reports.answers import QUESTIONS
from stallmark.serving.load import serving_table
from stallmark.serving.summary import read_summary
from stallmark.sources.catalog import Namespace
from stallmark.streaming.summary import leaderboard_table
from tests.compare import assert_same_rows
from tests.odd_tables import BAD_LINES, GOOD_LINES, HEADER


@pytest.fixture
def stallmark(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def raw(stallmark, tmp_path):
    stallmark("generate", tmp_path / "raw")
    return tmp_path / "raw"


def test_stopped_run_resumes_and_detects_all_injected_defects(
    stallmark, raw, namespace
):
    def read_table(table_name: str):
        return namespace.table(table_name).read()

    run_args = ("run", raw, "--namespace", namespace.name)
    assert "steps run: bronze, silver, gold, checks, export, load\n" in stallmark(
        *run_args, "--stop-after", "load"
    )
    assert "steps run: merge, reports\n" in stallmark(*run_args)
    assert "steps run: none\n" in stallmark(*run_args)

    assert dict(read_table("check_row_counts").drop("layer").collect()) == {
        "bronze_sellers": 40,
        "bronze_orders": 6120,
        "bronze_order_items": 15000,
        "bronze_order_reviews": 6000,
        "silver_sellers": 40,
        "silver_orders": 6000,
        "silver_items": 14910,
        "silver_rejects": 90,
        "silver_reviews": 6000,
        "gold_seller_month": 240,
    }
    null_counts_df = read_table("check_nulls").select("column_name", "null_count")
    assert dict(null_counts_df.collect()) == {
        "delivered_at": 300,
        "unit_price": 200,
        "revenue": 0,
    }
    assert [row[2:] for row in sorted(read_table("check_volume").collect())] == [
        (n, n) for n in (26, 23, 26, 25, 26, 24)
    ]
    assert read_table("check_revenue").first().difference == 0
    assert (
        read_table("late_share_by_seller").count(),
        read_table("late_share_by_state").count(),
    ) == (40, 8)
    summary_counts_df = annotated_summary(namespace).selectExpr(
        "count(*)", "count(top_rank)", "count_if(deteriorating)"
    )
    assert summary_counts_df.first() == (
        240,
        60,
        read_table("deteriorating_sellers").count(),
    )

    (raw / "orders" / "more.csv").write_text(
        "order_id,seller_id,order_purchase_ts\nO900000,S001,2025-07-01\n"
    )
    assert run_scorecard(str(raw), namespace) == list(STEPS)
    assert (
        serving_table(namespace).read().count(),
        annotated_summary(namespace).count(),
    ) == (481, 241)


def test_incremental_scorecard_matches_full_rebuild(spark, stallmark, raw, namespace):
    rebuild_namespace = Namespace.temporary(spark, "rebuilt")
    stallmark("follow", raw, "--namespace", namespace.name)
    (raw / "sellers" / "more.csv").write_text(
        "seller_id,seller_state,seller_city\nS001,AA,Hub\nS999,KA,Hub\n"
    )
    stallmark("follow", raw, "--namespace", namespace.name)
    stallmark("run", raw, "--namespace", rebuild_namespace.name, "--stop-after", "gold")
    assert_same_rows(
        read_scorecard(namespace), rebuild_namespace.table("gold_seller_month").read()
    )
    assert namespace.table("silver_rejects").read().isEmpty()
    assert "rows_loaded=240," in stallmark(
        "publish", "july", "--namespace", namespace.name
    )
    assert read_summary(namespace).count() == 240


def test_aborted_load_fails_command_without_blocking_other_loads(
    stallmark, namespace, tmp_path
):
    for upload, line in (("good", GOOD_LINES[0]), ("bad", BAD_LINES[1])):
        (tmp_path / "stage" / upload).mkdir(parents=True)
        (tmp_path / "stage" / upload / "export.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(SystemExit, match="load_history"):
        stallmark("load", tmp_path / "stage", "--namespace", namespace.name)
    stallmark("refresh", "--namespace", namespace.name, "--report", "leaderboard")
    assert_same_rows(
        leaderboard_table(namespace).read().select("seller_id", "rank_now"),
        [("S001", 1)],
    )

    # Simulate a non-persistent catalog, which loses the summary view and table between commands.
    namespace.spark.sql(f"DROP VIEW {namespace.name}.summary_seller_month")
    namespace.spark.sql(f"DROP TABLE {namespace.name}.summary_state")
    answers = stallmark("answers", "--namespace", namespace.name)
    assert (
        all(question in answers for question in QUESTIONS)
        and answers.count("S001") == 2
    )
    assert "rows withdrawn: 1" in stallmark(
        "withdraw", "2000-01-01", "3000-01-01", "--namespace", namespace.name
    )
    assert "S001" not in stallmark("answers", "--namespace", namespace.name)


def test_query_accepts_only_supported_options(
    spark, stallmark, sample_archive, tmp_path
):
    stallmark(
        "query",
        "top_sellers",
        sample_archive,
        "--set",
        "top=2",
        "--output",
        tmp_path / "top",
    )
    assert {
        row.rank_now for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1, 2}
    with pytest.raises(SystemExit, match="does not take bottom"):
        stallmark("query", "top_sellers", sample_archive, "--set", "bottom=2")


def test_every_query_is_listed_and_documented(stallmark):
    assert [line.split()[0] for line in stallmark("queries").splitlines()] == list(
        QUERIES
    )
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
