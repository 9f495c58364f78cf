"""Test the export, strict load and summary steps. All malformed records are synthetic."""

import os
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from stallmark.dataset import Dataset
from stallmark.schemas import EXPORT_COLUMNS, GOLD_SCHEMA
from stallmark.serving import load
from stallmark.serving.export import export_scorecard
from stallmark.serving.load import (
    LoadReport,
    load_folder,
    load_history,
    load_lines,
    serving_table,
)
from stallmark.serving.publish import merge_new_rows, publish_snapshot
from stallmark.serving.rollback import roll_back_loads
from stallmark.serving.summary import null_key_table, read_summary, summary_table
from stallmark.sources.catalog import Table
from stallmark.streaming.summary import leaderboard_table
from tests.compare import assert_same_rows
from tests.faults import data_files, stopped_at
from tests.odd_tables import BAD_LINES, GOOD_LINES, HEADER
from tests.tables import make_df

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


class Stage:
    """A staging folder that sets each file's modification time one minute after the previous file's."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._clock = count(1_700_000_000, 60)

    def put(self, name: str, *records: tuple) -> None:
        file = Path(self.path, name)
        file.parent.mkdir(parents=True, exist_ok=True)
        lines = [
            f"{seller},{state},{month},1,{revenue},0,0,5"
            for seller, state, month, revenue in records
        ]
        file.write_text("\n".join([HEADER, *lines, ""]))
        os.utime(file, (next(self._clock),) * 2)


@pytest.fixture
def stage(tmp_path) -> Stage:
    return Stage(tmp_path / "stage")


def collect_summary(namespace) -> list:
    return (
        read_summary(namespace)
        .select("seller_id", "seller_state", "month", "revenue")
        .collect()
    )


def test_export_writes_single_uncompressed_csv_with_header(spark, tmp_path):
    df = make_df(
        spark,
        GOLD_SCHEMA,
        [(" S1", 'K,"A"', JANUARY, 3, 123456789.5, None, None, 4.5)] * 2,
    )
    for _ in range(2):
        export_scorecard(df, str(tmp_path), single_file=True)
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().splitlines() == [
        HEADER,
        *[' S1,"K,""A""",2025-01-01,3,123456789.50,,,4.5'] * 2,
    ]


def test_files_load_once_and_summary_keeps_latest_metrics(namespace, stage):
    stage.put(
        "a 100%[1].csv",
        ("A", "KA", JANUARY, 10),
        ("B", "MH", JANUARY, 20),
        ("", "MH", JANUARY, 1),
    )
    assert load_folder(namespace, stage.path) == LoadReport(
        files_loaded=1, rows_loaded=3
    )
    merge_new_rows(namespace)
    initial_files = data_files(summary_table(namespace))

    stage.put("notes.txt", ("A", "KA", JANUARY, 99))
    assert load_folder(namespace, stage.path) == LoadReport()
    merge_new_rows(namespace)
    assert data_files(summary_table(namespace)) == initial_files

    stage.put(
        "z/b.csv",
        ("A", "TN", JANUARY, "NULL"),
        ("A", "TN", FEBRUARY, 5),
        ("B", "MH", JANUARY, 21),
    )
    stage.put("y/c.csv", ("B", "MH", JANUARY, 23), ("B", "MH", JANUARY, 22))
    assert load_folder(namespace, stage.path) == LoadReport(
        files_loaded=2, rows_loaded=5
    )
    merge_new_rows(namespace)
    expected = [
        ("A", "KA", JANUARY, None),
        ("A", "TN", FEBRUARY, 5),
        ("B", "MH", JANUARY, 22),
    ]
    assert_same_rows(collect_summary(namespace), expected)
    assert_same_rows(
        null_key_table(namespace).read().select("seller_id", "line_no"), [(None, 4)]
    )


@pytest.mark.parametrize("revenue", ["oops", "1,2", "10000000000"])
def test_malformed_record_aborts_entire_load_until_fixed(namespace, stage, revenue):
    stage.put("good.csv", ("A", "KA", JANUARY, 1))
    stage.put("bad.csv", ("B", "KA", JANUARY, 2), ("C", "KA", JANUARY, revenue))
    assert load_folder(namespace, stage.path) == LoadReport(
        loads_aborted=1, files_aborted=2
    )
    assert serving_table(namespace).read().isEmpty()
    assert_same_rows(
        load_history(namespace).read().select("records", "first_bad_line"),
        [(1, None), (2, 3)],
    )
    stage.put("bad.csv", ("B", "KA", JANUARY, 2))
    assert load_folder(namespace, stage.path) == LoadReport(
        files_loaded=2, rows_loaded=2
    )


def test_uploads_with_same_timestamp_are_separate_loads(namespace, stage):
    stage.put("one/good.csv", ("A", "KA", JANUARY, 1))
    stage.put("two/bad.csv", ("B", "KA", JANUARY, "oops"))
    stage.put("three/bad.csv", ("C", "KA", JANUARY, "oops"))
    for file in Path(stage.path).glob("*/*.csv"):
        os.utime(file, (1_700_000_000,) * 2)
    assert load_folder(namespace, stage.path) == LoadReport(
        1, 1, loads_aborted=2, files_aborted=2
    )


def test_crash_before_recording_load_history_does_not_duplicate_rows(namespace, stage):
    stage.put("b.csv", ("B", "KA", JANUARY, 1))
    with stopped_at(load, "_record_attempts"):
        load_folder(namespace, stage.path)
    stage.put("a.csv", ("A", "KA", JANUARY, 1))
    assert load_folder(namespace, stage.path) == LoadReport(
        files_loaded=1, rows_loaded=1
    )
    assert_same_rows(serving_table(namespace).read().select("seller_id"), "AB")


def test_load_lines_skips_already_loaded_files(spark, namespace, odd_archive):
    first, second = (
        load_lines(namespace, Dataset(spark, odd_archive).stage_lines) for _ in range(2)
    )
    assert first == LoadReport(
        files_loaded=4, rows_loaded=18, loads_aborted=15, files_aborted=30
    )
    assert second == LoadReport(loads_aborted=15, files_aborted=30)
    assert serving_table(namespace).read().count() == 18


def test_publish_is_idempotent_and_rejects_revenue_overflow(spark, namespace):
    def make_snapshot(revenue: float):
        return make_df(
            spark, GOLD_SCHEMA, [("A", "K\nA", JANUARY, 1, revenue, 0, 0.0, 5.0)]
        )

    assert publish_snapshot(namespace, make_snapshot(1.25), "monday").rows_loaded == 1
    assert publish_snapshot(namespace, make_snapshot(2.5), "monday") == LoadReport()
    assert (
        publish_snapshot(namespace, make_snapshot(1e10), "tuesday").loads_aborted == 1
    )
    assert collect_summary(namespace) == [("A", "K\nA", JANUARY, Decimal("1.25"))]
    assert (
        publish_snapshot(namespace, make_snapshot(3.75), "wednesday").rows_loaded == 1
    )
    assert collect_summary(namespace) == [("A", "K\nA", JANUARY, Decimal("3.75"))]
    for view, expected_count in (
        ("serving_seller_month", 2),
        ("summary_seller_month", 1),
    ):
        view_df = spark.sql(f"SELECT * FROM {namespace.name}.{view}")
        assert (
            view_df.columns == list(EXPORT_COLUMNS)
            and view_df.count() == expected_count
        )


def test_each_kind_of_malformed_line_aborts_file_load(namespace, tmp_path):
    lines = [*BAD_LINES, 'S001,"K"A,2024-01-01,3,10.50,1,0.3,4.5']
    for index, line in enumerate(lines):
        (tmp_path / "stage" / str(index)).mkdir(parents=True)
        (tmp_path / "stage" / str(index) / "a.csv").write_text(
            "\n".join([HEADER, GOOD_LINES[0], line, GOOD_LINES[1]])
        )
    assert load_folder(namespace, str(tmp_path / "stage")) == LoadReport(
        0, 0, len(lines), len(lines)
    )
    load_stats = (
        load_history(namespace)
        .read()
        .select("records", "bad_records", "first_bad_line")
    )
    assert_same_rows(load_stats, [(3, 1, 3)] * len(lines))


def test_rollback_recovers_from_crash_and_refresh_does_not_restore_rows(
    namespace, stage
):
    stage.put("one/a.csv", ("A", "KA", JANUARY, 10))
    stage.put("two/a.csv", ("A", "TN", JANUARY, 99), ("B", "TN", FEBRUARY, 99))
    load_folder(namespace, stage.path)
    merge_new_rows(namespace, ["leaderboard"])
    stage.put("unmerged/a.csv", ("C", "TN", JANUARY, 99))
    stage.put("later/a.csv", ("D", "DL", JANUARY, 5))
    load_folder(namespace, stage.path)

    rollback_range = (
        "2023-11-14 22:14:20",
        "2023-11-14 22:16:20",
    )  # Covers the second and third loads.
    with stopped_at(
        Table, "rewrite", lambda table, *_: table == serving_table(namespace)
    ):
        roll_back_loads(namespace, *rollback_range)
    merge_new_rows(namespace)
    assert [roll_back_loads(namespace, *rollback_range) for _ in range(2)] == [3, 0]
    assert load_folder(namespace, stage.path) == LoadReport()
    merge_new_rows(namespace)
    assert_same_rows(
        collect_summary(namespace), [("A", "KA", JANUARY, 10), ("D", "DL", JANUARY, 5)]
    )
    assert_same_rows(serving_table(namespace).read().select("seller_id"), "AD")
    assert_same_rows(
        leaderboard_table(namespace).read().select("seller_id", "rank_now"),
        [("A", 1), ("D", 2)],
    )
