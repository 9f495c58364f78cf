"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from stallmark import sql_twins
from stallmark.dataset import Dataset
from stallmark.plans.incremental import seller_table
from stallmark.registry import QUERIES
from stallmark.serving.summary import read_summary
from stallmark.sources.catalog import Namespace
from stallmark.sources.feeds import Feeds
from stallmark.streaming import month_close, queries
from stallmark.streaming.layers import follow_csv_feeds
from stallmark.streaming.runner import for_each_joint_batch
from stallmark.streaming.summary import read_alerts, refresh_summary
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import local_path
from tests.odd_tables import make_edge_case_tables
from tests.parallel import precompute_in_parallel
from tests.tables import make_bronze_feeds, write_archive

SQL_EQUIVALENTS = sql_twins.load()
STREAMING_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == queries.__name__ and name in SQL_EQUIVALENTS
]

# Tables that a streaming query treats as static, so they must be complete in the first batch.
STATIC_TABLES = {
    "stream_item_quarantine": "feed_sellers",
    "stream_review_windows": "feed_orders",
}


def split_into_batches(query_name: str, num_batches: int = 3) -> list[dict]:
    """Split the edge-case tables into random batches, except for stream_month_close, which requires arrival order."""
    batches = [{} for _ in range(num_batches)]
    for table, rows in make_edge_case_tables().items():
        random.Random(5).shuffle(rows)
        if query_name == "stream_month_close":
            rows.sort(key=lambda row: row[-1])
        batch_size = (
            len(rows)
            if STATIC_TABLES.get(query_name) == table
            else len(rows) // num_batches + 1
        )
        for index, batch in enumerate(batches):
            batch[table] = rows[index * batch_size : (index + 1) * batch_size]
    return batches


def remove_checkpoint_commit(namespace: Namespace, batch_id: int) -> None:
    """Delete a batch's commit markers to simulate a crash between its writes and the checkpoint commit."""
    markers = list(
        local_path(namespace.folder.path).glob(f"checkpoints/*/commits/*{batch_id}*")
    )
    assert markers
    for marker in markers:
        marker.unlink()


@pytest.fixture(scope="module")
def streamed(request, spark, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in STREAMING_QUERY_NAMES}

    def run_stream(name: str):
        namespace = Namespace.temporary(spark, "waves")
        for batch_id, batch in enumerate(split_into_batches(name)):
            result = QUERIES[name](
                spark, write_archive(folders[name], batch), namespace=namespace
            )
            if batch_id == 1:
                remove_checkpoint_commit(namespace, batch_id)
                QUERIES[name](spark, str(folders[name]), namespace=namespace)
        return result

    yield from precompute_in_parallel(request, run_stream)


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_stream_matches_reference_sql_after_restarts_and_replay(
    streamed, odd_archive, name
):
    assert_matches_sql(streamed(name=name), SQL_EQUIVALENTS[name], odd_archive)


def test_materialized_batch_preserves_nulls_duplicates_and_empty_streams_and_is_cleaned_up(
    spark, namespace, tmp_path
):
    received_batches, files = [], set()

    def record_batch(batch_dfs: dict, _: int) -> None:
        received_batches.append(
            {feed: Counter(df.collect()) for feed, df in batch_dfs.items()}
        )
        files.update(*(df.inputFiles() for df in batch_dfs.values()))

    feeds = ("orders", "order_items")
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    edge_case_rows = {
        feed: make_edge_case_tables()[f"feed_{feed}"] * 2 for feed in feeds
    }
    input_batches = [
        edge_case_rows,
        {**edge_case_rows, "orders": []},
        dict.fromkeys(feeds, []),
    ]
    for batch in input_batches:
        dataset = Dataset(
            spark,
            write_archive(
                tmp_path / "in", {f"feed_{feed}": rows for feed, rows in batch.items()}
            ),
        )
        streams = {feed: dataset.feed_stream(feed) for feed in feeds}
        for_each_joint_batch(
            streams, record_batch, namespace.checkpoint("joint"), None, store=True
        ).awaitTermination()
    assert received_batches == [
        {feed: Counter(rows) for feed, rows in batch.items()} for batch in input_batches
    ]
    assert files and not any(local_path(file).exists() for file in files)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_change_feed_delivers_each_row_exactly_once(spark, namespace, tmp_path):
    rows = make_edge_case_tables()["serving_rows"]
    for batch in ({"serving_rows": rows[:100]}, {"serving_rows": rows[100:]}, {}):
        delivered = queries.serving_change_feed(
            spark, write_archive(tmp_path, batch), namespace=namespace
        )
    assert_same_rows(
        delivered,
        [
            (row[0], 1 if index < 100 else 2, *row[1:-2])
            for index, row in enumerate(rows)
        ],
    )


def test_running_stream_processes_new_files(spark, namespace, tmp_path):
    rows = make_edge_case_tables()["serving_rows"]
    archive = write_archive(tmp_path / "archive", {"serving_rows": rows[:300]})
    write_archive(tmp_path / "upload", {"serving_rows": rows[300:]})
    query = refresh_summary(
        Dataset(spark, archive).table_stream("serving_rows"),
        namespace,
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        (uploaded_file,) = tmp_path.glob("upload/*/*.parquet")
        uploaded_file.rename(
            tmp_path / "archive" / "serving_rows.parquet" / uploaded_file.name
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        read_summary(namespace), SQL_EQUIVALENTS["summary_refresh_stream"], archive
    )


def test_csv_stream_ingests_backdated_files_and_detects_headers_by_position(
    namespace, tmp_path
):
    def write_and_ingest(name: str, text: str, mtime: int) -> None:
        file = tmp_path / "sellers" / name
        file.write_text(text)
        os.utime(file, (mtime, mtime))
        follow_csv_feeds(str(tmp_path), namespace).awaitTermination()

    for feed in Feeds._fields:
        (tmp_path / feed).mkdir()
    write_and_ingest(
        "new.csv",
        "\ufeffseller_id,seller_state,seller_city\nS1,KA,Hub\n,,\n,,seller_city\n",
        1_700_000_000,
    )
    write_and_ingest(
        "years_older.csv", "seller_state,seller_id\nMH,S2\n", 1_600_000_000
    )
    with pytest.raises(
        StreamingQueryException, match="renamed.csv does not start with a header"
    ):
        write_and_ingest("renamed.csv", "STATE,ID,CITY\nTN,S3,Hub\n", 1_700_000_000)
    sellers_df = (
        seller_table(namespace)
        .read()
        .select("seller_id", "seller_state", "seller_city")
    )
    assert_same_rows(
        sellers_df,
        [
            ("S1", "KA", "Hub"),
            (None, None, None),
            (None, None, "seller_city"),
            ("S2", "MH", None),
        ],
    )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.stallmark.bytesPerBatch", "1")
    rows = make_edge_case_tables()["serving_rows"]
    namespace = Namespace.temporary(session, "backlog")
    for batch in (rows[:300], rows[300:]):
        archive = write_archive(tmp_path, {"serving_rows": batch})
    summary = queries.summary_refresh_stream(session, archive, namespace)
    assert_matches_sql(summary, SQL_EQUIVALENTS["summary_refresh_stream"], archive)
    assert (
        len(list(local_path(namespace.folder.path).glob("checkpoints/*/commits/[0-9]")))
        == 2
    )


def test_report_added_later_is_backfilled_and_stays_current(spark, namespace, tmp_path):
    jobs = [
        queries.summary_refresh_stream,
        queries.stream_deterioration_alerts,
        queries.summary_refresh_stream,
    ]
    rows = sorted(make_edge_case_tables()["serving_rows"], key=lambda row: row[1] or "")
    for job, batch in zip(jobs, (rows[:400], rows[400:550], rows[550:])):
        job(
            spark, write_archive(tmp_path, {"serving_rows": batch}), namespace=namespace
        )
    assert_matches_sql(
        read_alerts(namespace), SQL_EQUIVALENTS["stream_deterioration_alerts"], tmp_path
    )


def test_closed_month_is_immutable_and_late_arrivals_are_stored_separately(
    spark, namespace
):
    arrivals = [
        ("2025-02-14 23:59:59", "O1"),
        ("2025-02-15", "O2"),
        ("2025-02-01", "O3"),
    ]
    closed_month_snapshots = []
    for batch_id, (arrived_at, order_id) in enumerate(arrivals):
        orders_df = make_bronze_feeds(
            spark,
            arrived_at,
            orders=[(order_id, None, None, "2025-01-31", None, None, "A")],
        ).orders
        month_close.close_batch(namespace, orders_df, batch_id)
        closed_month_snapshots.append(
            month_close.closed_months_table(namespace).read().collect()
        )
    january = [("A", date(2025, 1, 1), 1, 0, 0.0, 1)]
    assert closed_month_snapshots == [[], january, january]
    assert_same_rows(
        month_close.late_arrivals_table(namespace).read().select("order_id"),
        [("O2",), ("O3",)],
    )
