"""I/O cost tests: how many records the jobs read and write."""

import pytest

from stallmark.dataset import Dataset
from stallmark.plans.bronze import read_bronze, write_bronze, with_row_hash
from stallmark.plans.end_to_end import SUMMARY_CHECKS, write_health_checks
from stallmark.plans.gold import build_gold, compute_monthly_measures
from stallmark.plans.incremental import apply_increment, read_scorecard
from stallmark.plans.silver import (
    build_silver,
    flag_listed_sellers,
    clean_orders,
    filter_orphan_lines,
    read_silver,
)
from stallmark.registry import QUERIES
from stallmark.sources.catalog import Namespace
from stallmark.sources.feeds import Feeds
from stallmark.sources.scratch import materialize
from stallmark.streaming.layers import maintain_scorecard
from tests.compare import assert_same_rows
from tests.measure import measure_io

ORDERS_PER_DAY = 400


def make_daily_feeds(spark, start_day: int, end_day: int) -> Feeds:
    """Build feeds for a range of days. Lines arrive a day before their order; deliveries and reviews a day after."""

    def make_feed(lag_days: int, *columns: str):
        range_df = spark.range(
            (start_day - lag_days) * ORDERS_PER_DAY,
            (end_day - lag_days) * ORDERS_PER_DAY,
            1,
            2,
        )
        purchase_ts_expr = f"timestamp_ntz'2020-01-01' + make_dt_interval(int(id div {ORDERS_PER_DAY})) AS bought"
        id_exprs = (
            "format_string('O%07d', id) AS order_id",
            "concat('S', id % 20) AS seller_id",
        )
        base_df = range_df.selectExpr(*id_exprs, purchase_ts_expr)
        lineage_exprs = (
            "'day.csv' AS _source_file",
            f"bought + INTERVAL {lag_days} DAYS AS _ingested_at",
        )
        return base_df.selectExpr(*columns, *lineage_exprs)

    def make_orders(lag_days: int, delivered_at: str):
        ts_exprs = (
            "string(bought) AS order_purchase_ts",
            "string(bought) AS estimated_delivery_at",
            delivered_at,
        )
        return make_feed(
            lag_days,
            "order_id",
            "'C1' AS customer_id",
            "'sent' AS order_status",
            *ts_exprs,
            "seller_id",
        )

    amount_exprs = ("'1' AS quantity", "'2.50' AS unit_price", "'0' AS freight_value")
    return Feeds(
        make_feed(0, "seller_id", "'KA' AS seller_state", "'Hub' AS seller_city").limit(
            20
        ),
        make_orders(0, "string(NULL) AS delivered_at").union(
            make_orders(1, "string(bought + INTERVAL 1 DAY)")
        ),
        make_feed(
            -1,
            "order_id",
            "'1' AS item_no",
            "seller_id",
            "'PR1' AS product_id",
            *amount_exprs,
        ),
        make_feed(
            1,
            "order_id AS review_id",
            "order_id",
            "'4' AS review_score",
            "string(bought) AS review_ts",
        ),
    )


def test_daily_increment_costs_fraction_of_rebuild_regardless_of_history_size(
    spark, tmp_path
):
    def measure_costs(history_days: int) -> tuple:
        namespace = Namespace.temporary(spark, "costs")
        history = make_daily_feeds(spark, 1000 - history_days, 1000)
        increment = make_daily_feeds(spark, 1000, 1001)
        build_io = measure_io(
            spark, tmp_path, lambda: apply_increment(namespace, history, "history")
        )
        return build_io, measure_io(
            spark, tmp_path, lambda: apply_increment(namespace, increment, "day")
        )

    (_, io_after_quarter), (rebuild_io, io_after_two_years) = measure_costs(
        90
    ), measure_costs(730)
    for metric in ("read", "written"):
        assert io_after_two_years[metric] < 0.03 * rebuild_io[metric]
        assert io_after_two_years[metric] < 1.5 * io_after_quarter[metric]


def test_increment_scans_source_archive_once(spark, namespace, tmp_path):
    archive = make_daily_feeds(spark, 900, 1001)
    apply_increment(namespace, make_daily_feeds(spark, 999, 1000), "history")
    metrics = measure_io(
        spark,
        tmp_path,
        lambda: apply_increment(namespace, archive.since("2022-09-27"), "day"),
    )
    assert metrics["read"] < 1.2 * sum(df.count() for df in archive)
    assert (
        read_scorecard(namespace).selectExpr("sum(orders)").first()[0]
        == 3 * ORDERS_PER_DAY
    )


def test_stored_row_hash_size_is_close_to_32_bytes(spark, namespace):
    table = namespace.table("hashes")
    table.overwrite(
        with_row_hash(
            spark.range(0, 20_000, 1, 1).selectExpr("string(id) AS id")
        ).select("_row_hash")
    )
    assert sum(file.size() for file in table.folder.children()) < 40 * 20_000


def test_build_silver_does_not_shuffle_unique_orders(spark, namespace, tmp_path):
    feeds = make_daily_feeds(spark, 0, 50)
    orders = feeds.orders.filter("delivered_at IS NULL OR order_id LIKE '%00'")
    bronze_counts = write_bronze(namespace, feeds._replace(orders=orders))
    metrics = measure_io(spark, tmp_path, lambda: build_silver(namespace))
    assert metrics["shuffled_bytes"] < 25 * bronze_counts["orders"]
    assert_same_rows(
        read_silver(namespace).orders,
        clean_orders(read_bronze(namespace).orders).collect(),
    )


def test_write_bronze_counts_rows_without_reading_them_back(spark, namespace, tmp_path):
    feeds = Feeds(*map(materialize, make_daily_feeds(spark, 0, 5)))
    metrics = measure_io(spark, tmp_path, lambda: write_bronze(namespace, feeds))
    assert metrics["read"] == metrics["written"] == 8020


def test_health_checks_scan_silver_once_and_bronze_only_after_restart(
    spark, namespace, tmp_path
):
    bronze_counts = write_bronze(namespace, make_daily_feeds(spark, 0, 5))
    silver_count = sum(table.count() for table in build_silver(namespace))
    build_gold(namespace)
    assert (
        measure_io(
            spark, tmp_path, lambda: write_health_checks(namespace, bronze_counts)
        )["read"]
        < 1.05 * silver_count
    )
    checks = {name: namespace.read(name).collect() for name in SUMMARY_CHECKS}
    restart_metrics = measure_io(
        spark, tmp_path, lambda: write_health_checks(namespace)
    )
    assert restart_metrics["read"] < 1.05 * silver_count + sum(bronze_counts.values())
    for name, rows in checks.items():
        assert_same_rows(namespace.read(name), rows)


def test_sequential_ids_and_timestamps_compress_well(spark, namespace):
    ts_expr = "timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, 0, id) AS review_ts"
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "concat('R', id) AS review_id", ts_expr
    )
    table = namespace.table("reviews")
    assert_same_rows(table.overwrite(df), df.collect())
    assert sum(file.size() for file in table.folder.children()) < 20_000


def test_flag_listed_sellers_does_not_shuffle_an_id_per_line(spark, tmp_path):
    session = spark.newSession()
    # The seller master's IDs fit within this threshold on disk, but not in memory.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    columns = (f"string(id) AS seller_{name}" for name in ("id", "state", "city"))
    sellers = materialize(session.range(0, 2000, 1, 1).selectExpr(*columns))
    lines = materialize(
        session.range(0, 400_200, 1, 1).selectExpr("string(id % 2001) AS seller_id")
    )
    metrics = measure_io(session, tmp_path, lambda: flag_listed_sellers(lines, sellers))
    assert metrics["shuffled"] < 5_000
    assert_same_rows(
        filter_orphan_lines(flag_listed_sellers(lines, sellers))
        .groupBy("seller_id")
        .count(),
        [("2000", 200)],
    )


def test_scorecard_shuffles_orders_once_for_line_and_review_joins(cluster, tmp_path):
    def make_table(row_count: int, *columns: str):
        return materialize(
            cluster.range(0, row_count, 1, 1).selectExpr(
                "string(id) AS order_id", *columns
            )
        )

    orders = make_table(
        10_000,
        "if(id = 0, NULL, 'S1') AS seller_id",
        "date'2020-01-01' AS month",
        "false AS late",
    )
    lines = make_table(
        100,
        "if(id = 1, 'S2', 'S1') AS seller_id",
        "2 AS quantity",
        "2.5D AS unit_price",
    )
    reviews = make_table(100, "if(id < 3, nullif(int(id), 1) * 2, 4) AS review_score")
    monthly = compute_monthly_measures(orders, lines, reviews).select(
        "seller_id", "orders", "revenue", "avg_review_score"
    )
    assert measure_io(cluster, tmp_path, monthly.collect)["shuffled"] < 11_000
    assert_same_rows(monthly, [("S1", 9_999, 495.0, 4.0), (None, 1, None, None)])


def test_scorecard_stream_reads_each_source_row_once(spark, namespace, tmp_path):
    for day in (1, 2):
        feeds = make_daily_feeds(spark, day, day + 1)
        streams = {}
        for feed in ("orders", "order_items", "order_reviews"):
            df = feeds.named()[feed]
            path = str(tmp_path / feed)
            df.write.parquet(path, "append")
            streams[feed] = spark.readStream.schema(df.schema).parquet(path)
        query = maintain_scorecard(feeds._replace(**streams), namespace)
        query.awaitTermination()
        assert (
            sum(batch["numInputRows"] for batch in query.recentProgress)
            == 4 * ORDERS_PER_DAY
        )


# Maximum scans of the order lines per check, counting both the feed and the check's materialized copy.
SCAN_COUNTS = {
    "quarantine_audit": 1,
    "layer_row_counts": 1,
    "null_audit": 1,
    "revenue_reconciliation": 1,
    "gold_seller_month": 1,
    "unpriced_revenue_estimate": 3,
    "overpriced_line_inflation": 3,
}


@pytest.fixture(scope="module")
def mostly_lines(spark, data_dir, tmp_path_factory):
    """Write an archive in which order lines far outnumber the rows of all other tables combined."""
    archive_dir = tmp_path_factory.mktemp("mostly_lines")
    for feed in Feeds._fields:
        df = Dataset(spark, str(data_dir / "sf0.001")).table(f"feed_{feed}")
        replicated_df = df.selectExpr(
            "*", f"explode(sequence(1, {30 if feed == 'order_items' else 1}))"
        ).drop("col")
        replicated_df.write.parquet(str(archive_dir / f"feed_{feed}.parquet"))
    return str(archive_dir)


@pytest.mark.parametrize("name", SCAN_COUNTS)
def test_order_line_scans_stay_within_limit(cluster, mostly_lines, tmp_path, name):
    metrics = measure_io(
        cluster, tmp_path, lambda: QUERIES[name](cluster, mostly_lines).collect()
    )
    assert (
        metrics["read"]
        < (SCAN_COUNTS[name] + 0.2) * Dataset(cluster, mostly_lines).lines.count()
    )
