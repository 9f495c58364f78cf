"""Test the bronze, silver and gold layers and the business reports against hand-computed results."""

import hashlib
from datetime import date, datetime

import pytest

from stallmark.plans import gold, silver
from stallmark.plans.bronze import (
    ingest_feeds,
    read_bronze_lineage,
    read_bronze,
    write_bronze,
    with_row_hash,
)
from stallmark.plans.checked_gold import build_and_check_gold
from stallmark.plans.end_to_end import build_health_checks
from stallmark.quality.revenue import reconcile_revenue
from stallmark.reports import lateness, rankings, trends
from stallmark.schemas import FEED_COLUMNS
from stallmark.sources.catalog import Namespace
from tests.compare import assert_same_rows
from tests.tables import make_bronze_feeds, make_df

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def clean(spark) -> silver.Silver:
    """Build silver from three sellers' legacy orders, with a duplicate, an orphan line and unparseable values."""
    order_timestamps = [
        ("O000000", "2025-01-05", "2025-01-12", "2025-01-12"),
        ("O000003", "2025-01-31", "2025-02-07", "2025-02-08"),
        ("O000003", "2025-01-31", "2025-02-07", "2025-02-08"),
        ("O000006", "2025-01-20", "2025-01-27", None),
        ("O000009", "2025-02-02", "2025-02-09", "2025-02-12"),
        ("O000001", "2025-01-10", "2025-01-17", "2025-01-13"),
        ("O000002", "2025-01-10", "bad", "2025-01-15"),
    ]
    lines = [
        ("O000000", "S001", "2", "10.00"),
        ("O000003", "S001", "1", "5.50"),
        ("O000003", "S999", "1", "100.00"),
        ("O000006", "S001", "3", "1.00"),
        ("O000009", "S001", "1", "4.00"),
        ("O000009", "S002", "1", "9.00"),
        ("O000001", "S002", "1", "NA"),
        ("O000002", "S003", "1", "7.25"),
    ]
    scores = {
        "O000000": "5",
        "O000003": "1",
        "O000006": "3",
        "O000009": "2",
        "O000001": "x",
    }
    feeds = make_bronze_feeds(
        spark,
        sellers=[
            ("S001", "KA", "Hub"),
            ("S001", "KA", "Hub"),
            ("S002", "KA", "Hub"),
            ("S003", "MH", "Hub"),
        ],
        orders=[
            (order, "C1", "delivered", *timestamps, None)
            for order, *timestamps in order_timestamps
        ],
        order_items=[
            (order, "1", seller, "PR1", quantity, price, "9.99")
            for order, seller, quantity, price in lines
        ],
        order_reviews=[
            ("RV1", order, score, "2025-03-01") for order, score in scores.items()
        ],
    )
    return silver.clean_feeds(feeds, legacy_sellers=3)


@pytest.fixture(scope="module")
def scorecard(spark, clean):
    df = gold.scorecard(clean.orders, clean.sellers, clean.items, clean.reviews)
    return make_df(spark, df.schema, df.collect())


def test_scorecard_distinguishes_null_from_zero(scorecard):
    assert_same_rows(
        scorecard,
        [
            ("S001", "KA", JANUARY, 3, 28.5, 1, 1 / 3, 3.0),
            ("S001", "KA", FEBRUARY, 1, 4.0, 1, 1.0, 2.0),
            ("S002", "KA", JANUARY, 1, None, 0, 0.0, None),
            ("S003", "MH", JANUARY, 1, 7.25, None, None, None),
        ],
    )


def test_reconciliation_detects_line_whose_seller_has_no_matching_order(
    scorecard, clean
):
    assert_same_rows(reconcile_revenue(scorecard, clean.items), [(39.75, 48.75, -9.0)])


def test_reconciliation_detects_one_cent_difference_in_large_totals(spark):
    months = spark.range(0, 20, 1, 20)
    scorecard = months.selectExpr("1e13 AS revenue")
    items = months.selectExpr(
        "1 AS quantity", "if(id = 7, 10000000000000.01d, 1e13) AS unit_price"
    )
    assert reconcile_revenue(scorecard, items).first().difference == -0.01


def test_late_shares_are_ratios_of_sums_sorted_descending(scorecard):
    expected = [
        ("KA", "S001", 4, 2, 0.5),
        ("KA", "S002", 1, 0, 0.0),
        ("MH", "S003", 1, None, None),
    ]
    assert lateness.late_share_by_seller(scorecard).collect() == expected
    assert lateness.late_share_by_state(scorecard).collect() == [
        ("KA", 5, 2, 0.4),
        ("MH", 1, None, None),
    ]


def test_deterioration_requires_higher_late_share_and_lower_review_score(scorecard):
    assert_same_rows(
        trends.deteriorating_sellers(scorecard),
        [("S001", FEBRUARY, 1 / 3, 1.0, 3.0, 2.0)],
    )


def test_top_sellers_report_previous_rank_outside_top_n_and_across_gaps(spark):
    revenue_by_month = {
        JANUARY: {"A": 30.0, "B": 20.0, "C": 20.0, "D": 5.0},
        FEBRUARY: {"D": 50.0, "A": 40.0, "B": None},
        MARCH: {"C": 60.0, "A": 10.0},
    }
    rows = [
        (month, *seller_revenue)
        for month, sellers in revenue_by_month.items()
        for seller_revenue in sellers.items()
    ]
    assert rankings.top_sellers(
        make_df(spark, "month date, seller_id string, revenue double", rows), 2
    ).collect() == [
        (JANUARY, "A", 30.0, 1, None, None),
        (JANUARY, "B", 20.0, 2, None, None),
        (JANUARY, "C", 20.0, 2, None, None),
        (FEBRUARY, "D", 50.0, 1, 4, 3),
        (FEBRUARY, "A", 40.0, 2, 1, -1),
        (MARCH, "C", 60.0, 1, 2, 1),
        (MARCH, "A", 10.0, 2, 2, 0),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_ingestion_time_ties_break_on_raw_text_regardless_of_input_order(spark, step):
    versions = [
        ("O1", "C1", "delivered", text, None, None, "S001")
        for text in (None, "2025-01-01", " 2025-06-01")
    ]
    selected_version = silver.clean_orders(
        make_bronze_feeds(spark, orders=versions[::step]).orders
    ).first()
    assert selected_version.order_purchase_ts == datetime(2025, 6, 1)


def test_ingestion_keeps_duplicates_adds_lineage_and_is_idempotent(namespace, tmp_path):
    for feed, columns in FEED_COLUMNS.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "header.csv").write_text(",".join([*columns][:6]) + "\n")
    (tmp_path / "sellers" / "night.csv").write_text(
        "seller_id,seller_state,seller_city\n" + 'S1,"", Hub\n' * 2
    )
    for _ in range(2):
        bronze_counts = ingest_feeds(str(tmp_path), namespace, "2025-07-01")
    assert bronze_counts == {
        "sellers": 2,
        "orders": 0,
        "order_items": 0,
        "order_reviews": 0,
    }
    first, second = read_bronze_lineage(namespace).collect()
    assert first == second and first[:3] == (
        "sellers",
        "S1",
        hashlib.sha256(b"S1| Hub").hexdigest(),
    )
    assert first._source_file.endswith(
        "/sellers/night.csv"
    ) and first._ingested_at == datetime(2025, 7, 1)
    assert read_bronze(namespace).orders.columns[6] == "seller_id"


# Synthetic edge cases: a duplicate line, a line with a null order ID and unparseable price, and an all-null line.
EDGE_CASE_LINES = [
    *[("O1", "1", "A", None, "2", "1.25", None)] * 2,
    (None, "1", "A", None, "1", "NA", None),
    (None,) * 7,
]


@pytest.mark.parametrize(
    ("lines", "kept", "unpriced", "revenue"),
    [(EDGE_CASE_LINES, 3, 1, (5.0, 5.0, 0.0)), ([], 0, 0, (None, None, None))],
)
def test_health_checks_count_duplicates_nulls_and_empty_feeds(
    spark, namespace, lines, kept, unpriced, revenue
):
    orders = [
        (order, None, None, "2025-01-05", None, None, "A")
        for order in ("O1", "O1", None)
    ]
    bronze_counts = write_bronze(
        namespace,
        make_bronze_feeds(
            spark, sellers=[("A", "KA", None)], orders=orders, order_items=lines
        ),
    )
    silver.build_silver(namespace)
    gold.build_gold(namespace)
    checks = build_health_checks(namespace, bronze_counts)
    assert bronze_counts == {
        "sellers": 1,
        "orders": 3,
        "order_items": len(lines),
        "order_reviews": 0,
    }
    row_counts = dict(checks["check_row_counts"].drop("layer").collect())
    assert len(row_counts) == 10 and row_counts == {
        name: namespace.read(name).count() for name in row_counts
    }
    expected_nulls = [
        ("silver_orders", "delivered_at", 2, 2),
        ("silver_items", "unit_price", kept, unpriced),
        (gold.GOLD_TABLE, "revenue", 1, int(not kept)),
    ]
    assert_same_rows(checks["check_nulls"], expected_nulls)
    assert_same_rows(checks["check_revenue"], [revenue])


def test_layers_build_from_external_and_cross_namespace_tables(
    spark, namespace, tmp_path
):
    feeds = make_bronze_feeds(
        spark,
        sellers=[("A", "KA", None)],
        orders=[("O1", None, None, "2025-01-05", None, None, "A")],
        order_items=[
            (order, "1", "A", None, "2", price, None)
            for order, price in (("O1", "1.25"), ("O2", "4"))
        ],
    )
    for feed, df in feeds.named().items():
        with_row_hash(df).write.saveAsTable(
            f"{namespace.name}.bronze_{feed}", "json", path=str(tmp_path / feed)
        )
    silver.build_silver(namespace)
    gold_namespace = Namespace.temporary(spark, "gold", "ORC")
    silver_tables = gold.SilverNames(
        *(f"{namespace.name}.{name}" for name in gold.SilverNames())
    )
    for _ in range(2):
        checks = build_and_check_gold(gold_namespace, silver_tables)
    assert_same_rows(
        checks,
        [
            (JANUARY, "orc", 1, 0, 1, 1, 2.5, 2.5),
            (None, "orc", 0, 0, None, None, None, 8.0),
        ],
    )
    assert_same_rows(gold_namespace.read("check_revenue"), [(2.5, 10.5, -8.0)])
