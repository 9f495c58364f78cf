"""Test full rebuilds, increments and streams with synthetic amounts and timestamps that are extreme but valid."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from stallmark.registry import QUERIES
from stallmark.sources.catalog import Namespace
from tests.compare import assert_same_rows
from tests.odd_tables import EXTREME_TIMES
from tests.parallel import precompute_in_parallel
from tests.tables import write_archive

# Maps each seller to the (quantity, price) pairs of its January lines and their exact revenue.
SALES = {
    "just under half a cent": ([("1", "0.0049999999")], 0.0),
    "half a cent back": ([("-1", "0.005")], -0.01),
    "many tiny fractions": ([("2000000000", "1.0000000004")], 2_000_000_000.80),
    "none of a vast price": ([("0", "1e307"), ("1", "5.00")], 5.0),
    "vast and returned": ([("5", "1e308"), ("-5", "1e308"), ("1", "0.07")], 0.07),
    "vast": ([("3", "1e300")], 3e300),
    "all but one returned": (
        [("2000000000", "999999.99"), ("-1999999999", "999999.99")],
        999_999.99,
    ),
    "corrected": ([("1", "10.01")], 10.01),
}

# These lines also count toward the "corrected" seller's January revenue until their order is moved to February.
MOVED_LINE_VALUES = [("2000000000", "99999.99"), ("7", "1.1e300"), ("3", "1e290")]

EXTREME_MONTHS = {
    "earliest": "0001-01-01",
    "before year 1": "0000-12-01",
    "after year 9999": "+10000-01-01",
}


def make_batch(
    ingest_date: str, orders: list[tuple], lines=(), reviews=(), sellers=()
) -> dict[str, list[tuple]]:
    lineage = (f"{ingest_date}.csv", datetime.fromisoformat(ingest_date))
    return {
        "feed_sellers": [(seller, "KA", None, *lineage) for seller in sellers],
        "feed_orders": [
            (order, None, None, purchase_ts, None, None, seller, *lineage)
            for order, seller, purchase_ts in orders
        ],
        "feed_order_items": [
            (order, "1", seller, None, *amounts, None, *lineage)
            for order, seller, amounts in lines
        ],
        "feed_order_reviews": [
            (None, order, "4", review_ts, *lineage) for order, review_ts in reviews
        ],
    }


def make_extreme_batches() -> list[dict]:
    """Build two batches with an order and review at each extreme timestamp, so the second must update those months."""
    first, second = (
        [(f"{seller} {n}", seller, ts) for seller, ts in EXTREME_TIMES.items()]
        for n in (1, 2)
    )
    orders = [(seller, seller, "2025-01-05") for seller in SALES] + [
        ("moved", "corrected", "2025-01-06")
    ]
    lines = [
        (seller, seller, amounts)
        for seller, (sales, _) in SALES.items()
        for amounts in sales
    ]
    lines += [("moved", "corrected", amounts) for amounts in MOVED_LINE_VALUES]
    return [
        make_batch(
            "2025-01-10", orders + first, lines, [order[::2] for order in first], SALES
        ),
        make_batch(
            "2025-06-10",
            [("moved", "corrected", "2025-02-06"), *second],
            reviews=[order[::2] for order in second],
        ),
    ]


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("extremes")

    def run_query(name: str):
        namespace = Namespace.temporary(spark, "extremes")
        for batch_index, tables in enumerate(make_extreme_batches()):
            archive = write_archive(root / name, tables)
            if batch_index or name.startswith("stream"):
                df = QUERIES[name](spark, archive, namespace=namespace)
        return df.withColumns(
            {
                name: col(name).cast("string")
                for name, dtype in df.dtypes
                if dtype == "date"
            }
        )

    yield from precompute_in_parallel(request, run_query)


@pytest.mark.parametrize(
    "name", ["gold_seller_month", "gold_incremental_update", "stream_gold_seller_month"]
)
def test_scorecard_is_exact_for_extreme_amounts_and_dates(result_of, name):
    expected = [
        (seller, "2025-01-01", 1, revenue) for seller, (_, revenue) in SALES.items()
    ]
    expected += [
        ("corrected", "2025-02-01", 1, 7.7000000003e300),
        *((*key, 2, None) for key in EXTREME_MONTHS.items()),
    ]
    assert_same_rows(
        result_of(name=name).select("seller_id", "month", "orders", "revenue"),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("name", ["stream_silver_orders"])
def test_order_stream_handles_extreme_dates(result_of, name):
    orders = result_of(name=name).filter(col("seller_id").isin(*EXTREME_MONTHS))
    years = orders.selectExpr("seller_id", "year(order_purchase_ts)")
    assert_same_rows(years, [*zip(EXTREME_MONTHS, (1, 0, 10_000))] * 2)


@pytest.mark.parametrize("name", ["stream_review_windows"])
def test_review_windows_handle_extreme_dates(result_of, name):
    window_starts = {
        "earliest": ["0001-01-01", "0000-12-25", "0000-12-18", "0000-12-11"],
        "before year 1": ["0000-12-25", "0000-12-18", "0000-12-11", "0000-12-04"],
        "after year 9999": ["9999-12-27", "9999-12-20", "9999-12-13", "9999-12-06"],
    }
    assert_same_rows(
        result_of(name=name),
        [
            (seller, day, 2, 4.0)
            for seller, days in window_starts.items()
            for day in days
        ],
    )
