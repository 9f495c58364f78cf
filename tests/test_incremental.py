"""Tests for incremental table updates: corrections, idempotency and failure recovery."""

from datetime import date

import pytest

from stallmark.plans import incremental
from stallmark.plans.incremental import apply_increment, read_scorecard, scorecard_table
from stallmark.plans.order_store import (
    compact_orders,
    read_orders,
    upsert_orders,
    version_table,
)
from stallmark.plans.quarantine import LineStore
from stallmark.plans.queries import quarantine_replay
from stallmark.plans.silver import build_silver, parse_lines
from stallmark.sources import catalog
from stallmark.sources.catalog import Namespace, Table
from tests.compare import assert_same_rows
from tests.faults import data_files, stopped_at
from tests.tables import make_bronze_feeds

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 1) for month in range(1, 6))


def make_order(order_number: int, seller: str, month: date, transit_days: int) -> tuple:
    return (
        f"O{order_number}",
        "C1",
        "delivered",
        *(str(month.replace(day=day)) for day in (1, 8, 1 + transit_days)),
        seller,
    )


def make_line(order_number: int, seller: str, price: str) -> tuple:
    return (f"O{order_number}", "1", seller, "PR1", "1", price, "0")


def review(order_number: int, score: int) -> tuple:
    return ("RV1", f"O{order_number}", str(score), "2025-06-01")


FIRST_BATCH = {
    "sellers": [("A", "KA", None), ("B", "MH", None), ("D", "DL", None)],
    "orders": [
        make_order(1, "A", JANUARY, 9),
        make_order(2, "B", FEBRUARY, 2),
        make_order(3, "C", MARCH, 2),
        make_order(4, "D", MAY, 2),
    ],
    "order_items": [
        make_line(1, "A", "10.005"),
        make_line(3, "C", "30"),
        make_line(5, "B", "50"),
    ],
    "order_reviews": [review(1, 1), review(5, 5)],
}
FIRST_SCORECARD = [
    ("A", "KA", JANUARY, 1, 10.01, 1, 1.0, 1.0),
    ("B", "MH", FEBRUARY, 1, None, 0, 0.0, None),
    ("C", None, MARCH, 1, None, 0, 0.0, None),
    ("D", "DL", MAY, 1, None, 0, 0.0, None),
]

# Order 1 is corrected to an on-time April order, and order 5 is a late-arriving record.
# Seller B changes state, C is added to the seller master, and D is re-sent unchanged.
SECOND_BATCH = {
    "sellers": [("B", "TN", None), ("C", "GJ", None), ("D", "DL", None)],
    "orders": [
        make_order(1, "A", APRIL, 2),
        make_order(5, "B", MARCH, 9),
        make_order(4, "D", MAY, 2),
    ],
    "order_items": [make_line(1, "A", "0.005")],
    "order_reviews": [review(1, 4)],
}
SECOND_SCORECARD = [
    ("A", "KA", APRIL, 1, 10.01, 0, 0.0, 2.5),
    ("B", "TN", FEBRUARY, 1, None, 0, 0.0, None),
    ("B", "TN", MARCH, 1, 50.0, 1, 1.0, 5.0),
    ("C", "GJ", MARCH, 1, 30.0, 0, 0.0, None),
    ("D", "DL", MAY, 1, None, 0, 0.0, None),
]


@pytest.fixture
def built(spark, namespace):
    assert apply_increment(
        namespace, make_bronze_feeds(spark, "2025-06-01", **FIRST_BATCH), "first"
    )
    return namespace


def test_increment_is_idempotent_and_rewrites_only_affected_partitions(spark, built):
    assert_same_rows(read_scorecard(built), FIRST_SCORECARD)
    unaffected_files = data_files(scorecard_table(built), f"month={MAY}")
    assert apply_increment(built, make_bronze_feeds(spark, **SECOND_BATCH), "second")
    assert not apply_increment(
        built, make_bronze_feeds(spark, **SECOND_BATCH), "second"
    )
    assert_same_rows(read_scorecard(built), SECOND_SCORECARD)
    assert (
        unaffected_files
        and data_files(scorecard_table(built), f"month={MAY}") == unaffected_files
    )


def test_increments_handle_null_ids_duplicates_and_empty_batches(spark, namespace):
    # Synthetic edge cases: an order with no seller, month or late flag, and rows with a null order ID.
    incomplete_order = ("X", None, None, None, None, "2025-01-09", None)
    null_id_orders = [
        (None, *make_order(0, "A", month, 2)[1:]) for month in (JANUARY, FEBRUARY)
    ]
    first = make_bronze_feeds(
        spark,
        "2025-06-01",
        sellers=[("A", "KA", None)],
        orders=[incomplete_order, null_id_orders[0]],
    )
    second = make_bronze_feeds(
        spark,
        orders=[
            ("X", *make_order(0, "A", MARCH, 9)[1:]),
            null_id_orders[1],
            ("Y", *incomplete_order[1:]),
        ]
        * 2,
        order_items=[
            (order_id, *make_line(0, "A", "2.5")[1:]) for order_id in ("X", "X", None)
        ],
        order_reviews=[
            ("RV1", order_id, score, None)
            for order_id, score in ("X1", "X1", "X4", (None, "5"))
        ],
    )
    for batch_id, increment in {
        "first": first,
        "second": second,
        "empty": make_bronze_feeds(spark),
    }.items():
        assert apply_increment(namespace, increment, batch_id)
    assert_same_rows(
        read_scorecard(namespace),
        [
            ("A", "KA", FEBRUARY, 0, None, 0, None, None),
            ("A", "KA", MARCH, 1, 5.0, 1, 1.0, 2.0),
            (None, None, None, 1, None, None, None, None),
        ],
    )


def test_increment_interrupted_after_each_write_creates_no_duplicates(spark, built):
    increment = make_bronze_feeds(spark, **SECOND_BATCH)
    for name in (
        "silver_order_versions",
        "silver_items",
        "silver_rejects",
        "gold_ledger",
        "gold_seller_month",
    ):
        with stopped_at(
            Table, "announce", lambda table, _, name=name: table.name.endswith(name)
        ):
            apply_increment(built, increment, "second")
    assert apply_increment(built, increment, "second")
    assert_same_rows(read_scorecard(built), SECOND_SCORECARD)
    assert LineStore.of(built).lines().count() == 4


def test_interrupted_increment_blocks_next_batch(spark, namespace):
    with stopped_at(incremental, "_merge_into_silver"):
        apply_increment(namespace, make_bronze_feeds(spark), "first")
    with pytest.raises(RuntimeError, match="'first' was interrupted"):
        apply_increment(namespace, make_bronze_feeds(spark), "second")
    with pytest.raises(ValueError):
        apply_increment(namespace, make_bronze_feeds(spark), "../first")


def test_rebuild_cannot_overwrite_incrementally_maintained_tables(spark, namespace):
    with stopped_at(incremental, "_merge_into_silver"):
        apply_increment(namespace, make_bronze_feeds(spark), "first")
    with pytest.raises(RuntimeError, match="kept by increments"):
        build_silver(namespace)


def test_release_moves_each_line_exactly_once_despite_interruption(spark, namespace):
    def make_sellers(*sellers: str):
        return make_bronze_feeds(
            spark, sellers=[(seller, None, None) for seller in sellers]
        ).sellers

    store = LineStore.of(namespace)
    lines = make_bronze_feeds(
        spark,
        order_items=[
            make_line(1, seller, "1") for seller in ("A", "B", "B", "C", None)
        ],
    ).order_items
    store.route(parse_lines(lines), make_sellers("A"), "2025-06-01")
    with stopped_at(Table, "rewrite", lambda table, *_: table == store.rejects):
        store.release(make_sellers("A", "B"))
    assert [
        store.release(make_sellers(*sellers)) for sellers in ("AB", "ABC", "ABC")
    ] == [2, 1, 0]
    assert_same_rows(store.items.read().select("seller_id"), "ABBC")
    assert_same_rows(store.rejects.read().select("seller_id"), [(None,)])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_compaction_preserves_results_and_allows_further_increments(
    spark, table_format
):
    namespace = Namespace.temporary(spark, "compacted", table_format)
    apply_increment(
        namespace, make_bronze_feeds(spark, "2025-06-01", **FIRST_BATCH), "first"
    )
    incremental.compact(namespace)
    apply_increment(namespace, make_bronze_feeds(spark, **SECOND_BATCH), "second")
    orders = read_orders(namespace).collect()
    assert (len(orders), version_table(namespace).read().count()) == (5, 7)
    incremental.compact(namespace)
    assert_same_rows(read_scorecard(namespace), SECOND_SCORECARD)
    assert_same_rows(read_orders(namespace), orders)
    assert version_table(namespace).read().count() == 5
    assert scorecard_table(namespace).registered_format() == table_format


def test_replaying_earlier_batch_does_not_restore_superseded_versions(spark, namespace):
    for day in (1, 2, 3, 2):
        versions = [
            make_order(0, "A", JANUARY, day),
            make_order(day, "A", JANUARY, day),
        ]
        upsert_orders(
            namespace,
            make_bronze_feeds(spark, f"2025-06-0{day}", orders=versions).orders,
            f"day-{day}",
        )
    current = read_orders(namespace).selectExpr("order_id", "day(_ingested_at)")
    assert_same_rows(current, [("O0", 3), ("O1", 1), ("O2", 2), ("O3", 3)])


def test_interrupted_compaction_does_not_duplicate_or_drop_orders(spark, namespace):
    upsert_orders(namespace, make_bronze_feeds(spark, **FIRST_BATCH).orders, "first")
    with stopped_at(catalog, "partition_values"):
        compact_orders(namespace)
    assert_same_rows(
        read_orders(namespace).select("order_id"), [("O1",), ("O2",), ("O3",), ("O4",)]
    )


def test_second_quarantine_replay_is_noop(spark, namespace, odd_archive):
    first_replay = quarantine_replay(spark, odd_archive, namespace)
    store = LineStore.of(namespace)
    files = data_files(store.items) | data_files(store.rejects)
    assert not first_replay.filter("status = 'released'").isEmpty()
    assert_same_rows(
        quarantine_replay(spark, odd_archive, namespace),
        first_replay.filter("status = 'held'"),
    )
    assert data_files(store.items) | data_files(store.rejects) == files
