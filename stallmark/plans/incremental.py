"""Incremental updates of the silver tables and the scorecard, one batch of feed data at a time.

1. The increment is merged into silver, where every row is tagged with its batch.
2. The resulting delta for each seller-month is written to a ledger under the same batch.
3. The affected scorecard rows are recomputed from the ledger.

A new order for a large seller therefore adds one entry instead of rescanning that seller's month. The silver tables
and the ledger are append-only. They are sorted, so an increment reads only the pages near its own order IDs and
months, regardless of the history size. Each step is idempotent, so an interrupted increment can be completed by
reapplying it.
"""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from stallmark.operators.id_ranges import build_id_range_filter
from stallmark.operators.joins import (
    NO_HOT_KEYS,
    lookup_join,
    null_safe_join,
    replace_rows,
)
from stallmark.operators.rows import union_by_name
from stallmark.plans import gold
from stallmark.plans.order_store import (
    COMPACTED_BATCH,
    write_latest_versions,
    compact_orders,
    read_prior_versions,
    version_table,
)
from stallmark.plans.quarantine import LineStore
from stallmark.plans.silver import clean_reviews, build_seller_dimension, parse_lines
from stallmark.schemas import (
    FEED_COLUMNS,
    GOLD_SCHEMA,
    INGESTION_COLUMNS,
    SELLER_MONTH,
    TEXT,
    struct_of,
)
from stallmark.session import run_concurrently
from stallmark.sources.catalog import BATCH, Namespace, Table, partition_values
from stallmark.sources.feeds import Feeds
from stallmark.sources.scratch import Scratch


def seller_table(namespace: Namespace) -> Table:
    return namespace.table("silver_sellers", BATCH).ensure(
        struct_of(**FEED_COLUMNS["sellers"], **INGESTION_COLUMNS, _batch=TEXT)
    )


def review_table(namespace: Namespace) -> Table:
    table = namespace.table("silver_reviews", BATCH, sorted_by=("order_id",))
    return table.ensure(struct_of(**FEED_COLUMNS["order_reviews"], _batch=TEXT))


def ledger_table(namespace: Namespace) -> Table:
    """Return the ledger table, which holds one net entry per increment and changed seller-month."""
    return namespace.table("gold_ledger", BATCH, sorted_by=("month", "seller_id"))


def scorecard_table(namespace: Namespace) -> Table:
    return namespace.table(gold.GOLD_TABLE, "month").ensure(GOLD_SCHEMA)


def read_scorecard(namespace: Namespace) -> DataFrame:
    return scorecard_table(namespace).read().select(GOLD_SCHEMA.names)


def apply_increment(
    namespace: Namespace, increment: Feeds, batch_id: str, *, stored: bool = False
) -> bool:
    """Apply the increment identified by `batch_id`. Return False if it was already applied.

    The first increment builds the tables. The result always equals a full rebuild from all increments.

    Later increments read each feed once and materialize the data they reuse. Set `stored` to skip that
    copy if the feeds are already columnar files containing only the increment.
    """
    if not re.fullmatch(r"\w[\w.-]*", batch_id):
        raise ValueError(
            f"an increment is named with letters, digits, '_', '.' and '-', not {batch_id!r}"
        )
    done_dir = namespace.folder / "increments" / "done"
    if (done_dir / batch_id).exists():
        return False
    _check_batch_can_start(namespace, batch_id)
    (namespace.folder / "increments" / "started").write_text(batch_id)
    is_initialized = bool(done_dir.children())
    with Scratch(namespace.spark) as scratch:
        if is_initialized and not stored:
            increment = _store_orders_and_lines(increment, scratch)
        prior_orders = _merge_into_silver(namespace, increment, batch_id, scratch)
        if is_initialized:
            _update_scorecard(namespace, prior_orders, batch_id, scratch)
        else:
            _build_initial_scorecard(namespace, batch_id)
    (done_dir / batch_id).write_text("")
    return True


def compact(namespace: Namespace) -> None:
    """Compact the order versions and the ledger to one row per key, speeding up reads without changing results."""
    _check_batch_can_start(namespace, COMPACTED_BATCH)
    compact_orders(namespace)
    ledger = ledger_table(namespace)
    if batch_ids := ledger.partitions():
        ledger.ensure(ledger.read().withColumn(BATCH, lit(COMPACTED_BATCH)).schema)
        ledger.rewrite(
            {*batch_ids, COMPACTED_BATCH},
            lambda entries: gold.sum_entries([entries]).withColumn(
                BATCH, lit(COMPACTED_BATCH)
            ),
        )


def _check_batch_can_start(namespace: Namespace, batch_id: str) -> None:
    """Claim the silver and gold layers for incremental updates, and raise if another increment is unfinished."""
    for layer in ("silver", "gold"):
        namespace.claim(layer, "increments")
    last_started = (namespace.folder / "increments" / "started").read_text()
    if (
        last_started not in ("", batch_id)
        and not (namespace.folder / "increments" / "done" / last_started).exists()
    ):
        raise RuntimeError(
            f"increment {last_started!r} was interrupted; apply it again first"
        )


def _store_orders_and_lines(increment: Feeds, scratch: Scratch) -> Feeds:
    """Materialize orders and lines so that later steps do not each re-parse their files or re-filter their archive."""
    write_tasks = [
        partial(scratch.store, df) for df in (increment.orders, increment.order_items)
    ]
    orders, lines = run_concurrently(increment.orders.sparkSession, write_tasks)
    return increment._replace(orders=orders, order_items=lines)


def _merge_into_silver(
    namespace: Namespace, increment: Feeds, batch_id: str, scratch: Scratch
) -> DataFrame:
    """Write the increment to silver and return the prior versions of all orders it references."""

    def merge_sellers_and_lines() -> None:
        sellers = seller_table(namespace)
        line_store = LineStore.of(namespace)
        had_quarantined_lines = line_store.rejects.recover().has_partitions()
        sellers.add_batch(increment.sellers, batch_id)
        line_store.route(parse_lines(increment.order_items), sellers.read(), batch_id)
        if had_quarantined_lines and batch_id in sellers.partitions():
            line_store.release(sellers.read([batch_id]))

    def merge_reviews_and_orders() -> DataFrame:
        reviews = review_table(namespace)
        reviews.add_batch(clean_reviews(increment.order_reviews), batch_id)
        order_id_sources = (
            increment.orders,
            increment.order_items,
            reviews.read([batch_id]),
        )
        prior_orders = read_prior_versions(
            namespace,
            union_by_name(df.select("order_id") for df in order_id_sources),
            batch_id,
            scratch,
        )
        write_latest_versions(namespace, increment.orders, prior_orders, batch_id)
        return prior_orders

    return run_concurrently(
        namespace.spark, [merge_reviews_and_orders, merge_sellers_and_lines]
    )[0]


def _build_initial_scorecard(namespace: Namespace, batch_id: str) -> None:
    orders = version_table(namespace).read([batch_id])
    ledger = ledger_table(namespace)
    ledger.add_batch(
        gold.sum_entries(
            [
                gold.order_entries(orders),
                *_new_fact_entries(namespace, orders, batch_id),
            ]
        ),
        batch_id,
    )
    scorecard_df = gold.with_seller_state(
        gold.compute_measures([ledger.read()], summed=True),
        seller_table(namespace).read(),
    )
    scorecard_table(namespace).overwrite_partitions(scorecard_df)


def _update_scorecard(
    namespace: Namespace, prior_orders: DataFrame, batch_id: str, scratch: Scratch
) -> None:
    changed_orders = version_table(namespace).read([batch_id])
    current_orders = scratch.store(
        replace_rows(prior_orders, changed_orders, ["order_id"], changed_orders).select(
            "order_id", *SELLER_MONTH
        )
    )
    changed_orders = changed_orders.select(
        "order_id", *SELLER_MONTH, "late", "_replaced"
    )
    entries = [
        *_new_fact_entries(namespace, current_orders, batch_id),
        *_order_change_entries(namespace, changed_orders, batch_id),
    ]
    has_net_change = " OR ".join(f"{metric} != 0" for metric in gold.METRIC_COLUMNS)
    ledger_table(namespace).add_batch(
        gold.sum_entries(entries).filter(has_net_change), batch_id
    )
    _recompute_scorecard_rows(
        namespace, scratch.store(_affected_keys(namespace, batch_id))
    )


def _new_fact_entries(
    namespace: Namespace, orders: DataFrame, batch_id: str
) -> list[DataFrame]:
    """Build entries for the batch's lines and reviews that match a known order."""
    lines = LineStore.of(namespace).lines([batch_id])
    reviews = review_table(namespace).read([batch_id])
    return [
        gold.line_entries(gold.join_lines_to_orders(lines, orders, NO_HOT_KEYS)),
        gold.review_entries(gold.join_reviews_to_orders(reviews, orders, NO_HOT_KEYS)),
    ]


def _order_change_entries(
    namespace: Namespace, changed_orders: DataFrame, batch_id: str
) -> list[DataFrame]:
    """Build entries that retract and re-add changed orders, along with their lines and reviews from earlier batches.

    A new order has nothing to retract, so its entries only add the order and any lines and reviews that preceded it.
    """
    reassigned_orders = changed_orders.filter(
        "NOT (month <=> _replaced.month AND seller_id <=> _replaced.seller_id)"
    )
    redated_orders = reassigned_orders.filter("NOT (month <=> _replaced.month)").drop(
        "seller_id"
    )
    history_filter = (col(BATCH) != batch_id) & build_id_range_filter(
        reassigned_orders, "order_id"
    )
    lines = lookup_join(
        LineStore.of(namespace).lines().filter(history_filter),
        redated_orders,
        ["order_id"],
        hot=NO_HOT_KEYS,
    ).selectExpr(
        "seller_id",
        "quantity",
        "unit_price",
        "stack(2, 1, month, -1, _replaced.month) AS (sign, month)",
    )
    reviews = lookup_join(
        review_table(namespace).read().filter(history_filter),
        reassigned_orders,
        ["order_id"],
        hot=NO_HOT_KEYS,
    ).selectExpr(
        "review_score",
        "stack(2, 1, seller_id, month, -1, _replaced.seller_id, _replaced.month) AS (sign, seller_id, month)",
    )
    order_versions = changed_orders.selectExpr(
        "order_id",
        "_replaced IS NOT NULL AS replaces",
        "stack(2, 1, seller_id, month, late, -1, _replaced.seller_id, _replaced.month, _replaced.late) "
        "AS (sign, seller_id, month, late)",
    )
    return [
        gold.order_entries(order_versions.filter("sign > 0 OR replaces"), "sign"),
        gold.line_entries(lines.dropna(subset="month"), "sign"),
        gold.review_entries(reviews.dropna(subset=SELLER_MONTH), "sign"),
    ]


def _affected_keys(namespace: Namespace, batch_id: str) -> DataFrame:
    """Return seller-months with an entry in the batch, plus all those of sellers that are new or changed state."""

    def get_seller_states(sellers_df: DataFrame) -> DataFrame:
        return build_seller_dimension(sellers_df).drop("listed_at")

    sellers = seller_table(namespace)
    ledger_keys = ledger_table(namespace).read([batch_id]).select(SELLER_MONTH)
    if batch_id not in sellers.partitions():
        return ledger_keys
    seller_history = lookup_join(
        sellers.read(),
        sellers.read([batch_id]).select("seller_id"),
        ["seller_id"],
        "left_semi",
    )
    changed_sellers = get_seller_states(seller_history).subtract(
        get_seller_states(seller_history.filter(col(BATCH) != batch_id))
    )
    changed_seller_rows = (
        scorecard_table(namespace)
        .recover()
        .read()
        .join(changed_sellers, "seller_id", "left_semi")
    )
    return ledger_keys.union(changed_seller_rows.select(SELLER_MONTH))


def _recompute_scorecard_rows(namespace: Namespace, keys_df: DataFrame) -> None:
    """Recompute the scorecard rows for the given keys only, deleting any that no longer have orders."""
    months = partition_values(keys_df, "month")
    month_filter = col("month").isin(
        [lit(month).cast("date") for month in months if month]
    )
    entries = (
        ledger_table(namespace)
        .read()
        .filter(month_filter | isnull("month") if None in months else month_filter)
    )
    measures = gold.compute_measures(
        [null_safe_join(entries, keys_df, SELLER_MONTH, "left_semi")]
    )
    updated_df = gold.with_seller_state(measures, seller_table(namespace).read())
    scorecard_table(namespace).rewrite(
        months, lambda stored: replace_rows(stored, keys_df, SELLER_MONTH, updated_df)
    )
