"""Join late deliveries to the negative reviews that follow them, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from stallmark.functions.times import (
    SECONDS_PER_DAY,
    time_bucket,
    whole_seconds_between,
)
from stallmark.operators.joins import lookup_join, tiled_join
from stallmark.operators.rows import union_by_name
from stallmark.plans.silver import clean_reviews, parse_orders
from stallmark.schemas import COUNT, FEED_COLUMNS, TEXT, TIMESTAMP, struct_of
from stallmark.session import run_concurrently
from stallmark.sources.catalog import BATCH, Namespace, Table
from stallmark.streaming.runner import for_each_joint_batch

COMPLAINT_SCORES = (1, 2)
COMPLAINT_WINDOW_DAYS = 14

DELIVERY_SCHEMA = struct_of(order_id=TEXT, delivered_at=TIMESTAMP, _batch=COUNT)
COMPLAINT_SCHEMA = struct_of(**FEED_COLUMNS["order_reviews"], _batch=COUNT)
MATCH_SCHEMA = struct_of(
    order_id=TEXT,
    delivered_at=TIMESTAMP,
    review_id=TEXT,
    review_ts=TIMESTAMP,
    review_score=IntegerType(),
    seconds_after=COUNT,
    _batch=COUNT,
)


def match_table(namespace: Namespace) -> Table:
    return namespace.table("late_delivery_complaints", BATCH).ensure(MATCH_SCHEMA)


def match_complaints(
    deliveries: DataFrame,
    complaints: DataFrame,
    within_days: int = COMPLAINT_WINDOW_DAYS,
) -> DataFrame:
    """Join each complaint to its order's deliveries in the preceding `within_days` days, bounds inclusive.

    The range join uses time buckets as wide as the window, so a delivery only joins to its own bucket and the next.
    """
    window_seconds = within_days * SECONDS_PER_DAY
    bucket = time_bucket("delivered_at", window_seconds)
    bucketed_deliveries = deliveries.select(
        "order_id", "delivered_at", explode(array(bucket, bucket + 1)).alias("period")
    )
    bucketed_complaints = complaints.withColumn(
        "period", time_bucket("review_ts", window_seconds)
    )
    in_window = (
        f"review_ts BETWEEN delivered_at AND delivered_at + INTERVAL {within_days} DAYS"
    )
    matches = tiled_join(
        bucketed_complaints, bucketed_deliveries, ["order_id", "period"]
    ).filter(in_window)
    seconds_after = whole_seconds_between("delivered_at", "review_ts").alias(
        "seconds_after"
    )
    return matches.select(
        "order_id",
        "delivered_at",
        "review_id",
        "review_ts",
        "review_score",
        seconds_after,
    )


def _read_prior_events(table: Table, batch_id: int, keys_df: DataFrame) -> DataFrame:
    """Read earlier batches' events for the orders in `keys_df`. A small batch avoids shuffling the other events."""
    prior_events = table.read().filter(col(BATCH) < batch_id).drop(BATCH)
    return lookup_join(
        prior_events, keys_df.select("order_id"), ["order_id"], "left_semi"
    ).select(prior_events.columns)


def _store_new_events(table: Table, events: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate events within the batch and against earlier batches, then write and return the new ones."""
    new_events = events.distinct()
    if batch_id:
        new_events = new_events.subtract(_read_prior_events(table, batch_id, events))
    table.add_batch(new_events, batch_id)
    return table.read([batch_id]).drop(BATCH)


def match_batch(
    namespace: Namespace,
    orders: DataFrame,
    reviews: DataFrame,
    batch_id: int,
    within_days: int = COMPLAINT_WINDOW_DAYS,
) -> None:
    """Write the new matches produced by a micro-batch of bronze rows. Batch IDs start at 0.

    A match belongs to the batch in which the second of its two events arrives, so it is written exactly once.
    """
    late_orders = (
        parse_orders(orders)
        .filter("late AND order_id IS NOT NULL")
        .select("order_id", "delivered_at")
    )
    negative_reviews = clean_reviews(reviews).filter(
        col("review_score").isin(*COMPLAINT_SCORES)
    )
    negative_reviews = negative_reviews.dropna(subset=["order_id", "review_ts"])
    delivery_table = namespace.table("late_deliveries", BATCH).ensure(DELIVERY_SCHEMA)
    complaint_table = namespace.table("complaints", BATCH).ensure(COMPLAINT_SCHEMA)
    writes = [
        lambda: _store_new_events(delivery_table, late_orders, batch_id),
        lambda: _store_new_events(complaint_table, negative_reviews, batch_id),
    ]
    deliveries, complaints = run_concurrently(namespace.spark, writes)
    join_pairs = [(deliveries, complaints)]
    if batch_id:
        join_pairs.append(
            (deliveries, _read_prior_events(complaint_table, batch_id, deliveries))
        )
        join_pairs.append(
            (_read_prior_events(delivery_table, batch_id, complaints), complaints)
        )
    match_table(namespace).add_batch(
        union_by_name(match_complaints(*pair, within_days) for pair in join_pairs),
        batch_id,
    )


def track_complaints(
    orders: DataFrame,
    order_reviews: DataFrame,
    namespace: Namespace,
    within_days: int = COMPLAINT_WINDOW_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Join the bronze order and review streams. Every order version is considered, even if it is corrected later."""

    def process_batch(batch_dfs: dict[str, DataFrame], batch_id: int) -> None:
        match_batch(
            namespace, batch_dfs["orders"], batch_dfs["reviews"], batch_id, within_days
        )

    streams = {"orders": orders, "reviews": order_reviews}
    return for_each_joint_batch(
        streams, process_batch, namespace.checkpoint("late_delivery_complaints"), every
    )
