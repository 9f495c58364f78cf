"""Per-seller review scores over sliding windows of whole weeks, starting on Mondays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    expr,
    isnotnull,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stallmark.functions.times import month_start
from stallmark.operators.joins import lookup_join
from stallmark.plans.silver import clean_reviews
from stallmark.schemas import COUNT, DATE, TEXT, struct_of
from stallmark.sources.catalog import BATCH, Namespace, Table, partition_values
from stallmark.sources.scratch import Scratch
from stallmark.streaming.runner import for_each_batch

WINDOW_WEEKS = 4
WINDOW_KEY = ["seller_id", "window_start", "month"]
WINDOW_SCHEMA = struct_of(
    seller_id=TEXT,
    window_start=DATE,
    reviews=COUNT,
    points=COUNT,
    _batch=COUNT,
    month=DATE,
)


def window_table(namespace: Namespace) -> Table:
    return namespace.table("review_windows", "month").ensure(WINDOW_SCHEMA)


def read_review_windows(namespace: Namespace) -> DataFrame:
    totals = window_table(namespace).read()
    return totals.selectExpr(
        "seller_id", "window_start", "reviews", "points / reviews AS avg_review_score"
    )


def window_totals(
    reviews: DataFrame, orders: DataFrame, weeks: int = WINDOW_WEEKS
) -> DataFrame:
    """Count reviews and sum their scores per seller and window, looking up the seller from the order."""
    order_sellers = orders.select("order_id", "seller_id").dropna()
    seller_reviews = lookup_join(
        reviews.dropna(subset=["review_score", "review_ts"]),
        order_sellers,
        ["order_id"],
    )
    week_start = trunc("review_ts", "week")
    window_starts = explode(
        array(*(date_sub(week_start, 7 * week_offset) for week_offset in range(weeks)))
    )
    windowed = seller_reviews.withColumn("window_start", window_starts).withColumn(
        "month", month_start("window_start")
    )
    return windowed.groupBy(*WINDOW_KEY).agg(
        count("*").alias("reviews"), F.sum("review_score").alias("points")
    )


def _merge_totals_idempotently(
    existing: DataFrame, totals: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's totals to the existing ones. Each window records its last batch ID so replays are ignored."""
    increments = totals.withColumnsRenamed(
        {"reviews": "more_reviews", "points": "more_points"}
    )
    joined = existing.join(increments, WINDOW_KEY, "full").fillna(
        {"reviews": 0, "points": 0, BATCH: -1}
    )
    needs_update = isnotnull("more_reviews") & (col(BATCH) < batch_id)
    updates = {
        "reviews": expr("reviews + more_reviews"),
        "points": expr("points + more_points"),
        BATCH: batch_id,
    }
    return joined.withColumns(
        {
            name: when(needs_update, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def add_reviews(
    namespace: Namespace,
    reviews: DataFrame,
    orders: DataFrame,
    batch_id: int,
    weeks: int = WINDOW_WEEKS,
) -> None:
    """Merge a batch of bronze reviews into the stored window totals. Batch IDs must be increasing."""
    with Scratch(namespace.spark) as scratch:
        totals = scratch.store(window_totals(clean_reviews(reviews), orders, weeks))
        months = partition_values(totals, "month")
        window_table(namespace).rewrite(
            months,
            lambda existing: _merge_totals_idempotently(existing, totals, batch_id),
        )


def track_review_windows(
    order_reviews: DataFrame,
    orders: DataFrame,
    namespace: Namespace,
    weeks: int = WINDOW_WEEKS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the window totals from a stream of bronze reviews and a static table of clean orders."""

    def process_batch(reviews: DataFrame, batch_id: int) -> None:
        add_reviews(namespace, reviews, orders, batch_id, weeks)

    return for_each_batch(
        order_reviews, process_batch, namespace.checkpoint("review_windows"), every
    )
