"""Close each month exactly once for seller payments.

The cutoff is midnight UTC on a fixed day of the following month. The month's metrics are written when the first row
past the cutoff arrives and are never updated; late-arriving order rows are stored separately for manual review.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, expr, greatest, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from stallmark.functions.parsing import parse
from stallmark.functions.times import month_start, utc_literal
from stallmark.operators.rows import keep_first
from stallmark.plans.silver import order_seller, parse_orders, version_order
from stallmark.reports.lateness import order_counts
from stallmark.reports.payments import CLOSING_DAY
from stallmark.schemas import (
    COUNT,
    DATE,
    FEED_COLUMNS,
    INGESTION_COLUMNS,
    SELLER_MONTH,
    TEXT,
    TIMESTAMP,
    struct_of,
    text_schema,
)
from stallmark.session import run_concurrently
from stallmark.sources.catalog import BATCH, Namespace, Table
from stallmark.streaming.runner import for_each_batch

INITIAL_WATERMARK = "0001-01-01 00:00:00"

CLOSED_MONTH_SCHEMA = struct_of(
    seller_id=TEXT,
    month=DATE,
    orders=COUNT,
    late_orders=COUNT,
    late_rate=DoubleType(),
    _batch=COUNT,
)
STORED_ORDER_SCHEMA = text_schema(
    FEED_COLUMNS["orders"], **INGESTION_COLUMNS, _batch=COUNT, month=DATE
)


def closed_months_table(namespace: Namespace) -> Table:
    return namespace.table("closed_seller_months", BATCH).ensure(CLOSED_MONTH_SCHEMA)


def late_arrivals_table(namespace: Namespace) -> Table:
    """Return the table of raw order rows that arrived after their month closed."""
    return namespace.table("orders_after_close", BATCH).ensure(STORED_ORDER_SCHEMA)


def _advance_watermark(
    namespace: Namespace, batch_df: DataFrame, batch_id: int
) -> tuple[Column, Column]:
    """Return the ingestion watermark before and after this batch, persisting it per batch for deterministic replay."""
    watermark_dir = namespace.folder / "month_close_clock"
    prev_watermark = (
        watermark_dir / str(batch_id - 1)
    ).read_text() or INITIAL_WATERMARK
    watermark = batch_df.agg(
        greatest(F.max("_ingested_at"), utc_literal(prev_watermark)).cast("string")
    ).first()[0]
    (watermark_dir / str(batch_id)).write_text(watermark)
    return utc_literal(prev_watermark), utc_literal(watermark)


def _latest_per_month(df: DataFrame) -> DataFrame:
    return keep_first(df, ["order_id", "month"], version_order())


def close_batch(
    namespace: Namespace,
    batch_df: DataFrame,
    batch_id: int,
    closing_day: int = CLOSING_DAY,
) -> None:
    """Process a micro-batch of bronze orders: close months that reached their cutoff, and store pending and late rows."""
    prev_watermark, watermark = _advance_watermark(namespace, batch_df, batch_id)
    cutoff = date_add(add_months("month", 1), closing_day - 1).cast("timestamp_ntz")
    valid_df = batch_df.select(*FEED_COLUMNS["orders"], *INGESTION_COLUMNS).filter(
        isnotnull("order_id") & order_seller().isNotNull()
    )
    orders_df = valid_df.withColumn(
        "month", month_start(parse("order_purchase_ts", TIMESTAMP))
    )
    # Null when the month is null, so those rows are neither on time nor late.
    arrived_on_time = greatest("_ingested_at", prev_watermark) < cutoff

    pending_table = namespace.table("orders_before_close", BATCH, "month").ensure(
        STORED_ORDER_SCHEMA
    )
    pending_df = (
        pending_table.read()
        .filter((col(BATCH) < batch_id) & (cutoff > prev_watermark))
        .drop(BATCH)
    )
    closing_df = pending_df.unionByName(orders_df.filter(arrived_on_time)).filter(
        cutoff <= watermark
    )
    metrics_df = (
        parse_orders(_latest_per_month(closing_df))
        .groupBy(*SELLER_MONTH)
        .agg(*order_counts())
    )
    outputs = [
        (
            closed_months_table(namespace),
            metrics_df.withColumn("late_rate", expr("late_orders / orders")),
        ),
        (
            pending_table,
            _latest_per_month(orders_df.filter(arrived_on_time & (cutoff > watermark))),
        ),
        (late_arrivals_table(namespace), orders_df.filter(~arrived_on_time)),
    ]
    run_concurrently(
        namespace.spark,
        [partial(table.add_batch, df, batch_id) for table, df in outputs],
    )


def close_months(
    orders: DataFrame,
    namespace: Namespace,
    closing_day: int = CLOSING_DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Close months from a stream of bronze orders, which must be in ingestion order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        close_batch(namespace, batch_df, batch_id, closing_day)

    return for_each_batch(
        orders, process_batch, namespace.checkpoint("closed_seller_months"), every
    )
