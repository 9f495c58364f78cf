"""Monthly seller statements, with late-arriving revenue carried forward to the next open statement.

Each row is assigned to the first statement that closes after its ingestion time. Order versions are converted to
change events (`moves`) into and out of purchase months, and each order line produces one signed entry per event.
Running totals of the entries give the amount due at each statement, which avoids replaying history month by month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    expr,
    greatest,
    inline,
    lag,
    struct,
    to_date,
)

from stallmark.functions.money import cents_to_amount, rounded_cents_sql
from stallmark.functions.parsing import parse
from stallmark.functions.times import month_start
from stallmark.operators.joins import NO_HOT_KEYS, lookup_join
from stallmark.operators.rows import keep_first, union_by_name
from stallmark.operators.sizes import materialize_if_large
from stallmark.plans import gold
from stallmark.plans.silver import build_seller_dimension, parse_lines, version_order
from stallmark.schemas import SELLER_MONTH, TIMESTAMP

# A month's statement closes at 00:00 UTC on this day of the following month.
CLOSING_DAY = 15

POSTING_KEY = [*SELLER_MONTH, "statement_month"]


def open_statement_month(
    arrival_time: Column | str, closing_day: int = CLOSING_DAY
) -> Column:
    """Return the month of the first statement that closes after `arrival_time`."""
    return month_start(date_sub(to_date(arrival_time), closing_day - 1))


def _order_month_changes(orders: DataFrame, closing_day: int) -> DataFrame:
    """Collect each order's `moves`: the statements at which it enters (`sign` 1) or leaves (-1) a purchase month."""
    versions = orders.dropna(subset="order_id").withColumn(
        "since", open_statement_month("_ingested_at", closing_day)
    )
    latest_versions = keep_first(versions, ["order_id", "since"], version_order())
    order_months = latest_versions.select(
        "order_id",
        "since",
        month_start(parse("order_purchase_ts", TIMESTAMP)).alias("month"),
    )
    with_previous_month = order_months.withColumn(
        "former", lag("month").over(Window.partitionBy("order_id").orderBy("since"))
    )
    change_events = with_previous_month.filter("NOT (month <=> former)").selectExpr(
        "order_id", "since", "stack(2, 1, month, -1, former) AS (sign, month)"
    )
    events_agg = collect_list(struct("since", "sign", "month")).alias("moves")
    return change_events.dropna(subset="month").groupBy("order_id").agg(events_agg)


def _postings(
    sellers: DataFrame, orders: DataFrame, order_items: DataFrame, closing_day: int
) -> DataFrame:
    """Return the unrounded revenue delta for each listed seller, purchase month and statement."""
    lines = lookup_join(
        parse_lines(order_items),
        materialize_if_large(_order_month_changes(orders, closing_day)),
        ["order_id"],
        hot=NO_HOT_KEYS,
    )
    line_statement_month = open_statement_month("_ingested_at", closing_day).alias(
        "known"
    )
    line_events = lines.select(
        "seller_id", "quantity", "unit_price", line_statement_month, inline("moves")
    )
    statement_events = line_events.withColumn(
        "statement_month", greatest("known", "since", "month")
    )
    totals = gold.sum_entries(
        [gold.line_entries(statement_events, "sign", POSTING_KEY)], POSTING_KEY
    )
    listed_totals = totals.join(build_seller_dimension(sellers), "seller_id")
    payable_month = greatest(
        "statement_month", open_statement_month("listed_at", closing_day)
    )
    return gold.sum_entries(
        [listed_totals.withColumn("statement_month", payable_month)], POSTING_KEY
    )


def payment_adjustments(
    sellers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    closing_day: int = CLOSING_DAY,
) -> DataFrame:
    """Compute each statement's payment or clawback per seller and purchase month from three bronze feeds.

    Each amount is the change in rounded cumulative revenue since the previous statement, so a month's amounts sum
    exactly to its revenue. A statement is `closed` once any feed has a row ingested at or after its closing time.
    """
    statement_window = Window.partitionBy(*SELLER_MONTH).orderBy("statement_month")
    postings = _postings(sellers, orders, order_items, closing_day)
    cumulative = postings.select(
        *POSTING_KEY,
        *(
            F.sum(name).over(statement_window).alias(name)
            for name in gold.LINE_METRIC_COLUMNS
        ),
    )
    balances = cumulative.selectExpr(
        *POSTING_KEY,
        f"coalesce({rounded_cents_sql()}, 0) AS cents",
        f"{gold.NET_OVERFLOW_SQL} AS vast",
    )
    deltas = balances.withColumns(
        {
            name: col(name) - lag(name, default=0).over(statement_window)
            for name in ("cents", "vast")
        }
    )
    ingestion_times = union_by_name(
        df.select("_ingested_at") for df in (sellers, orders, order_items)
    )
    first_open_month = ingestion_times.agg(
        open_statement_month(F.max("_ingested_at"), closing_day)
    ).scalar()
    return deltas.select(
        "seller_id",
        "statement_month",
        "month",
        expr("if(statement_month = month, 'regular', 'adjustment') AS kind"),
        cents_to_amount("cents").alias("amount"),
        (col("statement_month") < first_open_month).alias("closed"),
    ).filter("amount != 0")
