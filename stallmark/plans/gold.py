"""Gold layer: the scorecard, with one row for each seller and month that has an order.

Every order, line and review becomes an *entry*: a set of additive metrics for one seller-month. Orders and reviews
are attributed to the order's seller, and revenue to the line's seller. A single aggregation sums all entries, which
avoids join fan-out between lines and reviews and pre-aggregates large sellers before the shuffle. An entry is
retracted by adding it with the opposite sign, which allows incremental updates without a rebuild.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, try_divide, when

from stallmark.functions.money import MONEY_PART_COLUMNS, money_parts_sql, money_total
from stallmark.operators.joins import NO_HOT_KEYS, lookup_join
from stallmark.operators.rows import union_by_name
from stallmark.plans.silver import build_seller_dimension, with_month
from stallmark.schemas import EXPORT_COLUMNS, SELLER_MONTH
from stallmark.sources.catalog import Namespace

GOLD_TABLE = "gold_seller_month"

# The additive metrics of an entry. Each sum is paired with a count to distinguish "no values" from a sum of zero.
LINE_METRIC_COLUMNS = ["prices", *MONEY_PART_COLUMNS, "vast_lines"]
METRIC_COLUMNS = [
    "order_rows",
    "orders",
    "flags",
    "late_orders",
    *LINE_METRIC_COLUMNS,
    "scores",
    "points",
]

# The overflow amount is the only double and may not cancel exactly, so ignore it once no overflow lines remain.
NET_OVERFLOW_SQL = "if(vast_lines > 0, vast, 0)"

REVIEW_METRIC_EXPRS = {
    "scores": "int(review_score IS NOT NULL)",
    "points": "bigint(review_score)",
}


class SilverNames(NamedTuple):
    """Catalog names of the scorecard's source tables. Unqualified names resolve to the scorecard's namespace."""

    orders: str = "silver_orders"
    sellers: str = "silver_sellers"
    items: str = "silver_items"
    reviews: str = "silver_reviews"


def _build_entries(
    df: DataFrame, sign: str | int, keys: Sequence[str] = SELLER_MONTH, **metrics: str
) -> DataFrame:
    """Build one entry per row. `metrics` are SQL expressions; `sign` is 1, -1 or a column containing either."""
    unsigned = df.selectExpr(
        *keys,
        f"{sign} AS _sign",
        *(f"{metrics.get(name, 0)} AS {name}" for name in METRIC_COLUMNS),
    )
    # Negate instead of multiplying by the sign, which would reduce the scale of the decimals.
    return unsigned.selectExpr(
        *keys, *(f"if(_sign > 0, {name}, -{name}) AS {name}" for name in METRIC_COLUMNS)
    )


def order_entries(orders: DataFrame, sign: str | int = 1) -> DataFrame:
    """Build entries from cleaned orders. Orders with no seller or month are grouped under a null key."""
    count_exprs = {
        "order_rows": "1",
        "orders": "int(order_id IS NOT NULL)",
        "flags": "int(late IS NOT NULL)",
    }
    return _build_entries(
        with_month(orders), sign, **count_exprs, late_orders="int(late)"
    )


def _line_metric_exprs() -> dict[str, str]:
    money_parts = money_parts_sql("unit_price", "quantity")
    is_priced = "unit_price IS NOT NULL AND quantity IS NOT NULL"
    return {
        **money_parts,
        "prices": f"int({is_priced})",
        "vast_lines": f"int({money_parts['vast']} != 0)",
    }


def line_entries(
    lines: DataFrame, sign: str | int = 1, keys: Sequence[str] = SELLER_MONTH
) -> DataFrame:
    """Build entries from the output of `join_lines_to_orders`."""
    return _build_entries(lines, sign, keys, **_line_metric_exprs())


def review_entries(reviews: DataFrame, sign: str | int = 1) -> DataFrame:
    """Build entries from the output of `join_reviews_to_orders`."""
    return _build_entries(reviews, sign, **REVIEW_METRIC_EXPRS)


def join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Join lines to orders that have a purchase time, adding the order's month. See `lookup_join` for `hot`."""
    order_months = with_month(orders).select("order_id", "month").dropna(subset="month")
    return lookup_join(lines, order_months, ["order_id"], hot=hot)


def join_reviews_to_orders(
    reviews: DataFrame, orders: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Join reviews to orders that have a seller and a purchase time, adding the order's seller and month."""
    order_lookup = (
        with_month(orders).select("order_id", *SELLER_MONTH).dropna(subset=SELLER_MONTH)
    )
    return lookup_join(reviews, order_lookup, ["order_id"], hot=hot)


def line_and_review_entries(
    lines: DataFrame, reviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build line and review entries with one shuffle of the orders. Totals match those of two separate joins."""
    scores = reviews.select("order_id", "review_score").dropna(subset="review_score")
    facts = union_by_name(
        [lines.select("order_id", "seller_id", "quantity", "unit_price"), scores]
    )
    order_lookup = (
        with_month(orders)
        .selectExpr("order_id", "seller_id AS order_seller", "month")
        .dropna(subset="month")
    )
    joined = lookup_join(facts, order_lookup, ["order_id"], hot=NO_HOT_KEYS).filter(
        "review_score IS NULL OR order_seller IS NOT NULL"
    )
    seller_id = expr("if(review_score IS NULL, seller_id, order_seller)")
    return _build_entries(
        joined.withColumn("seller_id", seller_id),
        1,
        **_line_metric_exprs(),
        **REVIEW_METRIC_EXPRS,
    )


def sum_entries(
    entries: Iterable[DataFrame], keys: Sequence[str] = SELLER_MONTH
) -> DataFrame:
    """Sum entries into one per key, which defaults to seller-month."""
    return (
        union_by_name(entries)
        .groupBy(*keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in METRIC_COLUMNS))
    )


def compute_measures(
    entries: Iterable[DataFrame], *, summed: bool = False
) -> DataFrame:
    """Compute the five measures for each seller-month that has an order. A measure with no values is null, not zero.

    Set `summed` to skip the shuffle when the entries are the output of a single `sum_entries` call.
    """
    late_orders = when(col("flags") > 0, col("late_orders"))
    revenue = when(col("prices") > 0, money_total(vast=NET_OVERFLOW_SQL))
    totals = (union_by_name(entries) if summed else sum_entries(entries)).filter(
        "order_rows > 0"
    )
    return totals.select(
        *SELLER_MONTH,
        "orders",
        revenue.alias("revenue"),
        late_orders.alias("late_orders"),
        try_divide(late_orders, "orders").alias("late_rate"),
        try_divide("points", "scores").alias("avg_review_score"),
    )


def compute_monthly_measures(
    orders: DataFrame, lines: DataFrame | None = None, reviews: DataFrame | None = None
) -> DataFrame:
    """Compute measures from cleaned orders, parsed lines and reviews. Reports can omit inputs they do not need.

    Lines and reviews are read once. If either is given, orders are read twice and should be materialized if large.
    """
    entries = [order_entries(orders)]
    if lines is not None and reviews is not None:
        entries.append(line_and_review_entries(lines, reviews, orders))
    elif lines is not None:
        entries.append(line_entries(join_lines_to_orders(lines, orders, NO_HOT_KEYS)))
    elif reviews is not None:
        entries.append(
            review_entries(join_reviews_to_orders(reviews, orders, NO_HOT_KEYS))
        )
    return compute_measures(entries)


def with_seller_state(measures: DataFrame, sellers: DataFrame) -> DataFrame:
    """Join measures to the seller dimension. Unlisted sellers get null revenue because their lines are quarantined."""
    joined = measures.join(build_seller_dimension(sellers), "seller_id", "left")
    return joined.withColumn(
        "revenue", when(isnotnull("listed_at"), col("revenue"))
    ).select(*EXPORT_COLUMNS)


def scorecard(
    orders: DataFrame,
    sellers: DataFrame,
    lines: DataFrame | None = None,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Build the scorecard from cleaned orders, the seller master, parsed lines and reviews.

    `lines` may still contain orphan records. They are dropped per seller-month, which avoids a seller lookup for
    every line when the scorecard is computed directly from the feeds.
    """
    return with_seller_state(compute_monthly_measures(orders, lines, reviews), sellers)


def write_gold(namespace: Namespace, df: DataFrame) -> DataFrame:
    """Overwrite the namespace's scorecard and return the written table."""
    namespace.claim("gold", "rebuilds")
    return namespace.table(GOLD_TABLE).overwrite(df)


def build_gold(
    namespace: Namespace, silver_tables: SilverNames = SilverNames()
) -> DataFrame:
    """Rebuild the namespace's scorecard, in its table format, from silver tables of any location and format."""
    return write_gold(namespace, scorecard(*map(namespace.read, silver_tables)))
