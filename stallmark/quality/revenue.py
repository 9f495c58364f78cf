"""Data quality checks for revenue that is missing from the scorecard or overstated in it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from stallmark.functions import money
from stallmark.functions.money import line_revenue, line_revenue_parts, money_sum
from stallmark.functions.text import normalize_id
from stallmark.operators.joins import NO_HOT_KEYS, lookup_join
from stallmark.operators.ranking import medians
from stallmark.operators.rows import union_by_name
from stallmark.operators.sizes import materialize_if_large
from stallmark.plans.gold import join_lines_to_orders
from stallmark.plans.silver import build_seller_dimension, with_month
from stallmark.schemas import FEED_COLUMNS, SELLER_MONTH

PRICE_COLUMNS = ["order_id", "seller_id", "product_id", "quantity", "unit_price"]

# Prices at or above this multiple of the median are treated as data entry errors, e.g. a missing decimal point.
PRICE_OUTLIER_FACTOR = 20


def _with_order_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's `month` and `has_order` (true or null) to each line. Materialize `orders` first if large."""
    order_months = with_month(orders).selectExpr(
        "order_id", "month", "true AS has_order"
    )
    return lookup_join(lines, order_months, ["order_id"], "left", hot=NO_HOT_KEYS)


def line_accounts(lines: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate all parsed lines by seller-month in one pass, along with the scorecard revenue for each key.

    The result includes `lines`, `unpriced_lines`, the `line_revenue_parts` columns, `listed` (the seller is known),
    `has_orders` (the key has orders and therefore a scorecard row), and that row's `revenue`.
    """
    orders = with_month(orders)
    combined = union_by_name(
        [
            _with_order_month(lines, orders),
            orders.selectExpr(*SELLER_MONTH, "true AS is_order"),
        ]
    )
    totals = combined.groupBy(*SELLER_MONTH).agg(
        expr("count_if(is_order IS NULL) AS lines"),
        expr("count_if(is_order IS NULL AND unit_price IS NULL) AS unpriced_lines"),
        expr("count(is_order) > 0 AS has_orders"),
        *line_revenue_parts(),
    )
    enriched = totals.join(
        build_seller_dimension(sellers), "seller_id", "left"
    ).withColumn("listed", isnotnull("listed_at"))
    on_scorecard = expr("listed AND has_orders AND month IS NOT NULL")
    return enriched.withColumn("revenue", when(on_scorecard, money.money_total()))


def reconcile_accounts(accounts: DataFrame) -> DataFrame:
    """Reconcile total scorecard revenue with total valid line revenue, given the output of `line_accounts`.

    The difference uses decimal arithmetic because the totals can be too large for a double to keep cent precision.
    """
    silver_parts = [f"if(listed, {part}, NULL)" for part in money.MONEY_PART_COLUMNS]
    parts_by_layer = {
        "gold": money.money_parts_sql("revenue").values(),
        "silver": silver_parts,
    }
    sum_exprs = []
    for layer, (cents, subcents, overflow) in parts_by_layer.items():
        sum_exprs += [
            f"{money.rounded_cents_sql(f'sum({cents})', f'sum({subcents})')} AS {layer}",
            f"sum({overflow}) AS vast_{layer}",
        ]
    return accounts.selectExpr(*sum_exprs).select(
        money.cents_to_amount("gold", "vast_gold").alias("gold_revenue"),
        money.cents_to_amount("silver", "vast_silver").alias("silver_revenue"),
        money.cents_to_amount("gold - silver", "vast_gold - vast_silver").alias(
            "difference"
        ),
    )


def reconcile_revenue(
    scorecard: DataFrame, items: DataFrame, *, summed: bool = False
) -> DataFrame:
    """Reconcile stored scorecard and silver line revenue. See `revenue_leakage_by_reason` to explain a difference.

    If `summed` is true, `items` is already aggregated into its `line_revenue_parts`.
    """
    totals = (
        items.select(money.MONEY_PART_COLUMNS)
        if summed
        else items.agg(*line_revenue_parts())
    )
    listed_totals = totals.withColumn("listed", lit(True))
    return reconcile_accounts(
        union_by_name([scorecard.select("revenue"), listed_totals])
    )


def monthly_reconciliation(
    scorecard: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return a stored scorecard's row counts, order volumes and revenue per month, with silver line revenue.

    The result always includes a null month, which covers lines that have no dated order.
    """
    null_month_row = scorecard.sparkSession.range(1).selectExpr("date(NULL) AS month")
    scorecard_rows = scorecard.selectExpr(
        "month", "orders", "revenue", "true AS scored"
    )
    combined = union_by_name(
        [scorecard_rows, _with_order_month(items, orders), null_month_row]
    )
    monthly_totals = combined.groupBy("month").agg(
        count("scored").alias("seller_rows"),
        expr("count_if(scored AND revenue IS NULL) AS null_revenue_rows"),
        F.min("orders").alias("min_orders"),
        F.max("orders").alias("max_orders"),
        money_sum("revenue").alias("gold_revenue"),
        line_revenue().alias("silver_revenue"),
    )
    return monthly_totals.filter("seller_rows > 0 OR month IS NULL")


def revenue_leakage_by_reason(
    lines: DataFrame, orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate all parsed lines and their revenue by the first reason, if any, that the scorecard excludes them.

    Lines are aggregated right after the join to orders, so the seller lookup runs only on the aggregated rows.
    """
    orders = with_month(orders)
    lines_with_month = _with_order_month(lines, orders)
    is_priced = expr("quantity IS NOT NULL AND unit_price IS NOT NULL").alias("priced")
    totals = lines_with_month.groupBy(*SELLER_MONTH, "has_order", is_priced).agg(
        count("*").alias("lines"), *line_revenue_parts()
    )
    scorecard_keys = orders.select(*SELLER_MONTH, lit(True).alias("has_row")).distinct()
    enriched = totals.join(scorecard_keys, SELLER_MONTH, "left").join(
        build_seller_dimension(sellers), "seller_id", "left"
    )
    outcome = expr("""CASE WHEN listed_at IS NULL THEN 'unknown_seller'
                WHEN NOT priced THEN 'unpriced'
                WHEN has_order IS NULL THEN 'no_order'
                WHEN month IS NULL THEN 'no_purchase_time'
                WHEN has_row IS NULL THEN 'no_seller_month'
                ELSE 'counted' END""")
    return enriched.groupBy(outcome.alias("outcome")).agg(
        F.sum("lines").alias("lines"), money.sum_revenue_parts().alias("revenue")
    )


def routing_totals(items: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return line counts and revenue per seller ID for the silver and quarantine tables."""
    tables = {"kept": items, "rejected": rejects}
    lines = union_by_name(
        df.withColumn("destination", lit(destination))
        for destination, df in tables.items()
    )
    return lines.groupBy("seller_id", "destination").agg(
        count("*").alias("lines"),
        count_if(isnull("unit_price")).alias("unpriced_lines"),
        line_revenue().alias("revenue"),
    )


def orphan_exposure(rejects: DataFrame, sellers: DataFrame) -> DataFrame:
    """Summarize quarantined lines per unknown seller ID and suggest a listed seller with the same normalized ID."""
    exposure = rejects.groupBy("seller_id").agg(
        count("*").alias("lines"),
        count_distinct("order_id").alias("orders"),
        line_revenue().alias("revenue"),
        F.min("_ingested_at").alias("first_seen"),
        F.max("_ingested_at").alias("last_seen"),
    )
    normalized_id = normalize_id("seller_id").alias("tidy_id")
    suggestions = sellers.groupBy(normalized_id).agg(
        F.min("seller_id").alias("suggested_seller_id")
    )
    return (
        exposure.select("*", normalized_id)
        .join(suggestions, "tidy_id", "left")
        .drop("tidy_id")
    )


def repeated_line_inflation(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the seller-months with duplicate lines and the revenue that the duplicates add."""
    distinct_lines = (
        join_lines_to_orders(items, orders)
        .groupBy(*FEED_COLUMNS["order_items"], "month")
        .count()
    )
    totals = (
        distinct_lines.dropna(subset="item_no")
        .groupBy(*SELLER_MONTH)
        .agg(
            F.sum("count").alias("lines"),
            F.sum(col("count") - 1).alias("surplus_lines"),
            money_sum("unit_price", "nullif(count - 1, 0) * quantity").alias(
                "surplus_revenue"
            ),
        )
    )
    return totals.filter("surplus_lines > 0")


def prepare_price_check_lines(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Select the price columns of valid lines. Each price check scans them twice, but the feed is parsed once."""
    return materialize_if_large(
        lines.select(PRICE_COLUMNS).join(
            sellers.select("seller_id"), "seller_id", "left_semi"
        )
    )


def _median_prices(items: DataFrame) -> DataFrame:
    return materialize_if_large(
        medians(
            items.dropna(subset="product_id"),
            ["product_id"],
            "unit_price",
            "usual_price",
        )
    )


def estimate_unpriced_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate revenue for lines with a missing or unparseable price by imputing the product's median price.

    Large inputs should be materialized first. The same applies to `overpriced_line_inflation`.
    """
    unpriced_lines = materialize_if_large(
        items.select(PRICE_COLUMNS).filter("unit_price IS NULL")
    )
    same_product_lines = items.join(
        unpriced_lines.select("product_id"), "product_id", "left_semi"
    )
    imputed_lines = lookup_join(
        unpriced_lines,
        _median_prices(same_product_lines),
        ["product_id"],
        "left",
        hot=NO_HOT_KEYS,
    )
    by_seller_month = join_lines_to_orders(imputed_lines, orders, NO_HOT_KEYS).groupBy(
        *SELLER_MONTH
    )
    return by_seller_month.agg(
        count("*").alias("unpriced_lines"),
        count(expr("quantity * usual_price")).alias("estimated_lines"),
        money_sum("usual_price", "quantity", places=3).alias("estimated_revenue"),
    )


def overpriced_line_inflation(
    items: DataFrame, orders: DataFrame, outlier_factor: float = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Return the seller-months with high price outliers, valued at both the reported and median product price."""
    lines_with_median = lookup_join(
        items,
        _median_prices(items).filter("usual_price > 0"),
        ["product_id"],
        hot=NO_HOT_KEYS,
    )
    outliers = lines_with_median.filter(
        col("unit_price") >= outlier_factor * col("usual_price")
    )
    by_seller_month = join_lines_to_orders(outliers, orders, NO_HOT_KEYS).groupBy(
        *SELLER_MONTH
    )
    return by_seller_month.agg(
        count("*").alias("overpriced_lines"),
        line_revenue().alias("reported_revenue"),
        money_sum("usual_price", "quantity").alias("usual_revenue"),
    )
