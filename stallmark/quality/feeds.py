"""Data quality checks on the bronze feeds, for reporting issues to upstream producers."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from stallmark.functions.measures import distinct_sketch
from stallmark.functions.parsing import parse
from stallmark.operators.joins import lookup_join
from stallmark.operators.rows import union_by_name
from stallmark.plans.silver import parse_orders
from stallmark.schemas import FEED_COLUMNS, FEED_KEYS, TEXT, TIMESTAMP
from stallmark.sources.feeds import Feeds

# Conditions matching values that parse successfully, and so reach the scorecard, but are probably wrong.
PLAUSIBILITY_RULES = {
    "silver_orders": {
        "delivered_before_purchase": "delivered_at < order_purchase_ts",
        "promised_before_purchase": "estimated_delivery_at < order_purchase_ts",
        "delivered_without_time": "if(order_status = 'delivered', delivered_at IS NULL, NULL)",
    },
    "silver_items": {
        "no_units": "quantity = 0",
        "price_not_positive": "unit_price <= 0",
        "negative_freight": "freight_value < 0",
    },
    "silver_reviews": {
        "score_off_scale": "review_score NOT BETWEEN 1 AND 5",
        "reviewed_before_purchase": "review_ts < order_purchase_ts",
    },
}


def _cast_failures(feed: str, df: DataFrame) -> DataFrame:
    column_types = {
        name: dtype for name, dtype in FEED_COLUMNS[feed].items() if dtype != TEXT
    }
    cast_results = [
        struct(
            lit(name).alias("column_name"),
            isnull(name).alias("is_missing"),
            when(parse(name, dtype).isNull(), col(name)).alias("bad_value"),
        )
        for name, dtype in column_types.items()
    ]
    counts = (
        df.select(inline(array(*cast_results)))
        .groupBy("column_name", "is_missing", "bad_value")
        .count()
    )
    # Each column is reported even when the feed is empty.
    columns = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(column_types))).alias("column_name")
    )
    return union_by_name([counts, columns]).withColumn("feed", lit(feed))


def cast_failures(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, unparseable and valid values per typed column, and report the most frequent unparseable value."""
    counts = union_by_name(_cast_failures(feed, df) for feed, df in feeds.items())
    is_missing = col("is_missing")
    is_unparseable = isnotnull("bad_value")

    def count_where(condition):
        return when(condition, col("count")).otherwise(0)

    most_frequent = F.min(when(is_unparseable, struct(-col("count"), "bad_value")))
    return counts.groupBy("feed", "column_name").agg(
        F.sum(count_where(is_missing)).alias("missing"),
        F.sum(count_where(is_unparseable)).alias("unreadable"),
        F.sum(count_where(~is_missing & ~is_unparseable)).alias("readable"),
        most_frequent["bad_value"].alias("top_bad_value"),
        F.max(count_where(is_unparseable)).alias("top_bad_count"),
    )


def _duplicate_keys(feed: str, df: DataFrame) -> DataFrame:
    key_columns = FEED_KEYS[feed]
    df = df.dropna(subset=key_columns)
    # Duplicate keys are rare, so finding them first avoids running distinct counts on most of the feed.
    duplicate_keys = (
        df.groupBy(*key_columns).count().filter("count > 1").select(*key_columns)
    )
    groups = lookup_join(df, duplicate_keys, key_columns, "left_semi").groupBy(
        *key_columns
    )
    counts = groups.agg(
        count("*").alias("row_count"),
        count_distinct(struct(*FEED_COLUMNS[feed])).alias("variants"),
        count_distinct("_source_file").alias("files"),
    )
    item_no = col("item_no") if "item_no" in key_columns else lit(None).cast("string")
    id_columns = [
        lit(feed).alias("feed"),
        col(key_columns[0]).alias("record_id"),
        item_no.alias("item_no"),
    ]
    return counts.select(*id_columns, "row_count", "variants", "files")


def find_duplicate_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each feed. `variants` is 1 when a key's rows are exact duplicates."""
    return union_by_name(_duplicate_keys(feed, df) for feed, df in feeds.items())


def check_foreign_key(
    name: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Count the child rows whose foreign key is null or missing from the parent.

    Aggregates a union of both sides instead of joining, so duplicate keys are combined before the shuffle.
    """
    all_keys = child.selectExpr(f"{key} AS id", "1 AS rows").union(
        parent.selectExpr(key, "0")
    )
    counts = all_keys.groupBy("id").agg(
        F.sum("rows").alias("rows"), expr("id IS NOT NULL AND min(rows) > 0 AS broken")
    )
    return counts.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(rows) FILTER (WHERE id IS NULL), 0) AS null_ids",
        "coalesce(sum(rows) FILTER (WHERE broken), 0) AS unmatched_rows",
        "count_if(broken) AS unmatched_ids",
    ).select(lit(name).alias("link"), "*")


def check_referential_integrity(feeds: Feeds, orders: DataFrame) -> DataFrame:
    """Check all foreign keys between feeds. Pass silver `orders`, since legacy rows have no seller id in bronze."""
    return union_by_name(
        [
            check_foreign_key(
                "item_seller", feeds.order_items, feeds.sellers, "seller_id"
            ),
            check_foreign_key("order_seller", orders, feeds.sellers, "seller_id"),
            check_foreign_key(
                "item_order", feeds.order_items, feeds.orders, "order_id"
            ),
            check_foreign_key(
                "review_order", feeds.order_reviews, feeds.orders, "order_id"
            ),
            check_foreign_key("order_item", orders, feeds.order_items, "order_id"),
        ]
    )


def _count_rule_violations(table: str, df: DataFrame) -> DataFrame:
    counts = [
        struct(
            lit(table).alias("table_name"),
            lit(rule).alias("rule"),
            count(expr(violation_sql)).alias("checked_rows"),
            count_if(expr(violation_sql)).alias("broken_rows"),
            F.min(when(expr(violation_sql), col("order_id"))).alias("example_order_id"),
        )
        for rule, violation_sql in PLAUSIBILITY_RULES[table].items()
    ]
    return df.agg(array(*counts).alias("rules")).select(inline("rules"))


def implausible_values(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """For each rule, count the silver rows it can evaluate and those that violate it, with an example order id."""
    enriched_reviews = lookup_join(
        reviews, orders.select("order_id", "order_purchase_ts"), ["order_id"], "left"
    )
    tables = {
        "silver_orders": orders,
        "silver_items": items,
        "silver_reviews": enriched_reviews,
    }
    return union_by_name(
        _count_rule_violations(table, df) for table, df in tables.items()
    )


def arrival_lag(feeds: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    """Compute the distribution of ingestion lag in days, to show how long a month should stay open for late data.

    An order row's event time is its delivery time, or else its purchase time. A line uses its order's purchase time.
    """
    purchases = orders.select("order_id", "order_purchase_ts")
    events = {
        "orders": (
            parse_orders(feeds["orders"]),
            coalesce("delivered_at", "order_purchase_ts"),
        ),
        "order_items": (
            lookup_join(feeds["order_items"], purchases, ["order_id"], "left"),
            col("order_purchase_ts"),
        ),
        "order_reviews": (feeds["order_reviews"], parse("review_ts", TIMESTAMP)),
    }
    lags = union_by_name(
        df.select(
            lit(feed).alias("feed"),
            datediff("_ingested_at", event_time).alias("lag_days"),
        )
        for feed, (df, event_time) in events.items()
    )
    counts = lags.groupBy("feed", "lag_days").agg(count("*").alias("row_count"))
    non_null_count = F.sum(expr("nvl2(lag_days, row_count, NULL)"))
    window = Window.partitionBy("feed")
    return counts.withColumn(
        "cumulative_share",
        non_null_count.over(window.orderBy("lag_days")) / non_null_count.over(window),
    )


def _profile_feed(feed: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(feed).alias("feed"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(col(name))).alias("distinct_values"),
        )
        for name in FEED_COLUMNS[feed]
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each source column's null count, maximum length and approximate distinct count in one scan."""
    return union_by_name(_profile_feed(feed, df) for feed, df in feeds.items())


def frequent_values(
    df: DataFrame, columns: list[str], min_support: float = 0.002
) -> DataFrame:
    """Estimate counts for all values with a frequency of at least `min_support`, and none below half of it.

    Each task emits one fixed-size frequent-items sketch per column, so no ids are shuffled. The sketch is sized
    to keep its error below a quarter of `min_support`, and the threshold lies midway between the two bounds.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = 8 * top_k
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(f"approx_top_k({name}, {top_k}, {max_tracked})").alias("top"),
        )
        for name in columns
    ]
    totals = df.agg(count("*").alias("total_lines"), array(*sketches).alias("sketches"))
    values = totals.select("total_lines", inline("sketches")).select("*", inline("top"))
    frequent = values.filter(
        isnotnull("item") & (col("count") >= 0.75 * min_support * col("total_lines"))
    )
    return frequent.selectExpr(
        "column_name", "item AS key_value", "count AS estimated_lines", "total_lines"
    )
