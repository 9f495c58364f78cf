"""Silver layer: cast columns, deduplicate orders, flag late deliveries and quarantine lines with unknown sellers."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from stallmark.functions.parsing import cast_columns
from stallmark.functions.text import padded_id
from stallmark.functions.times import month_start, descending_time_key
from stallmark.operators.joins import lookup_join
from stallmark.operators.key_filter import deduplicate_mostly_unique
from stallmark.operators.rows import keep_first, union_by_name
from stallmark.operators.sizes import fits_broadcast
from stallmark.plans.bronze import read_bronze
from stallmark.schemas import FEED_COLUMNS, PROVENANCE_COLUMNS
from stallmark.session import run_concurrently
from stallmark.sources.catalog import Namespace
from stallmark.sources.feeds import Feeds
from stallmark.sources.scratch import materialize

# Legacy order files have no seller id: their orders were assigned round-robin to this many sellers.
LEGACY_SELLER_COUNT = 40

ORPHAN_REASON = "seller_id not in master (orphan)"

# Versions of an order with the same ingestion time are ranked by the raw strings in these columns, ascending.
VERSION_TIEBREAKERS = [
    *(name for name in FEED_COLUMNS["orders"] if name != "order_id"),
    "_source_file",
]


class Silver(NamedTuple):
    """The five silver tables."""

    sellers: DataFrame
    orders: DataFrame
    items: DataFrame
    rejects: DataFrame
    reviews: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {f"silver_{name}": df for name, df in self._asdict().items()}


def version_order() -> list[Column]:
    """Return sort columns that put the latest version of a raw order first, regardless of scan order."""
    return [desc("_ingested_at"), *map(asc_nulls_last, VERSION_TIEBREAKERS)]


def order_seller(legacy_sellers: int = LEGACY_SELLER_COUNT) -> Column:
    """Return a raw order's `seller_id` or, if null, derive it from an `order_id` of `O` plus up to 18 digits."""
    order_number = when(
        col("order_id").rlike(r"\AO\d{1,18}\z"), substring("order_id", 2, 18)
    ).cast("long")
    return coalesce("seller_id", padded_id("S", order_number % legacy_sellers + 1, 3))


def is_late() -> Column:
    """Flag deliveries strictly after the estimate. False if undelivered; null if delivered with no estimate."""
    return expr("if(delivered_at IS NULL, false, delivered_at > estimated_delivery_at)")


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return the latest raw row for each order. Rows with a null id are treated as versions of one order."""
    return keep_first(orders, ["order_id"], version_order())


def parse_orders(
    orders: DataFrame, legacy_sellers: int = LEGACY_SELLER_COUNT
) -> DataFrame:
    """Parse each order row's timestamps, resolve its seller id and add the `late` flag."""
    feed_columns = FEED_COLUMNS["orders"]
    typed = cast_columns(orders, feed_columns).withColumn(
        "seller_id", order_seller(legacy_sellers)
    )
    return typed.select(
        *feed_columns, is_late().alias("late"), *orders.drop(*feed_columns).columns
    )


def clean_orders(
    orders: DataFrame, legacy_sellers: int = LEGACY_SELLER_COUNT
) -> DataFrame:
    """Return one typed row per order. Only the latest versions are parsed."""
    return parse_orders(deduplicate_orders(orders), legacy_sellers)


def with_month(orders: DataFrame) -> DataFrame:
    """Add the purchase `month` if absent. An order, its lines and its reviews are all reported in that month."""
    return (
        orders
        if "month" in orders.columns
        else orders.withColumn("month", month_start("order_purchase_ts"))
    )


def parse_lines(order_items: DataFrame) -> DataFrame:
    """Parse the numeric columns of each order line. Lines with unparseable values are kept."""
    return cast_columns(order_items, FEED_COLUMNS["order_items"])


def clean_reviews(order_reviews: DataFrame) -> DataFrame:
    """Parse each review's score and timestamp, and drop the provenance columns."""
    return cast_columns(order_reviews, FEED_COLUMNS["order_reviews"]).drop(
        *PROVENANCE_COLUMNS
    )


def _unlisted_sellers(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the seller ids in `lines` that are missing from the master. Each task shuffles an id only once.

    Avoids an anti join, which Spark may push below a `distinct` and so shuffle the id of every line.
    """
    tagged = [
        lines.selectExpr("seller_id", "false AS listed"),
        sellers.selectExpr("seller_id", "true AS listed"),
    ]
    return (
        union_by_name(tagged)
        .groupBy("seller_id")
        .agg(F.max("listed").alias("listed"))
        .filter("NOT listed")
        .drop("listed")
    )


def flag_listed_sellers(
    lines: DataFrame,
    sellers: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a `listed` flag for whether each line's seller is in the master. Duplicate sellers cause no fan-out.

    If the master is too large to broadcast, a single-column scan first finds and materializes the ids missing
    from it. That set is far smaller, so the lines usually still avoid a shuffle.
    """
    master = sellers.select("seller_id").distinct()
    if fits_broadcast(master):
        lookup_ids, listed_if_matched = master, True
    else:
        lookup_ids = materialize_fn(_unlisted_sellers(lines, sellers))
        listed_if_matched = False
    joined = lookup_join(
        lines,
        lookup_ids.withColumn("listed", lit(listed_if_matched)),
        ["seller_id"],
        "left",
    )
    is_listed = isnotnull("seller_id") & coalesce("listed", lit(not listed_if_matched))
    return joined.select(*lines.columns, is_listed.alias("listed"))


def filter_valid_lines(flagged_lines: DataFrame) -> DataFrame:
    """Return the lines that `flag_listed_sellers` marked as listed."""
    return flagged_lines.filter("listed").drop("listed")


def filter_orphan_lines(flagged_lines: DataFrame) -> DataFrame:
    """Return the lines whose seller is not listed, with a rejection `reason`."""
    return (
        flagged_lines.filter("NOT listed")
        .drop("listed")
        .withColumn("reason", lit(ORPHAN_REASON))
    )


def filter_listed_sellers(totals: DataFrame, sellers: DataFrame) -> DataFrame:
    """Drop unlisted sellers from a result that has few rows per seller."""
    return totals.join(sellers.select("seller_id").distinct(), "seller_id", "left_semi")


def build_seller_dimension(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, with its first listing time (`listed_at`) and latest `seller_state`."""
    sort_key = struct(
        descending_time_key("_ingested_at"), isnull("seller_state"), "seller_state"
    )
    by_seller = sellers.filter("seller_id IS NOT NULL").groupBy("seller_id")
    return by_seller.agg(
        min_by("seller_state", sort_key).alias("seller_state"),
        F.min("_ingested_at").alias("listed_at"),
    )


def clean_feeds(feeds: Feeds, legacy_sellers: int = LEGACY_SELLER_COUNT) -> Silver:
    """Build the silver tables without writing them. Rows are wide, so orders with no duplicates skip the shuffle."""
    lines = flag_listed_sellers(parse_lines(feeds.order_items), feeds.sellers)
    return Silver(
        sellers=feeds.sellers,
        orders=parse_orders(
            deduplicate_mostly_unique(feeds.orders, "order_id", version_order()),
            legacy_sellers,
        ),
        items=filter_valid_lines(lines),
        rejects=filter_orphan_lines(lines),
        reviews=clean_reviews(feeds.order_reviews),
    )


def build_silver(
    namespace: Namespace, legacy_sellers: int = LEGACY_SELLER_COUNT
) -> Silver:
    """Read the namespace's four bronze tables and overwrite its five silver tables."""
    namespace.claim("silver", "rebuilds")
    tables = clean_feeds(read_bronze(namespace), legacy_sellers).named()
    writes = [
        partial(namespace.table(name).overwrite, df) for name, df in tables.items()
    ]
    return Silver(*run_concurrently(namespace.spark, writes))


def read_silver(namespace: Namespace) -> Silver:
    """Read the stored silver tables."""
    return Silver(
        *(namespace.table(f"silver_{name}").read() for name in Silver._fields)
    )
