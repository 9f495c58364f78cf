"""Entry points that run each data quality check directly on a folder of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from stallmark.dataset import Dataset
from stallmark.operators.rows import union_by_name
from stallmark.plans.gold import compute_monthly_measures
from stallmark.plans.silver import filter_listed_sellers, parse_orders
from stallmark.quality import counts, feeds, revenue

EVENT_FEEDS = ("orders", "order_items", "order_reviews")


def _line_accounts(data: Dataset) -> DataFrame:
    return revenue.line_accounts(
        data.lines, data.shared_orders("seller_id", "month"), data.sellers
    )


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of every table in every layer."""
    data = Dataset(spark, folder)
    tables = {
        f"bronze_{feed}": data.feed(feed)
        for feed in ("sellers", "orders", "order_reviews")
    }
    direct_counts = counts.row_counts(
        {**tables, "silver_sellers": data.sellers, "silver_reviews": data.reviews}
    )
    return union_by_name(
        [
            direct_counts,
            counts.line_row_counts(data.lines, data.sellers),
            counts.order_row_counts(data.orders),
        ]
    )


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null prices, delivery times and revenue at the relevant pipeline stages."""
    data = Dataset(spark, folder)
    delivery_nulls = counts.null_counts(
        {"typed_orders": (parse_orders(data.feed("orders")), "delivered_at")}
    )
    return union_by_name(
        [counts.money_null_counts(_line_accounts(data)), delivery_nulls]
    )


def dedupe_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order rows dropped as duplicates, and how many of them differ from the retained row."""
    return counts.dedupe_audit(Dataset(spark, folder).feed("orders"))


def quarantine_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every order line was either kept or quarantined."""
    data = Dataset(spark, folder)
    return counts.quarantine_audit(data.lines, data.sellers)


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum order count across sellers for each month."""
    return counts.volume_profile(
        compute_monthly_measures(Dataset(spark, folder).orders)
    )


def source_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows kept, superseded or quarantined for each order file and line file."""
    data = Dataset(spark, folder)
    return counts.file_lineage(data.feed("orders"), data.checked_lines)


def serving_double_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly double counting in reports on the append-only serving table."""
    return counts.double_count_audit(Dataset(spark, folder).serving_rows)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile total scorecard revenue against the total of the silver order lines."""
    return revenue.reconcile_accounts(_line_accounts(Dataset(spark, folder)))


def revenue_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Break down order lines by the reason they are included in or excluded from scorecard revenue."""
    data = Dataset(spark, folder)
    return revenue.revenue_leakage_by_reason(
        data.lines, data.shared_orders("seller_id", "month"), data.sellers
    )


def orphan_seller_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the quarantined sales for each unknown seller id."""
    data = Dataset(spark, folder)
    return revenue.orphan_exposure(data.rejects, data.sellers)


def repeated_line_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the seller revenue that comes from duplicate order lines."""
    data = Dataset(spark, folder)
    return filter_listed_sellers(
        revenue.repeated_line_inflation(data.lines, data.orders), data.sellers
    )


def unpriced_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the scorecard revenue that each seller is missing because of unparseable prices."""
    data = Dataset(spark, folder)
    return revenue.estimate_unpriced_revenue(
        revenue.prepare_price_check_lines(data.lines, data.sellers),
        data.shared_orders("month"),
    )


def overpriced_line_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the seller revenue from outlier prices many times the product's typical price."""
    data = Dataset(spark, folder)
    items = revenue.prepare_price_check_lines(data.lines, data.sellers)
    return revenue.overpriced_line_inflation(items, data.shared_orders("month"))


def implausible_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report values that parse but are implausible, such as a delivery before the purchase."""
    data = Dataset(spark, folder)
    orders = data.shared_orders(
        "order_status", "order_purchase_ts", "estimated_delivery_at", "delivered_at"
    )
    return feeds.implausible_values(orders, data.items, data.reviews)


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and unparseable values in every typed feed column."""
    data = Dataset(spark, folder)
    return feeds.cast_failures({feed: data.feed(feed) for feed in EVENT_FEEDS})


def repeated_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the duplicate keys in each feed, and whether their rows conflict."""
    return feeds.find_duplicate_keys(Dataset(spark, folder).feeds.named())


def broken_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and unmatched ids for every foreign key between the feeds."""
    data = Dataset(spark, folder)
    return feeds.check_referential_integrity(data.feeds, data.orders)


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag in days between event time and ingestion time for each event feed."""
    data = Dataset(spark, folder)
    return feeds.arrival_lag(
        {feed: data.feed(feed) for feed in EVENT_FEEDS}, data.orders
    )


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw feed column: null count, maximum length and approximate distinct count."""
    return feeds.profile_feeds(Dataset(spark, folder).feeds.named())


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent seller, product and order ids in the order line feed."""
    lines = Dataset(spark, folder).feed("order_items")
    return feeds.frequent_values(lines, ["seller_id", "product_id", "order_id"])
