"""Report queries that run directly on a folder of archived tables.

Reports grouped by the line's seller aggregate all parsed lines and then filter out unlisted sellers. This gives the
same rows as starting from the silver items and avoids a seller lookup for every line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallmark.dataset import Dataset
from stallmark.plans.gold import compute_monthly_measures
from stallmark.plans.silver import filter_listed_sellers
from stallmark.reports import (
    customers,
    lateness,
    payments,
    rankings,
    statements,
    trends,
)
from stallmark.schemas import SELLER_MONTH
from stallmark.sources.scratch import materialize


def top_sellers(spark: SparkSession, folder: str, top: int = rankings.TOP) -> DataFrame:
    """Return each month's top sellers by revenue (ten by default) and their rank changes."""
    return rankings.top_sellers(
        materialize(Dataset(spark, folder).revenues.select(*SELLER_MONTH, "revenue")),
        top,
    )


def seller_reliability_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sellers by total revenue and by revenue from on-time deliveries."""
    dataset = Dataset(spark, folder)
    revenues = rankings.revenue_by_punctuality(dataset.lines, dataset.orders)
    return rankings.reliability_ranking(
        filter_listed_sellers(revenues, dataset.sellers)
    )


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Count the top sellers that earn 80% of each month's revenue and compare their late share with the rest."""
    return rankings.revenue_concentration(Dataset(spark, folder).summary)


def late_share_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's all-time share of orders delivered late."""
    return lateness.late_share_by_seller(Dataset(spark, folder).lateness)


def late_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's all-time share of orders delivered late."""
    return lateness.late_share_by_state(Dataset(spark, folder).lateness)


def late_share_by_state_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly late share by the seller's state as of the purchase time."""
    dataset = Dataset(spark, folder)
    orders = dataset.shared_orders("seller_id", "order_purchase_ts", "late")
    return lateness.late_share_by_state_at_purchase(orders, dataset.sellers)


def late_share_at_usual_promise(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's late share against the median promised lead time, to detect padded estimates."""
    return lateness.late_share_at_usual_promise(Dataset(spark, folder).orders)


def overdue_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count undelivered orders past their estimated delivery time as of the latest order ingestion."""
    dataset = Dataset(spark, folder)
    return lateness.overdue_open_orders(
        dataset.orders, dataset.feed("orders").agg(F.max("_ingested_at")).scalar()
    )


def late_products_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's top three products by late order count."""
    dataset = Dataset(spark, folder)
    return filter_listed_sellers(
        lateness.late_products(dataset.lines, dataset.orders), dataset.sellers
    )


def scorecard_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the summary by state and month, with subtotals and a grand total."""
    return lateness.rollup(Dataset(spark, folder).summary)


def deteriorating_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months in which a seller's late rate rose while its mean review score fell."""
    dataset = Dataset(spark, folder)
    return trends.deteriorating_sellers(
        compute_monthly_measures(dataset.scored_orders, reviews=dataset.reviews)
    )


def escalating_sellers(
    spark: SparkSession, folder: str, turning_point: str = "2025-04-01"
) -> DataFrame:
    """Compare seller performance before and after a cutoff date and flag the sellers that deteriorated."""
    dataset = Dataset(spark, folder)
    return trends.escalating_sellers(dataset.orders, dataset.reviews, turning_point)


def deterioration_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of reported months in which a seller's late rate rose and its mean review score fell."""
    return trends.deterioration_streaks(Dataset(spark, folder).summary)


def rolling_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's rolling late rate over three calendar months as a gap-filled monthly series."""
    return trends.rolling_late_rate(Dataset(spark, folder).summary)


def late_rate_change_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the month of the strongest upward change point in each seller's late rate."""
    return trends.late_rate_change_point(Dataset(spark, folder).summary)


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, for drilling down into scorecard metrics."""
    dataset = Dataset(spark, folder)
    return statements.order_facts(
        dataset.scored_orders, dataset.checked_lines, dataset.reviews
    )


def seller_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each seller's order lines by month as the basis for payment."""
    dataset = Dataset(spark, folder)
    return filter_listed_sellers(
        statements.monthly_statement(dataset.lines, dataset.orders), dataset.sellers
    )


def seller_payment_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Return seller statements, with late-arriving and corrected revenue carried forward to the next open one."""
    dataset = Dataset(spark, folder)
    return payments.payment_adjustments(
        dataset.sellers, dataset.feed("orders"), dataset.feed("order_items")
    )


def gold_restatements(
    spark: SparkSession, folder: str, closed_at: str = "2025-04-01"
) -> DataFrame:
    """Return the seller-months whose metrics changed after the accounting close."""
    dataset = Dataset(spark, folder)
    return statements.restatements(
        dataset.as_of(closed_at).scorecard, dataset.scorecard, closed_at
    )


def order_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's change history, ignoring unchanged rows."""
    return statements.order_change_log(Dataset(spark, folder).feed("orders"))


def seller_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's state history, which explains shifts in state-level metrics."""
    return statements.seller_state_history(Dataset(spark, folder).sellers)


def review_scores_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review score distribution by delivery outcome and days late."""
    dataset = Dataset(spark, folder)
    return customers.review_scores_by_delay(dataset.reviews, dataset.orders)


def repeat_purchase_after_late(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repeat purchase rates by whether the customer's first order was late."""
    return customers.repeat_purchase_after_late(Dataset(spark, folder).orders)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each seller's distinct customer count and how many of those customers had a late order."""
    return customers.distinct_customers(Dataset(spark, folder).orders)


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate median and tail delivery times, per seller and marketplace-wide."""
    return customers.delivery_percentiles(Dataset(spark, folder).orders)
