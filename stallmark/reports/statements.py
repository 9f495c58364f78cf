"""Scorecard drill-down reports and the monthly statements used for seller payments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from stallmark.functions.money import line_revenue, money_sum
from stallmark.functions.text import row_hash
from stallmark.functions.times import month_start, utc_literal
from stallmark.operators.joins import lookup_join
from stallmark.operators.versions import build_scd2_history
from stallmark.plans.gold import join_lines_to_orders
from stallmark.plans.silver import with_month
from stallmark.schemas import FEED_COLUMNS, SELLER_MONTH


def order_facts(
    orders: DataFrame, checked_lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per order with its late flag, line totals and review metrics."""
    valid_orders = (
        with_month(orders)
        .dropna(subset="order_id")
        .select("order_id", *SELLER_MONTH, "late")
    )
    order_sellers = valid_orders.selectExpr("order_id", "seller_id AS order_seller")
    line_totals = (
        lookup_join(checked_lines, order_sellers, ["order_id"])
        .groupBy("order_id")
        .agg(
            expr("count_if(listed) AS lines"),
            expr(
                "count_if(listed AND NOT (seller_id <=> order_seller)) AS other_seller_lines"
            ),
            expr("count_if(NOT listed) AS rejected_lines"),
            money_sum("unit_price", "if(listed, quantity, NULL)").alias("revenue"),
        )
    )
    review_totals = reviews.groupBy("order_id").agg(
        count("*").alias("reviews"), avg("review_score").alias("avg_review_score")
    )
    facts = valid_orders.join(line_totals, "order_id", "left").join(
        review_totals, "order_id", "left"
    )
    return facts.fillna(0, ["lines", "other_seller_lines", "rejected_lines", "reviews"])


def monthly_statement(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate each seller's order lines by month, including months in which it had no orders of its own."""
    return (
        join_lines_to_orders(items, orders)
        .groupBy(*SELLER_MONTH)
        .agg(
            count_distinct("order_id").alias("orders"),
            count("*").alias("lines"),
            count_if(isnull("unit_price")).alias("unpriced_lines"),
            line_revenue().alias("revenue"),
            money_sum("freight_value").alias("freight"),
        )
    )


def restatements(
    closed_scorecard: DataFrame, current_scorecard: DataFrame, closed_at: str | datetime
) -> DataFrame:
    """Return the seller-months that ended by `closed_at` and differ between the closed and current scorecards."""
    measures = {
        "orders": "orders",
        "revenue": "revenue",
        "late_orders": "late_orders",
        "score": "avg_review_score",
    }

    def select_measures(scorecard: DataFrame, side: str) -> DataFrame:
        is_completed_month = isnotnull("seller_id") & (
            col("month") < month_start(utc_literal(closed_at))
        )
        return scorecard.filter(is_completed_month).select(
            *SELLER_MONTH, struct(*measures.values()).alias(side)
        )

    joined = select_measures(closed_scorecard, "closed").join(
        select_measures(current_scorecard, "current"), SELLER_MONTH, "full"
    )
    change_type = (
        when(isnull("closed"), "added")
        .when(isnull("current"), "removed")
        .otherwise("changed")
    )
    comparison_columns = [
        col(side)[column].alias(f"{name}_{side}")
        for name, column in measures.items()
        for side in ("closed", "current")
    ]
    return joined.filter("NOT (closed <=> current)").select(
        *SELLER_MONTH, change_type.alias("change"), *comparison_columns
    )


def order_change_log(orders: DataFrame) -> DataFrame:
    """Build each order's SCD2 history from bronze rows. Unchanged rows add no version, but reverted changes do."""
    source_columns = list(FEED_COLUMNS["orders"])
    tracked_columns = source_columns[1:]
    tiebreakers = [asc_nulls_last(name) for name in tracked_columns]
    history = build_scd2_history(
        orders.dropna(subset="order_id"),
        ["order_id"],
        "_ingested_at",
        tracked_columns,
        tiebreakers,
    )
    changed_columns = [
        expr(f"if(current.{name} <=> previous.{name}, NULL, '{name}')")
        for name in tracked_columns
    ]
    return history.select("*", "current.*").select(
        "order_id",
        "version",
        "valid_from",
        "valid_to",
        "order_status",
        when(col("version") > 1, concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        row_hash(source_columns).alias("_row_hash"),
    )


def seller_state_history(sellers: DataFrame) -> DataFrame:
    """Build the SCD2 history of each seller's state from the seller master data."""
    valid_sellers = sellers.dropna(subset="seller_id")
    history = build_scd2_history(
        valid_sellers,
        ["seller_id"],
        "_ingested_at",
        ["seller_state"],
        [asc_nulls_last("seller_state")],
    )
    return history.select("seller_id", "version", "valid_from", "valid_to", "current.*")
