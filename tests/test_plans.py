"""Test the physical plans produced when no table is small enough to broadcast."""

import re

import pytest

from stallmark.dataset import Dataset
from stallmark.plans import gold
from stallmark.plans.silver import flag_listed_sellers, filter_orphan_lines
from stallmark.registry import QUERIES
from tests.compare import get_physical_plan

RANKINGS = ["top_sellers", "seller_reliability_ranking", "revenue_concentration"]


@pytest.fixture(scope="module")
def data(cluster, sample_archive) -> Dataset:
    return Dataset(cluster, sample_archive)


def test_orders_are_partially_deduplicated_before_single_shuffle(data):
    plan = get_physical_plan(data.orders)
    assert "row_number(), 1, Partial" in plan and plan.count("hashpartitioning") == 1


def test_as_of_filter_is_pushed_down_to_scan(data):
    assert "LessThan(arrived_at,2025-04-01" in get_physical_plan(
        data.as_of("2025-04-01").orders
    )


def test_scorecard_prunes_unused_columns(data):
    plan = get_physical_plan(data.scorecard)
    assert (
        "struct<order_id:string,seller_id:string,quantity:string,unit_price:string>"
        in plan
    )
    assert "struct<order_id:string,review_score:string>" in plan
    assert "feed_order_reviews" not in get_physical_plan(
        data.revenues
    ) and "feed_order_items" not in get_physical_plan(data.lateness)


def test_monthly_measures_share_one_shuffle_by_seller_month(data):
    plan = get_physical_plan(
        gold.compute_monthly_measures(data.scored_orders, data.lines, data.reviews)
    )
    assert (
        plan.count("hashpartitioning(seller_id") == 1 and "partial_sum(cents)" in plan
    )


def test_lines_are_not_shuffled_when_seller_master_is_too_large_to_broadcast(spark):
    lines = spark.range(3_000_000).selectExpr("string(id % 100 - 1) AS seller_id")
    flagged_df = flag_listed_sellers(
        lines, spark.range(1_500_000).selectExpr("string(id) AS seller_id")
    )
    assert (
        "hashpartitioning" not in get_physical_plan(flagged_df)
        and filter_orphan_lines(flagged_df).count() == 30_000
    )


@pytest.mark.parametrize("name", RANKINGS)
def test_rankings_partition_revenue_windows_by_band(data, name):
    plan = get_physical_plan(QUERIES[name](data.spark, data.folder))
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    revenue_windows = [window for window in windows if "revenue" in window]
    assert revenue_windows and all("_band" in window for window in revenue_windows)
