"""Verify that the synthetic feeds have their documented defects and distributions."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stallmark.generator import queries
from stallmark.generator.feeds import SyntheticMarketplace

ORDER_COUNT = 18_000


@pytest.fixture(scope="module")
def orders(spark, sample_archive) -> pd.DataFrame:
    df = queries.generate_orders(spark, sample_archive).toArrow().to_pandas()
    transit_time = df.delivered_at - df.order_purchase_ts
    return df.assign(number=df.order_id.str[1:].astype(int), days=transit_time.dt.days)


def test_order_dates_and_statuses_follow_block_offset(orders):
    block_offset = orders.number % 6000
    duplicates = [
        number for number in range(ORDER_COUNT) if 1000 <= number % 6000 <= 1119
    ]
    assert sorted(orders.number) == sorted(
        [*range(ORDER_COUNT), *duplicates]
    ) and orders.duplicated().sum() == len(duplicates)
    assert (
        (orders.order_purchase_ts - datetime(2025, 1, 1)).dt.days
        == block_offset // 40 * 181 // 150
    ).all()
    assert (
        orders.estimated_delivery_at - orders.order_purchase_ts == timedelta(days=7)
    ).all()
    assert (orders.delivered_at.isna() == (block_offset >= 5700)).all()
    assert (
        orders.order_status == np.where(block_offset >= 5700, "shipped", "delivered")
    ).all()
    assert set(orders.days.dropna()) == {2, 3, 4, 5, 8, 9, 10, 11}
    assert (
        orders.customer_id.between("C00000", "C03999").all()
        and orders.customer_id.nunique() > 3900
    )


@pytest.mark.parametrize("escalated", [False, True])
def test_late_deliveries_match_seller_late_probability(orders, escalated):
    delivered = orders.drop_duplicates().dropna()
    group = delivered[
        ((delivered.order_purchase_ts >= "2025-04-01") & (delivered.number % 4 == 0))
        == escalated
    ]
    late_prob = np.minimum(
        (0.02 + 0.33 * (group.number % 40) / 39).round(3) * (3 if escalated else 1), 0.9
    )
    assert abs((group.days > 7).sum() - late_prob.sum()) < 4 * np.sqrt(
        (late_prob * (1 - late_prob)).sum()
    )


def test_lines_have_expected_defects_and_log_normal_prices(spark, sample_archive):
    lines = queries.generate_order_items(spark, sample_archive).toArrow().to_pandas()
    order_number = lines.order_id.str[1:].astype(int)
    is_first_line = lines.item_no == 1
    assert sorted(zip(order_number, lines.item_no)) == [
        (n, item) for n in range(ORDER_COUNT) for item in range(1, n % 4 + 2)
    ]
    order_seller = (order_number % 40 + 1).map("S{:03d}".format)
    assert (
        lines.seller_id
        == order_seller.mask(
            is_first_line & (order_number % 6000).between(3000, 3089), "S999"
        )
    ).all()
    assert (
        (lines.unit_price == "NA")
        == (is_first_line & (order_number % 6000).between(4000, 4199))
    ).all()
    prices = lines.unit_price[lines.unit_price != "NA"].astype(float)
    assert (prices == prices.round(2)).all()
    assert (np.log(prices).mean(), np.log(prices).std()) == pytest.approx(
        (4.79, 0.5), abs=0.01
    )
    assert set(lines.product_id) == {
        f"PR{product:04d}" for product in range(800)
    } and set(lines.quantity) == {1, 2, 3}
    assert (lines.freight_value.min(), lines.freight_value.max()) == (15.0, 54.99)


def test_late_orders_get_worse_reviews(spark, sample_archive, orders):
    reviews = (
        queries.generate_order_reviews(spark, sample_archive).toArrow().to_pandas()
    )
    joined = reviews.merge(orders.drop_duplicates(), on="order_id")
    assert (
        len(joined) == ORDER_COUNT
        and (joined.review_id.str[2:] == joined.order_id.str[1:]).all()
    )
    assert (joined.review_ts - joined.order_purchase_ts == timedelta(days=12)).all()
    late_scores = joined.review_score[joined.days > 7]
    on_time_scores = joined.review_score[joined.days <= 7]
    assert set(late_scores) == {1, 2, 3, 4} and (
        late_scores.mean(),
        on_time_scores.mean(),
    ) == pytest.approx((2.2, 3), abs=0.1)


def test_generated_rows_do_not_depend_on_partition_count(spark):
    single_partition, multi_partition = (
        SyntheticMarketplace(spark, 500, partitions=partitions).feeds()
        for partitions in (1, 7)
    )
    assert all(
        single_partition[feed].collect() == multi_partition[feed].collect()
        for feed in single_partition
    )


def test_unknown_seller_is_absent_from_large_seller_master(spark):
    marketplace = SyntheticMarketplace(spark, seller_count=999)
    assert (
        marketplace.sellers()
        .where(f"seller_id = '{marketplace.unknown_seller}'")
        .isEmpty()
    )
