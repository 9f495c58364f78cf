"""Validate sketches against exact counts, and fitted models against brute-force solutions or held-out orders."""

import numpy as np
import pandas as pd
import pytest

from stallmark import sql_twins
from stallmark.models.segments import segment_sellers
from stallmark.quality.feeds import frequent_values
from stallmark.registry import QUERIES
from stallmark.reports.customers import delivery_percentiles, distinct_customers
from tests.compare import connect
from tests.tables import make_df

REFERENCE_SQL = sql_twins.load()


class Archive:
    """Runs Spark queries and reference SQL against the same archive."""

    def __init__(self, session, folder: str):
        self.session, self.folder = session, folder

    def run(self, query: str) -> pd.DataFrame:
        return QUERIES[query](self.session, self.folder).toArrow().to_pandas()

    def exact(self, table: str) -> pd.DataFrame:
        with connect(self.folder) as connection:
            result = connection.sql(REFERENCE_SQL.get(table, f"SELECT * FROM {table}"))
            return pd.DataFrame(result.fetchall(), columns=result.columns)


@pytest.fixture(params=["sample", "odd"])
def archive(request, spark, cluster, sample_archive, odd_archive) -> Archive:
    return (
        Archive(spark, sample_archive)
        if request.param == "sample"
        else Archive(cluster, odd_archive)
    )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_feed_profile(archive):
    profile = archive.run("approx_feed_profile")
    assert len(profile) == 21
    for feed, columns in profile.groupby("feed"):
        feed_df = archive.exact(f"feed_{feed}")
        for column in columns.itertuples(index=False):
            values = feed_df[column.column_name]
            assert column[2:] == (
                len(values),
                values.isna().sum(),
                values.str.len().max(),
                approx_count(values.nunique()),
            )


def test_hot_keys(archive):
    lines = archive.exact("feed_order_items")
    hot_keys = archive.run("approx_hot_keys")
    assert (hot_keys.total_lines == len(lines)).all()
    for column in ("seller_id", "product_id", "order_id"):
        exact = lines[column].value_counts() / len(lines)
        estimated = hot_keys[hot_keys.column_name == column].set_index(
            "key_value"
        ).estimated_lines / len(lines)
        assert (
            set(exact.index[exact >= 0.002])
            <= set(estimated.index)
            <= set(exact.index[exact >= 0.001])
        )
        assert ((estimated - exact[estimated.index]).abs() <= 0.001).all()


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 1500 IN (1, 2, 4) THEN 'hot' WHEN id % 1500 = 5 THEN 'mild' ELSE"
    actual = frequent_values(
        spark.range(600_000).selectExpr(f"{key} string(id) END AS key"), ["key"]
    ).collect()
    assert actual == [("key", "hot", pytest.approx(1200, abs=600), 600_000)]


def test_distinct_customers(archive):
    orders = archive.exact("dated_orders").dropna(
        subset=["order_id", "seller_id", "month"]
    )
    rollup_input = pd.concat([orders, orders.assign(month="ever")])
    expected = {
        key: (
            len(group),
            approx_count(group.customer_id.nunique()),
            approx_count(group.customer_id[group.late.eq(True)].nunique()),
        )
        for key, group in rollup_input.groupby(["seller_id", "month"], sort=False)
    }
    actual = archive.run("approx_distinct_customers").fillna({"month": "ever"})
    assert {row[:2]: row[2:] for row in actual.itertuples(index=False)} == expected


def test_delivery_percentiles(archive):
    orders = archive.exact("silver_orders").dropna(subset=["order_id", "seller_id"])
    orders["seconds"] = np.floor(
        (orders.delivered_at - orders.order_purchase_ts).dt.total_seconds()
    )
    orders = orders[orders.seconds >= 0]
    actual = archive.run("approx_delivery_percentiles")
    assert len(actual) == orders.seller_id.nunique() + 1
    for seller, count, *estimates in actual.itertuples(index=False):
        seconds = (
            orders.seconds
            if pd.isna(seller)
            else orders.seconds[orders.seller_id == seller]
        )
        assert count == len(seconds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = (seconds < estimate).sum() + 1
            max_rank = (seconds <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - 1 - 0.01 * count
                <= quantile * count
                <= max_rank + 1 + 0.01 * count
            )


def test_sketches_stay_accurate_for_high_volume_seller(spark):
    orders = spark.range(200_000).selectExpr(
        "id AS order_id",
        "'S1' AS seller_id",
        "string(id % 150000) AS customer_id",
        "id < 30000 AS late",
        "timestamp_ntz'2025-01-01' AS order_purchase_ts",
        "timestampadd(SECOND, id, timestamp_ntz'2025-01-01') AS delivered_at",
    )
    assert [row[2:] for row in distinct_customers(orders).collect()] == [
        (200_000, approx_count(150_000), approx_count(30_000))
    ] * 2
    assert delivery_percentiles(orders).first()[2:] == pytest.approx(
        (100_000, 180_000, 198_000), abs=2000
    )


def test_adjusted_scores_match_ridge_regression_solution(archive):
    orders = archive.exact("silver_orders").dropna(
        subset=["order_id", "seller_id", "customer_id"]
    )
    reviews = (
        archive.exact("silver_reviews")
        .query("1 <= review_score <= 5")
        .merge(orders, on="order_id")
    )
    centered_scores = reviews.review_score - reviews.review_score.mean()
    (seller_idx, seller_ids), (customer_idx, _) = pd.factorize(
        reviews.seller_id
    ), pd.factorize(reviews.customer_id)
    seller_effects = np.zeros(len(seller_ids))
    for _ in range(2000):
        customer_bias = np.bincount(
            customer_idx, centered_scores - seller_effects[seller_idx]
        ) / (np.bincount(customer_idx) + 5)
        seller_effects = np.bincount(
            seller_idx, centered_scores - customer_bias[customer_idx]
        ) / (np.bincount(seller_idx) + 5)
    actual = archive.run("bias_adjusted_review_scores").set_index("seller_id")
    assert len(actual) == len(seller_ids) and list(actual.reviews[seller_ids]) == list(
        np.bincount(seller_idx)
    )
    assert np.allclose(
        actual.raw_score[seller_ids],
        np.bincount(seller_idx, reviews.review_score) / np.bincount(seller_idx),
    )
    assert np.allclose(
        actual.adjusted_score[seller_ids],
        reviews.review_score.mean() + seller_effects,
        rtol=0,
        atol=1e-6,
    )


def test_late_risk_beats_baselines_on_held_out_orders(spark, sample_archive):
    archive = Archive(spark, sample_archive)
    orders = archive.exact("silver_orders").dropna(
        subset=["order_id", "order_purchase_ts", "estimated_delivery_at"]
    )
    train = orders.query(
        "order_purchase_ts < '2025-05-01' and delivered_at < '2025-05-01'"
    ).astype({"late": int})
    scored = archive.run("late_delivery_risk")
    assert sorted(scored.order_id) == sorted(
        orders.order_id[orders.order_purchase_ts >= "2025-05-01"]
    )
    labeled = scored.dropna(subset="was_late")
    is_late = labeled.was_late.astype(bool)

    def log_loss(risk) -> float:
        return -np.log(np.where(is_late, risk, 1 - risk)).mean()

    def roc_auc(risk: pd.Series) -> float:
        return (risk.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
            ~is_late
        ).sum()

    seller_baseline = labeled.seller_id.map(
        train.groupby("seller_id").late.mean()
    ).fillna(train.late.mean())
    assert len(labeled) >= 1000 and log_loss(labeled.late_risk) < log_loss(
        train.late.mean()
    )
    assert roc_auc(labeled.late_risk) > roc_auc(seller_baseline)


@pytest.mark.parametrize("cutoff", ["2025-05-01", "2020-01-01"])
def test_late_risk_is_valid_probability_for_edge_case_sellers_and_empty_history(
    cluster, odd_archive, cutoff
):
    risks = [
        row.late_risk
        for row in QUERIES["late_delivery_risk"](cluster, odd_archive, cutoff).collect()
    ]
    assert risks and all(0 < risk < 1 for risk in risks)


def test_segments_are_compact_and_ordered_by_late_share(archive):
    actual = archive.run("seller_segments").sort_values(
        ["late_share", "seller_id"], ignore_index=True
    )
    summary = (
        archive.exact("current_summary")
        .query("orders > 0")
        .dropna(subset="late_orders")
    )
    sellers = summary[np.isfinite(summary.avg_review_score)].groupby("seller_id")
    profiles = [
        sellers.orders.sum(),
        sellers.late_orders.sum() / sellers.orders.sum(),
        sellers.avg_review_score.mean(),
    ]
    assert np.allclose(
        actual.set_index("seller_id").sort_index().iloc[:, :3],
        pd.concat(profiles, axis=1),
    )

    features = np.column_stack(
        [np.log(actual.orders), actual.late_share, actual.review_score]
    )
    standardized = pd.DataFrame(
        (features - features.mean(axis=0)) / features.std(axis=0)
    )

    def inertia(labels) -> float:
        return (
            ((standardized - standardized.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    distances = [
        ((standardized - centroid) ** 2).sum(axis=1)
        for _, centroid in standardized.groupby(actual.segment).mean().iterrows()
    ]
    assert (
        set(actual.segment) == {1, 2, 3, 4}
        and actual.groupby("segment").late_share.mean().is_monotonic_increasing
    )
    assert (np.argmin(distances, axis=0) + 1 == actual.segment).mean() >= 0.95
    assert inertia(actual.segment) <= inertia(actual.index * 4 // len(actual))


def test_two_distinct_seller_profiles_produce_two_segments(spark):
    rows = [(f"S{i}", 10, 5 * (i % 2), 4.0) for i in range(9)]
    summary = make_df(
        spark,
        "seller_id string, orders long, late_orders long, avg_review_score double",
        rows,
    )
    assert {
        (row.late_share, row.segment) for row in segment_sellers(summary).collect()
    } == {(0.0, 1), (0.5, 2)}
