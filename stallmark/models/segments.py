"""Seller segmentation using k-means on order volume, late share and review score."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from stallmark.functions.measures import is_finite, ratio_of_sums, has_multiple_values
from stallmark.sources.scratch import materialize

NUM_SEGMENTS = 4
FEATURES = ["log_orders", "late_share", "review_score"]

# K-means has converged when no centroid moves by more than this many standard deviations.
CENTROID_TOLERANCE = 1e-3
MAX_ITERATIONS = 1000


def _build_seller_profiles(summary: DataFrame) -> DataFrame:
    valid_months = summary.filter(
        expr("orders > 0 AND late_orders IS NOT NULL") & is_finite("avg_review_score")
    )
    sellers = valid_months.groupBy("seller_id").agg(
        F.sum("orders").alias("orders"),
        ratio_of_sums("late_orders", "orders").alias("late_share"),
        avg("avg_review_score").alias("review_score"),
    )
    return sellers.withColumn("log_orders", ln("orders"))


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add each seller's standardised features as the `point` array. Constant features are set to 0."""
    feature_stats = profiles.select(
        [
            struct(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in FEATURES
        ]
    )
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats.first())
    ]
    return profiles.withColumn("point", array(*scaled_features))


def _clustered(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster` column. With at most `num_clusters` distinct points, each gets its own cluster."""
    if (
        points.select("point").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        return points.withColumn("cluster", xxhash64("point"))
    vectors = points.withColumn("features", array_to_vector(col("point")))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        seed=1,
        tol=CENTROID_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    # Each initialisation step finds at least one new centroid, even if most sellers have identical features.
    model = kmeans.setInitSteps(num_clusters).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments did not settle within {MAX_ITERATIONS} iterations"
        )
    return model.transform(vectors)


def segment_sellers(summary: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each seller's profile and segment. Segments are numbered by ascending mean late share."""
    clustered = _clustered(
        _with_scaled_features(materialize(_build_seller_profiles(summary))),
        num_segments,
    )
    ranked_clusters = (
        clustered.groupBy("cluster")
        .agg(avg("late_share").alias("mean"))
        .orderBy("mean", "cluster")
    )
    cluster_order = lit(
        [row.cluster for row in ranked_clusters.take(num_segments)]
    ).cast("array<long>")
    segment = array_position(cluster_order, col("cluster").cast("long")).cast("int")
    return clustered.select(
        "seller_id", "orders", "late_share", "review_score", segment.alias("segment")
    )
