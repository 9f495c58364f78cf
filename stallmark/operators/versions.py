"""Slowly changing dimension (SCD Type 2) history, built from repeated observations of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from stallmark.functions.times import time_bucket
from stallmark.operators.rows import keep_first
from stallmark.operators.skew import is_hot_key, find_hot_keys

TIME_BUCKET_SECONDS = 60
IS_CHANGE_SQL = "NOT (current <=> previous)"


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Return one row per version of each key, with `version`, `valid_from` and `valid_to` (null for the latest).

    Rows are deduplicated by key and timestamp, keeping the first by `tiebreakers`. A row starts a new version
    if any tracked value differs from the previous row, using null-safe comparison. The structs `current` and
    `previous` hold the tracked values of this version and the one before.

    Non-skewed keys need one shuffle. Hot keys are split into time buckets, whose results are then combined.
    """
    hot_hashes = find_hot_keys(df, keys)

    def prepare_observations(subset_df: DataFrame) -> DataFrame:
        deduplicated = keep_first(subset_df, [*keys, time_col], tiebreakers)
        return deduplicated.select(
            *keys,
            col(time_col).alias("valid_from"),
            struct(*tracked_cols).alias("current"),
        )

    if not hot_hashes:
        return _build_versions_by_key(prepare_observations(df.repartition(*keys)), keys)
    is_hot = is_hot_key(keys, hot_hashes)
    non_skewed = _build_versions_by_key(
        prepare_observations(df.filter(~is_hot).repartition(*keys)), keys
    )
    return non_skewed.unionByName(
        _build_versions_by_time_bucket(prepare_observations(df.filter(is_hot)), keys)
    )


def _build_versions_by_key(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    changes = observations.withColumn(
        "previous", lag("current").over(key_window)
    ).filter(IS_CHANGE_SQL)
    return changes.withColumns(
        {
            "version": row_number().over(key_window),
            "valid_to": lead("valid_from").over(key_window),
        }
    )


def _build_versions_by_time_bucket(
    observations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    bucket_keys = [*keys, "_slice"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("valid_from")
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    observations = observations.withColumn(
        "_slice", time_bucket("valid_from", TIME_BUCKET_SECONDS)
    )

    closing_values = observations.groupBy(*bucket_keys).agg(
        max_by("current", "valid_from").alias("closing")
    )
    opening_values = closing_values.select(
        *bucket_keys, lag("closing").over(key_window).alias("_opening")
    )
    previous = coalesce(lag("current").over(bucket_window), "_opening")
    changes = (
        observations.join(opening_values, bucket_keys)
        .withColumn("previous", previous)
        .filter(IS_CHANGE_SQL)
    )

    bucket_stats = changes.groupBy(*bucket_keys).agg(
        count("*").alias("count"), F.min("valid_from").alias("start")
    )
    bucket_boundaries = bucket_stats.select(
        *bucket_keys,
        (F.sum("count").over(key_window) - col("count")).alias("_earlier"),
        lead("start").over(key_window).alias("_next"),
    )
    return changes.join(bucket_boundaries, bucket_keys).select(
        *keys,
        "valid_from",
        "current",
        "previous",
        (col("_earlier") + row_number().over(bucket_window))
        .cast("int")
        .alias("version"),
        coalesce(lead("valid_from").over(bucket_window), "_next").alias("valid_to"),
    )
