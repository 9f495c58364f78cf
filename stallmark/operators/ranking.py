"""Running totals, ranks and medians over groups of any size.

A window over a whole month or table sorts all of it in a single task. These operators split the sort order into
range buckets instead. Each bucket is summed independently, and a window over one row per bucket supplies the offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    log1p,
    rint,
    signum,
    spark_partition_id,
    struct,
)

from stallmark.operators.joins import lookup_join
from stallmark.sources.scratch import materialize

# Each log-scale bucket spans 0.4% of its values' magnitude: under 400,000 distinct cent values at around a million.
BANDS_PER_LOG_UNIT = 256


def _banded_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add `weight_before` and `weight_total`. The bucket column `_band` must be non-decreasing in sort order."""
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_cols)
    bucket_totals = df.groupBy(*group_cols, "_band").agg(
        F.sum(weight_col).alias("_weight")
    )
    offsets = bucket_totals.select(
        *group_cols,
        "_band",
        F.sum("_weight")
        .over(group_window.orderBy("_band").rowsBetween(*preceding))
        .alias("_offset"),
        F.sum("_weight").over(group_window).alias("weight_total"),
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(*order_by)
        .rowsBetween(*preceding)
    )
    weight_before = coalesce("_offset", lit(0)) + coalesce(
        F.sum(weight_col).over(bucket_window), lit(0)
    )
    return (
        df.join(offsets, [*group_cols, "_band"])
        .withColumn("weight_before", weight_before)
        .drop("_band", "_offset")
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add `weight_before`, the sum of `weight_col` over a group's preceding rows, and the group's `weight_total`.

    Group keys must be non-null and the ordering must have no ties. The buckets are Spark range partitions. Their
    bounds come from a sample, so the bucketed rows are materialized before being read twice.
    """
    bucketed = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_band", spark_partition_id()
    )
    return _banded_running_totals(
        materialize(bucketed), group_cols, order_by, weight_col
    )


def _cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value with its `count` and the number of rows with a higher value. Null sorts lowest."""
    value = col(value_col).cast("double")
    magnitude = signum(value) * rint(log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)
    value_counts = df.groupBy(*group_cols, value_col).count()
    bucketed = value_counts.withColumn("_band", coalesce(-magnitude, lit(float("inf"))))
    return _banded_running_totals(
        bucketed, group_cols, [desc_nulls_last(value_col)], "count"
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within non-null groups by descending value, nulls last. Ties share a rank: 1, 2, 2, 4.

    Equal values are counted before the shuffle, so any number of ties reduces to one row. `df` is read twice.
    """
    value_key = struct(value_col).alias("_level")
    rank = (col("weight_before") + 1).cast("int").alias(output_col)
    ranks = _cumulative_value_counts(df, group_cols, value_col).select(
        *group_cols, value_key, rank
    )
    return lookup_join(df.select("*", value_key), ranks, [*group_cols, "_level"]).drop(
        "_level"
    )


def medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each non-null group, ignoring nulls. For an even count, average the middle two."""
    value_counts = _cumulative_value_counts(
        df.filter(isnotnull(value_col)), group_cols, value_col
    )
    middle_values = value_counts.filter(
        "weight_total BETWEEN 2 * weight_before AND 2 * (weight_before + count)"
    )
    # Use decimals: with doubles, the mean of 1.01 and 1.02 would be slightly off the half cent.
    low, high = (
        f"try_cast({agg_func}({value_col}) AS decimal(35, 20))"
        for agg_func in ("min", "max")
    )
    midpoint = expr(f"if(count(*) = 2, double(({low} + {high}) * 0.5), NULL)")
    return middle_values.groupBy(*group_cols).agg(
        coalesce(midpoint, avg(value_col)).alias(output_col)
    )
