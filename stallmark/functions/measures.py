"""Aggregate expressions for rates and distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, try_divide, when, xxhash64

# Log base 2 of the maximum number of registers in a HyperLogLog sketch.
HLL_LG_CONFIG_K = 14


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide the sums, returning null for a zero denominator. Averaging rates would overweight small groups."""
    return try_divide(F.sum(numerator), F.sum(denominator))


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values. Unlike variance, this has no floating-point error."""
    return F.min(column) < F.max(column)


def is_finite(column: str) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column) < float("inf")


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values, with a standard error under 1%.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)
