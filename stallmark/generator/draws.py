"""Deterministic random values and defect injection based on row keys.

Values are derived from hashes rather than a stateful RNG, so rows are reproducible regardless of
partitioning or task retries.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    cos,
    explode,
    lit,
    ln,
    pmod,
    sqrt,
    when,
    xxhash64,
)

MANTISSA = 1 << 52


def uniform_int(upper_bound: int, salt: int, *key_columns: str) -> Column:
    """Sample a uniform integer from 0 to `upper_bound - 1`."""
    return pmod(F.hash(*key_columns, lit(salt)), lit(upper_bound))


def standard_normal(salt: int, *key_columns: str) -> Column:
    """Sample a standard normal value using the Box-Muller transform of two uniform samples."""
    radial, angular = (
        (pmod(xxhash64(*key_columns, lit(salt), lit(component)), lit(MANTISSA)) + 0.5)
        / MANTISSA
        for component in (0, 1)
    )
    return sqrt(-2 * ln(radial)) * cos(math.tau * angular)


def inject_duplicates(df: DataFrame, condition: Column) -> DataFrame:
    """Add an exact duplicate of each row matching `condition`, without a second scan of the input."""
    copies = array_repeat(lit(0), when(condition, 2).otherwise(1))
    return df.withColumn("_copy", explode(copies)).drop("_copy")


def inject_value(
    df: DataFrame, column: str, value: str, condition: Column
) -> DataFrame:
    """Set `column` to `value` in rows matching `condition`."""
    return df.withColumn(column, when(condition, value).otherwise(col(column)))
