"""Lenient parsing of feed strings: malformed values become null instead of failing the job.

Spark's casts are too permissive: they accept `NaN` and `12f` as doubles and `2020` as a timestamp. Values are
therefore validated against a regex first, which also avoids a cast exception for every malformed value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from stallmark.functions.text import quoted
from stallmark.functions.times import to_utc

# Accepted formats. Quantifiers are possessive, so matching is linear in the input length.
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
FINITE_NUMBER_PATTERN = r"[+-]?\d{1,300}+(?:\.\d*+)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
UTC_OFFSET_PATTERN = r"[+-]\d\d(?::?\d\d)?"

# Smaller magnitudes round to zero at every decimal scale, and rescaling them digit by digit could take hours.
NEAR_ZERO_THRESHOLD = 1e-40


def parse(column: str, data_type: DataType) -> Column:
    """Parse a string column as the given type, ignoring leading and trailing whitespace.

    * Integers are digits with an optional sign and must fit the type.
    * Doubles and decimals must be finite, with optional sign, decimal point and exponent. Decimals round half up.
    * Timestamps are ISO dates (midnight) or date-times with a space or `T`, converted to UTC if they have an offset.
    """
    column_sql = quoted(column)

    def matches_sql(pattern: str) -> str:
        return rf"{column_sql} RLIKE r'\A\s*+{pattern}\s*+\z'"

    def cast_if(condition: str) -> Column:
        return when(
            expr(condition),
            expr(f"try_cast({column_sql} AS {data_type.simpleString()})"),
        )

    magnitude = f"if({matches_sql(NUMBER_PATTERN)}, abs(try_cast({column_sql} AS double)), NULL)"
    match data_type:
        case IntegralType():
            # Fast path: most values are a single digit and can skip the regex.
            return cast_if(
                f"octet_length({column_sql}) = 1 AND {column_sql} >= '0' AND {column_sql} <= '9' OR {matches_sql(INTEGER_PATTERN)}"
            )
        case DoubleType():
            return cast_if(
                f"{matches_sql(FINITE_NUMBER_PATTERN)} OR {magnitude} < double('inf')"
            )
        case DecimalType():
            parsed = cast_if(
                f"{matches_sql(FINITE_NUMBER_PATTERN)} OR {magnitude} >= {NEAR_ZERO_THRESHOLD} AND {magnitude} < double('inf')"
            )
            return parsed.when(
                expr(f"{magnitude} < {NEAR_ZERO_THRESHOLD}"), lit(0).cast(data_type)
            )
        case DateType():
            return cast_if(matches_sql(DATE_PATTERN))
        case TimestampNTZType():
            utc_timestamp = to_utc(expr(f"try_cast({column_sql} AS timestamp_ltz)"))
            return cast_if(matches_sql(f"{DATE_PATTERN}(?:{TIME_PATTERN}Z?)?")).when(
                expr(matches_sql(DATE_PATTERN + TIME_PATTERN + UTC_OFFSET_PATTERN)),
                utc_timestamp,
            )
    raise TypeError(f"cannot parse text as {data_type.simpleString()}")


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Parse the given columns to their target types, skipping string targets. No rows are dropped."""
    return df.withColumns(
        {
            name: parse(name, dtype)
            for name, dtype in types.items()
            if dtype != StringType()
        }
    )
