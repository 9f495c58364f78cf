"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_literal(moment: str | date | datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal. Timezone-naive input is assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return expr("timestamp_ntz'1970-01-01'")


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def descending_time_key(timestamp: str) -> Column:
    """Build a sort key that reverses timestamp order, for mixing sort directions within a struct."""
    return _epoch() - col(timestamp)


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor((col(timestamp) - _epoch()).cast("long") / seconds)


def seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds with microsecond precision."""
    return (col(end) - col(start)).cast("decimal(18,6)")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds truncated to an integer, avoiding decimal arithmetic."""
    return (col(end) - col(start)).cast("long")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(moment, "month")


def month_index(moment: Column | str) -> Column:
    """Return a month index that is continuous across years, so differences give elapsed months."""
    return year(moment) * 12 + month(moment)
