"""Expressions for formatting identifiers and hashing raw rows."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    sha2,
    translate,
    trim,
    when,
)


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def row_hash(columns: Iterable[str]) -> Column:
    """Compute the SHA-256 of the non-empty values joined with `|`.

    Use it for row lineage across layers, not as a unique key: `(a, null)` and `(null, a)` have the same hash.
    """
    return sha2(
        concat_ws("|", *[expr(f"nullif({quoted(name)}, '')") for name in columns]), 256
    )


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """Build an ID from a prefix and a non-negative number zero-padded to at least `width` digits."""
    digits = number.cast("string")
    return concat(
        lit(prefix),
        when(number < 10**width, lpad(digits, width, "0")).otherwise(digits),
    )


def normalize_id(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters to fix the two most common data entry errors in IDs."""
    return translate(trim(column), ascii_lowercase, ascii_uppercase)
