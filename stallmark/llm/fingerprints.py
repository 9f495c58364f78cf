"""Scaled sketches of documents, also known as FracMinHash (Irber et al., 2022). Only built-in functions are used.

A sketch is the sorted array of those shingle hashes that fall in the lowest 1/`scale` of their range. Every text
is sampled at the same rate, so a sketch grows with its text, the sketch of a collection is the union of its
members' sketches, and a paragraph can be found in a book.

A text so short that none of its hashes is that low keeps its least hash instead, so that it still differs from
other short texts. Estimates of size and containment ignore that hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    concat,
    conv,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stallmark.llm.corpus import null_to_empty
from stallmark.llm.words import WHITESPACE_PATTERN

SHINGLE_WORDS = 5
SCALE = 8

# Hashes are the non-negative longs.
MAX_HASH = 2**63 - 1


def _let(value: Column, body) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return transform(array(value), body)[0]


def _filter_low_hashes(hashes: Column | str, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= MAX_HASH // scale)


def _select_sketch_hashes(hashes: Column, scale: int) -> Column:
    def retain(known: Column) -> Column:
        return sort_array(
            array_union(
                _filter_low_hashes(known, scale), array_compact(array(array_min(known)))
            )
        )

    return _let(hashes, retain)


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text, whatever its case and spacing.

    A text with fewer words than a shingle is one shingle. A null, empty or blank text has an empty sketch.
    """

    def shingle_hashes(words: Column) -> Column:
        def shingle(_: Column, start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*(get(words, start + step) for step in range(shingle_words))),
                1,
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - (shingle_words - 1), lit(1))),
            shingle,
        )

    words = array_remove(split(lower(null_to_empty(text)), WHITESPACE_PATTERN), "")
    return _select_sketch_hashes(
        _let(transform(words, lambda word: xxhash64(word)), shingle_hashes), scale
    )


def with_sketch(
    docs: DataFrame, text: str = "text", name: str = "sketch", scale: int = SCALE
) -> DataFrame:
    """Set the column `name` to each row's sketch. Rows and other columns stay as they are, repeated or not."""
    return docs.withColumn(name, sketch(text, scale))


def merge(left: Column | str, right: Column | str, scale: int = SCALE) -> Column:
    """The sketch of two texts' shingles taken together. A larger `scale` than theirs thins it out."""
    return _select_sketch_hashes(concat(left, right), scale)


def merge_sketches_by_key(
    sketched: DataFrame, keys: Sequence[str], name: str = "sketch", scale: int = SCALE
) -> DataFrame:
    """The merged sketch of each group, as one row per key and `hash`, since a group may be of any size."""
    return sketched.select(
        *keys, explode(_filter_low_hashes(name, scale)).alias("hash")
    ).distinct()


def resemblance(left: Column | str, right: Column | str) -> Column:
    """The estimated Jaccard similarity of two sketched texts, from 0 to 1. Two texts without words are alike."""

    def share(common: Column) -> Column:
        return coalesce(try_divide(common, size(left) + size(right) - common), lit(1.0))

    return when(
        isnotnull(left) & isnotnull(right),
        _let(size(array_intersect(left, right)), share),
    )


def containment(part: Column | str, whole: Column | str, scale: int = SCALE) -> Column:
    """The estimated share of `part`'s shingles that `whole` has too; null if `part` is too short to tell."""
    return _let(
        _filter_low_hashes(part, scale),
        lambda low: try_divide(size(array_intersect(low, whole)), size(low)),
    )


def estimate_shingle_count(hashes: Column | str, scale: int = SCALE) -> Column:
    """The estimated number of distinct shingles behind a sketch."""
    return size(_filter_low_hashes(hashes, scale)).cast("long") * scale


def serialize_sketch(hashes: Column | str) -> Column:
    """A sketch as a fingerprint: its hashes in hexadecimal, separated by spaces."""
    return array_join(transform(hashes, lambda value: F.hex(value)), " ")


def deserialize_sketch(fingerprint: Column | str) -> Column:
    """The sketch that a fingerprint was made of."""
    digits = array_remove(split(fingerprint, " "), "")
    return transform(digits, lambda value: conv(value, 16, 10).cast("long"))
