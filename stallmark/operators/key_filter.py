"""Bloom filter pre-filtering, to avoid shuffling wide rows when an operation affects only some keys.

The keys go into a blocked Bloom filter: a table of 64-bit blocks, where each key sets a few bits in one block. The
table has at most `MAX_FILTER_BLOCKS` rows, so it can always be broadcast. The filter has no false negatives and is
followed by an exact step, so exceeding its capacity shuffles more rows but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, count, expr, struct

from stallmark.operators.rows import keep_first
from stallmark.sources.scratch import materialize

MAX_FILTER_BLOCKS = 1 << 21
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4


def _bloom_block_and_mask(key: str, num_blocks: int) -> tuple[Column, Column]:
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({seed}, {key}) & 63))"
        for seed in range(BITS_PER_KEY)
    )
    return expr(f"pmod(xxhash64({key}), {num_blocks}) AS cell"), expr(
        f"{' | '.join(bit_exprs)} AS mask"
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_blocks: int = MAX_FILTER_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and all other rows, preserving columns of any name.

    `key` is a SQL expression that must have the same type on both sides; null is treated as a value. `keys_df` is
    read more than once, so it should be materialized.
    """
    block, mask = _bloom_block_and_mask(
        key, min(keys_df.count() // KEYS_PER_BLOCK + 1, max_blocks)
    )
    bloom_filter = (
        keys_df.select(block, mask).groupBy("cell").agg(bit_or("mask").alias("bits"))
    )
    probed = df.select(block, mask, struct("*").alias("row")).join(
        broadcast(bloom_filter), "cell", "left"
    )
    might_contain = expr("(bits & mask) <=> mask")
    return probed.filter(might_contain).select("row.*"), probed.filter(
        ~might_contain
    ).select("row.*")


def deduplicate_mostly_unique(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    max_blocks: int = MAX_FILTER_BLOCKS,
) -> DataFrame:
    """Deduplicate like `keep_first`, optimized for a materialized table in which most keys are unique.

    A scan of the key column finds the duplicate keys, so the remaining rows can skip the sort and shuffle.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    candidates_df, unique_df = split_by_keys(
        df, materialize(key_counts.filter("_rows > 1").select(key)), key, max_blocks
    )
    return unique_df.unionByName(keep_first(candidates_df, [key], order_by))
