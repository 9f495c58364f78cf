"""Detection of hot keys, which have too many rows for a single task.

The session setting `spark.stallmark.hotKeyRows` is the minimum row count for a key to get skew handling.
It affects plan selection only, never results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from stallmark.operators.sizes import get_shuffle_partitions

HOT_KEY_ROWS = 25_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
EXPECTED_SAMPLE_COUNT = 25


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys, including null, that would each fill at least half an average shuffle partition.

    This bounds the result to two keys per partition, regardless of input size. Counts are estimated from a
    sample of the key columns; a misclassified key affects performance but not correctness.
    """
    min_rows = int(
        df.sparkSession.conf.get("spark.stallmark.hotKeyRows", str(HOT_KEY_ROWS))
    )
    fraction = min(1.0, EXPECTED_SAMPLE_COUNT / min_rows)
    max_keys = 2 * get_shuffle_partitions(df)
    sample = (
        df.select(*keys).sample(fraction, seed=0).select(xxhash64(*keys).alias("hash"))
    )
    frequent_keys = (
        sample.rollup("hash").count().filter(col("count") >= min_rows * fraction)
    )
    counts = dict(frequent_keys.orderBy(desc("count")).take(max_keys + 1))
    sample_size = counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in counts.items()
        if count * max_keys >= sample_size
    ]


def is_hot_key(keys: Sequence[str], hot_hashes: Sequence[int]) -> Column:
    """Return a predicate that matches the keys found by `find_hot_keys`. It never evaluates to null."""
    return xxhash64(*keys).isin(list(hot_hashes))
