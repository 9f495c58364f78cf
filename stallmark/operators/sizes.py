"""Plan selection based on input file size, which is estimated without running a Spark job.

The session setting `spark.stallmark.smallInputBytes` is the size up to which recomputing a result is
cheaper than materializing it. It never affects results.
"""

import re

from pyspark.sql import DataFrame

from stallmark.sources.scratch import materialize

SMALL_INPUT_BYTES = "16m"


def parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as `-1` or `10MB`, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _input_size_at_most(df: DataFrame, max_size: str) -> bool:
    scans = df._jdf.queryExecution().analyzed().collectLeaves().distinct()
    input_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return input_bytes <= parse_byte_size(max_size)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold."""
    return _input_size_at_most(
        df, df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless its input is small."""
    threshold = df.sparkSession.conf.get(
        "spark.stallmark.smallInputBytes", SMALL_INPUT_BYTES
    )
    return df if _input_size_at_most(df, threshold) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions before AQE coalesces small ones."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
