"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stallmark.functions.times import time_bucket
from stallmark.operators.rows import union_by_name
from stallmark.operators.sizes import fits_broadcast, get_shuffle_partitions
from stallmark.operators.skew import is_hot_key, find_hot_keys

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1000

# Pass as `hot` to `lookup_join` to rely on Spark's adaptive skew join, which reads the facts only once. Spark can
# split a hot key only if the dimension is materialized and the next step does not group by the same key.
NO_HOT_KEYS = ()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality. Intended for tables with few rows per key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, without sending a hot key's facts to one task.

    `how` is inner, left, left_semi or left_anti; the last two also accept duplicate dimension keys.

    A dimension within the session's broadcast threshold is broadcast in full. Otherwise, facts with a hot key
    are broadcast-joined to just those keys' dimension rows, whose number is bounded by `find_hot_keys`, and the
    remaining facts use a shuffle join. Unlike salting, this also keeps exact duplicate rows spread across tasks.

    Hot keys are detected by sampling the facts, so the facts may be computed up to three times. Materialize derived
    facts first, or set `hot` to either `NO_HOT_KEYS` or the result of an earlier sample.
    """
    keys = list(keys)
    join = null_safe_join if nulls_match else DataFrame.join
    if how in ("left_semi", "left_anti"):
        dimension = dimension.select(keys).distinct()
    if fits_broadcast(dimension):
        return join(facts, broadcast(dimension), keys, how)
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return join(facts, dimension, keys, how)
    if facts.select(keys).dtypes != dimension.select(keys).dtypes:
        raise TypeError(f"{keys} must have the same types on both sides of a lookup")
    is_hot = is_hot_key(keys, hot)
    hot_joined = join(
        facts.filter(is_hot), broadcast(dimension.filter(is_hot)), keys, how
    )
    return hot_joined.unionByName(join(facts.filter(~is_hot), dimension, keys, how))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join. Both sides may repeat a key, but neither should contain duplicate rows.

    A few thousand rows on each side can produce millions of matches, so the hottest keys are salted into a grid
    of tiles: each left row is assigned to one grid row, and each right row to one grid column. The salt is a hash
    of the row, so stage retries are deterministic. All other keys use a single tile.
    """
    num_partitions = get_shuffle_partitions(left)
    sides = {"_row": left, "_column": right}
    tagged_keys = union_by_name(
        df.select(*keys, lit(True).alias(axis)) for axis, df in sides.items()
    )
    axis_sizes = [
        least(ceil(count(axis) / tile_rows), lit(num_partitions)).alias(axis)
        for axis in sides
    ]
    num_tiles = col("_row") * col("_column")
    grids = (
        tagged_keys.groupBy(*keys)
        .agg(*axis_sizes)
        .filter(num_tiles > 1)
        .orderBy(num_tiles.desc(), *keys)
        .limit(2 * num_partitions)
    )

    def salt_and_replicate(salt_axis: str, replica_axis: str) -> DataFrame:
        df = sides[salt_axis]
        with_grid = df.join(broadcast(grids), list(keys), "left").fillna(1, list(sides))
        salted = with_grid.withColumn(salt_axis, pmod(xxhash64(*df.columns), salt_axis))
        replicated = salted.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )
        # An explicit partition count stops AQE from coalescing partitions with small input but large output.
        return replicated.repartition(num_partitions, *keys, *sides)

    return (
        salt_and_replicate("_row", "_column")
        .join(salt_and_replicate("_column", "_row"), [*keys, *sides])
        .drop(*sides)
    )


def replace_rows(
    existing: DataFrame, stale_keys: DataFrame, keys: Sequence[str], new_rows: DataFrame
) -> DataFrame:
    """Drop existing rows that match `stale_keys` using null-safe equality, then append `new_rows`."""
    return null_safe_join(
        existing, stale_keys.select(*keys), keys, "left_anti"
    ).unionByName(new_rows)


def asof_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    *,
    hot: Sequence[int] | None = None,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add to each event the `value_col` of its key's latest history row at or before the event time.

    `history` must have one row per key and timestamp. Events and history are unioned and the value is
    forward-filled, so no event matches more than one history row. Keys that are hot on either side are split
    into time buckets, and a pass over one row per bucket computes each bucket's initial value.
    """
    changes = history.filter(isnotnull(key)).select(
        key, time_col, struct(time_col, value_col).alias("_held")
    )
    timeline = union_by_name([events.withColumn("_event", lit(True)), changes])
    hot = find_hot_keys(timeline, [key]) if hot is None else hot
    is_hot = is_hot_key([key], hot)
    timeline = timeline.withColumn(
        "_slice", when(is_hot, time_bucket(time_col, bucket_seconds))
    )

    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_bucket = (
        timeline.filter(is_hot)
        .groupBy(key, "_slice")
        .agg(F.max("_held").alias("_held"))
    )
    initial_values = latest_per_bucket.withColumn(
        "_held", F.max("_held").over(preceding_buckets)
    ).dropna(subset="_held")

    bucket_window = Window.partitionBy(key, "_slice").orderBy(
        asc_nulls_first(time_col), asc_nulls_first("_event")
    )
    latest_change = F.max("_held").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = union_by_name([timeline, initial_values]).withColumn(
        value_col, latest_change[value_col]
    )
    return forward_filled.filter("_event").select(*events.columns, value_col)
