"""Exact top-k inner product search using vector-approximation files (VA-files; Weber, Schek and Blott, 1998).

Each VA-file stores one shard of the vectors, quantized to a few bits per component that identify a cell in the
file's grid. The cell's corners give upper and lower bounds on the vector's score.

1. Filter: blocks of queries scan the VA-files. A vector is pruned if k others are guaranteed to outrank it.
2. Refine: the remaining candidates are scored exactly, in growing batches by descending upper bound, until no
   unscored candidate can beat the query's kth score.

Neither side is broadcast. Only the VA-files, a fraction of the vectors' size, are replicated to every query block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    nth_value,
    row_number,
    size,
    transform,
    when,
)

from stallmark.llm.arrays import expand_runs
from stallmark.llm.corpus import WIDE_ROW_WRITE_OPTIONS, deduplicate_by_key
from stallmark.operators.joins import lookup_join
from stallmark.operators.rows import top_n_per_group
from stallmark.operators.sizes import get_shuffle_partitions
from stallmark.sources.scratch import Scratch, materialize, scratch_scope

QUANTIZATION_BITS = 6

# Target number of elements per VA-file, per query block, and in the bounds matrix that a task holds in memory.
COMPONENTS_PER_FILE = 4_000_000
COMPONENTS_PER_BLOCK = 1_000_000
BOUNDS_PER_BATCH = 1_000_000

# The first refinement pass reads this many exact vectors per result. Each later pass grows the limit by this factor.
READ_GROWTH_FACTOR = 8

BOUNDS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "worst": pa.float64(),
        "best": pa.float64(),
    }
)


def quantize_vector(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(`scale` * x).

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large that scores could
    overflow 63 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < 2.0**62, transform(scaled, lambda x: floor(x)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `dim` columns."""
    vectors = vectors.combine_chunks()
    rows, columns = expand_runs(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), dim))
    matrix[rows[columns < dim], columns[columns < dim]] = vectors.flatten().to_numpy()[
        columns < dim
    ]
    return matrix


def _encode_va_file(shard: pa.Table, dim: int, bits: int) -> pa.Table:
    """Encode a shard as sorted `ids`, per-dimension quantile boundaries (`marks`) and bit-packed `cells`."""
    shard = shard.sort_by("vec_id")
    axes = _to_matrix(shard["vector"], dim).T
    boundaries = np.quantile(
        axes, np.linspace(0, 1, 2**bits + 1), axis=1, method="nearest"
    ).T
    cells = np.array(
        [np.searchsorted(edges[1:-1], axis) for edges, axis in zip(boundaries, axes)],
        np.uint8,
    )
    packed = np.packbits(
        np.unpackbits(cells[..., None], axis=-1, count=bits, bitorder="little")
    )
    fields = {"ids": shard["vec_id"].to_numpy(), "marks": boundaries, "cells": packed}
    return pa.table(
        {
            "shard": shard["shard"][:1],
            **{name: [array.tobytes()] for name, array in fields.items()},
        }
    )


def _decode_va_file(
    va_file: dict, dim: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a VA-file into ids, cell centres and cell half-widths. The last two have one row per dimension."""
    ids = np.frombuffer(va_file["ids"], np.int64)
    boundaries = np.frombuffer(va_file["marks"]).reshape(dim, -1)
    unpacked = np.unpackbits(
        np.frombuffer(va_file["cells"], np.uint8), count=dim * len(ids) * bits
    )
    cells = np.packbits(
        unpacked.reshape(dim, len(ids), bits), axis=-1, bitorder="little"
    )[..., 0]
    centres = (boundaries[:, 1:] + boundaries[:, :-1]) / 2
    half_widths = np.diff(boundaries) / 2
    return (
        ids,
        np.take_along_axis(centres, cells, 1),
        np.take_along_axis(half_widths, cells, 1),
    )


def _scan_va_file(
    block: pa.Table, va_file: pa.Table, dim: int, bits: int, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top-k candidates in a VA-file, with lower (`worst`) and upper (`best`) score bounds."""
    ids, centres, half_widths = _decode_va_file(va_file.to_pylist()[0], dim, bits)
    max_magnitude = np.abs(centres).max() + half_widths.max()

    def compute_bounds(queries: pa.Table) -> pa.RecordBatch:
        query_ids = queries["query_id"].to_numpy()
        vectors = _to_matrix(queries["query"], dim)
        # Allow for floating-point error. The sums are exact in doubles whenever this margin is zero.
        rounding_margin = np.floor(
            np.abs(vectors).sum(axis=1, keepdims=True) * max_magnitude * dim * 2.0**-48
        )
        estimate = vectors @ centres
        max_error = np.abs(vectors) @ half_widths + rounding_margin
        lower = estimate - max_error
        upper = estimate + max_error
        is_eligible = (query_ids[:, None] != ids) | (not exclude_self)
        lower[~is_eligible] = -np.inf
        threshold = (
            np.partition(lower, -k, axis=1)[:, [-k]] if len(ids) >= k else -np.inf
        )
        meets_threshold = lower >= threshold
        wins_tie = (upper == threshold) & (
            np.cumsum(meets_threshold, axis=1, dtype=np.int32) - meets_threshold < k
        )
        selected = np.nonzero(is_eligible & ((upper > threshold) | wins_tie))
        return pa.record_batch(
            [
                query_ids[selected[0]],
                ids[selected[1]],
                lower[selected],
                upper[selected],
            ],
            BOUNDS_SCHEMA,
        )

    batch_size = max(1, BOUNDS_PER_BATCH // len(ids))
    return pa.Table.from_batches(
        (
            compute_bounds(block.slice(i, batch_size))
            for i in range(0, len(block), batch_size)
        ),
        BOUNDS_SCHEMA,
    )


def _find_candidates(
    vectors: DataFrame, queries: DataFrame, k: int, bits: int, exclude_self: bool
) -> DataFrame:
    """Return each query's candidates after pruning, ranked in `turn` by descending upper bound (`best`)."""
    num_vectors, dim = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    min_splits = math.ceil(math.sqrt(2 * get_shuffle_partitions(vectors)))
    num_shards = max(min_splits, math.ceil(num_vectors * dim / COMPONENTS_PER_FILE))
    num_blocks = max(
        min_splits, math.ceil(queries.count() * dim / COMPONENTS_PER_BLOCK)
    )

    def encode_shard(shard: pa.Table) -> pa.Table:
        return _encode_va_file(shard, dim, bits)

    sharded = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
    ).groupBy("shard")
    schema = "shard int, ids binary, marks binary, cells binary"
    va_files = materialize(
        sharded.applyInArrow(encode_shard, schema), **WIDE_ROW_WRITE_OPTIONS
    )
    va_files = va_files.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    query_blocks = queries.selectExpr(
        "*",
        f"int(pmod(xxhash64(query_id), {num_blocks})) AS block",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    )

    def scan(block: pa.Table, va_file: pa.Table) -> pa.Table:
        return (
            _scan_va_file(block, va_file, dim, bits, k, exclude_self)
            if len(block) and len(va_file)
            else BOUNDS_SCHEMA.empty_table()
        )

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    tiles = [
        df.repartition(get_shuffle_partitions(df), "block", "shard")
        for df in (query_blocks, va_files)
    ]
    cogrouped = (
        tiles[0].groupBy("block", "shard").cogroup(tiles[1].groupBy("block", "shard"))
    )
    bounds = cogrouped.applyInArrow(
        scan, "query_id long, vec_id long, worst double, best double"
    )
    by_lower_bound = Window.partitionBy("query_id").orderBy(desc("worst"))
    threshold = nth_value("worst", k).over(
        by_lower_bound.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    candidates = bounds.withColumn("sure", threshold).filter(
        "sure IS NULL OR best >= sure"
    )
    candidate_rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("best"), "vec_id")
    )
    return candidates.select("query_id", "vec_id", "best", candidate_rank.alias("turn"))


def _refine_candidates(
    pending: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> Iterator[DataFrame]:
    """Yield each query's running top k by exact score after every pass. The last result is the true top k."""
    score = expr(
        "reduce(zip_with(query, vector, (x, y) -> coalesce(x * y, 0)), 0L, (sum, term) -> sum + term)"
    )
    top, read_limit = None, k
    while top is None or not pending.isEmpty():
        read_limit *= READ_GROWTH_FACTOR
        batch = lookup_join(
            pending.filter(col("turn") <= read_limit), vectors, ["vec_id"]
        ).join(queries, "query_id")
        scored = batch.select("query_id", "vec_id", score.alias("score"))
        scored = scored if top is None else scored.unionByName(top.drop("position"))
        yield (
            top := materialize(
                top_n_per_group(scored, ["query_id"], [desc("score"), "vec_id"], k)
            )
        )
        kth_scores = top.filter(col("position") == k).select("query_id", "score")
        pending = (
            pending.filter(col("turn") > read_limit)
            .join(kth_scores, "query_id")
            .filter("best >= score")
            .drop("score")
        )
        pending = materialize(pending)


def _prepare_vectors(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    typed = df.select(
        col(id_col).cast("long").alias(id_col),
        col("vector").cast("array<long>").alias(output_col),
    )
    return deduplicate_by_key(
        typed.filter(forall(output_col, lambda x: x.isNotNull())), id_col, output_col
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    bits: int = QUANTIZATION_BITS,
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to `k` vectors per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    `vectors` has `vec_id` and `vector`, and `queries` has `query_id` and `vector`; see `quantize_vector`. With
    `exclude_self`, the vector whose id equals the query's is excluded. `bits` (1 to 8) does not affect the result.

    Ties are broken by the smaller `vec_id`. Rows with a null id, vector or component are dropped, and rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are treated as zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be at least 1, and bits between 1 and 8")
    result_scratch = Scratch(vectors.sparkSession, "top_k")
    with scratch_scope():
        # Among identical vectors, only the first k other than the query's own can appear in the result.
        vectors = top_n_per_group(
            _prepare_vectors(vectors, "vec_id", "vector"), ["vector"], ["vec_id"], k + 1
        ).drop("position")
        vectors, queries = materialize(vectors), materialize(
            _prepare_vectors(queries, "query_id", "query")
        )
        *_, top = _refine_candidates(
            materialize(_find_candidates(vectors, queries, k, bits, exclude_self)),
            vectors,
            queries,
            k,
        )
        return result_scratch.store(
            top.select("query_id", col("position").alias("rank"), "vec_id", "score")
        )
