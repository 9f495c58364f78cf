"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

The whole corpus is treated as one bin-packing problem. Chunks of equal length are interchangeable, so the plan only
needs a length histogram of at most `capacity` entries (see `bin_plan`). Each chunk is then indexed within its length
and joined to the plan to get its sequence and offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from stallmark.llm.arrays import (
    expand_runs,
    unpack_cells,
    rebatch_by_text_size,
    to_cells,
)
from stallmark.llm.bin_plan import Placement, plan_bins
from stallmark.llm.corpus import (
    WIDE_ROW_WRITE_OPTIONS,
    broadcast_with_code,
    prepare_texts,
)
from stallmark.llm.tokenizer import TOKEN_ID_DTYPE, WordTokenizer
from stallmark.operators.sizes import get_shuffle_partitions
from stallmark.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# Chunks of the same length are indexed in buckets, sized so that about this many fit in a shuffle partition.
BUCKETS_PER_PARTITION = 16


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into chunks, of which only the first may be partial.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian unsigned 32-bit integers). A null or empty text yields one chunk containing `eos_token_id`. See
    `corpus` for how rows map to documents. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = broadcast_with_code(docs, WordTokenizer(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, counts = unpack_cells(
                tokenizer.value.encode(batch["text"]), TOKEN_ID_DTYPE
            )
            rows, chunk_indices = expand_runs(counts // capacity + 1)
            ends = (counts % capacity + 1)[rows] + chunk_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_cells(
                        np.insert(ids, np.cumsum(counts), eos_token_id), lengths
                    ),
                }
            )

    return prepare_texts(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _create_bigint_df(
    reference_df: DataFrame, names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return reference_df.sparkSession.createDataFrame(
        pa.table(list(columns), names=names)
    )


def _index_chunks_by_length(chunks: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add `item`, a zero-based index among chunks of the same length. Frequent lengths are salted into hash buckets."""
    bucket_size = (
        sum(counts.values()) // (BUCKETS_PER_PARTITION * get_shuffle_partitions(chunks))
        + 1
    )
    bucket_counts = _create_bigint_df(
        chunks,
        ("length", "lots"),
        [(length, count // bucket_size + 1) for length, count in counts.items()],
    )
    salted = chunks.join(broadcast(bucket_counts), "length").withColumn(
        "lot", pmod(xxhash64("doc_id", "piece"), "lots")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", bucket_offset.alias("earlier"))
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
        )
        - 1
    )
    indexed = salted.withColumn("in_lot", index_in_bucket).join(
        offsets, ["length", "lot"]
    )
    return indexed.withColumn("item", col("earlier") + col("in_lot"))


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`. Sequences are filled contiguously from offset 0.

    `chunks` must have `doc_id`, `piece` and `length`; other columns are passed through. The result does not depend on
    row order or partitioning. Duplicate rows are packed separately, chunks with a null or zero length are dropped,
    and a chunk longer than `capacity` raises an error.
    """
    chunks = materialize(
        chunks.drop("sequence_id", "offset").filter("length > 0"),
        **WIDE_ROW_WRITE_OPTIONS
    )
    counts = dict(chunks.groupBy(least("length", lit(capacity + 1))).count().collect())
    plan = _create_bigint_df(chunks, Placement._fields, plan_bins(counts, capacity))
    nested = chunks.select("doc_id", "piece", "length", struct("*").alias("row"))
    assigned = (
        _index_chunks_by_length(nested, counts)
        .join(broadcast(plan), "length")
        .filter("item >= first_item AND item < end_item")
    )
    return assigned.selectExpr(
        "row.*",
        "first_bin + (item - first_item) div per_bin AS sequence_id",
        "first_offset + (item - first_item) % per_bin * length AS offset",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its chunks' `doc_ids` and `lengths` in offset order."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, x'', (ids, more) -> ids || more) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
