"""Stupid-backoff language-model scores (Brants et al., "Large Language Models in Machine Translation", 2007).

A word's score is its relative frequency after the longest context in which the model has seen it, multiplied by
`backoff` for each context word dropped. The model consists only of count tables and is never collected:

1. The corpus is stored in blocks of a few megabytes of text, with the words dictionary-encoded.
2. For each order, every block is exploded into n-grams, which are counted locally and hash-partitioned.
   This pre-aggregation means a block emits each n-gram only once, however frequent it is.
3. Each partition aggregates its count table and joins it to the n-grams emitted by the blocks.
4. The counts are regrouped by block to compute word scores, which are summed per document.

N-grams are identified by 64-bit hashes. All of them are counted, with no minimum frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from stallmark.llm.arrays import (
    change_mask,
    expand_runs,
    unpack_cells,
    pack_by_partition,
    run_sums,
    rebatch_by_text_size,
    to_cells,
)
from stallmark.llm.corpus import (
    WIDE_ROW_WRITE_OPTIONS,
    group_by_partition,
    compute_partition_count,
    prepare_texts,
)
from stallmark.llm.words import Words, hash_ngrams, hash_to_partition, stable_argsort
from stallmark.operators.rows import union_by_name
from stallmark.sources.scratch import Scratch, materialize

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4
WORDS_PER_PARTITION = 1_000_000
OVERFLOW_COUNT = 255

BLOCK_SCHEMA = (
    "doc_ids binary, lengths binary, vocabulary binary, codes binary, words long"
)


def _encode_blocks(docs: DataFrame, *, counted: bool, scored: bool) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            words = Words.split(pc.utf8_lower(chunk["text"]))
            # Byte-shuffle the codes (all first bytes, then all second bytes, etc.) for better compression.
            byte_planes = words.codes.view(np.uint8).reshape(-1, 4).T
            arrays = (
                chunk["doc_id"].to_numpy(),
                words.lengths,
                words.vocabulary_hashes(),
                byte_planes,
            )
            cells = [[array.tobytes()] for array in arrays]
            yield pa.record_batch(
                [*cells, [len(words.codes)]],
                ["doc_ids", "lengths", "vocabulary", "codes", "words"],
            )

    texts = prepare_texts(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(encode_batches, BLOCK_SCHEMA).withColumns(
        {"counted": lit(counted), "scored": lit(scored)}
    )


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash, its document's index in the block, and its position in that document."""
    codes = (
        np.frombuffer(block["codes"], np.uint8).reshape(4, -1).T.ravel().view(np.int32)
    )
    return np.frombuffer(block["vocabulary"], np.uint64)[codes], *expand_runs(
        np.frombuffer(block["lengths"], np.int64)
    )


def _extract_ngrams(
    hashes: np.ndarray, positions: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each n-gram's last word, and the n-gram hashes."""
    end_indices = np.flatnonzero(positions >= order - 1)
    return end_indices, hash_ngrams(hashes, order)[end_indices - (order - 1)]


def _pack_counts(counts: np.ndarray, run_lengths: np.ndarray) -> dict[str, pa.Array]:
    """Pack runs of counts at one byte per count. The few that overflow are also stored at full width."""
    is_overflow = counts >= OVERFLOW_COUNT
    clipped_counts = to_cells(
        counts.clip(max=OVERFLOW_COUNT).astype(np.uint8), run_lengths
    )
    return {
        "small": clipped_counts,
        "large": to_cells(counts[is_overflow], run_sums(is_overflow, run_lengths)),
    }


def _unpack_counts(packed_counts: pa.Table) -> np.ndarray:
    counts = unpack_cells(packed_counts["small"], np.uint8)[0].astype(np.int64)
    counts[counts == OVERFLOW_COUNT] = unpack_cells(packed_counts["large"], np.int64)[0]
    return counts


def _join_model_counts(blocks: DataFrame, order: int, num_partitions: int) -> DataFrame:
    """Return the model counts of each scored block's distinct n-grams, per partition and sorted by hash."""

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            hashes, _, positions = _decode_block(block)
            ngrams, counts = np.unique(
                _extract_ngrams(hashes, positions, order)[1], return_counts=True
            )
            rows = pack_by_partition(
                hash_to_partition(ngrams, num_partitions),
                grams=ngrams,
                counts=counts.astype(np.int32) * block["counted"],
            )
            for name in ("block", "scored"):
                rows = rows.append_column(name, pa.repeat(block[name], len(rows)))
            yield rows

    def count_and_join(partition: pa.Table) -> pa.Table:
        ngrams, run_lengths = unpack_cells(partition["grams"], np.uint64)
        sort_indices = stable_argsort(ngrams)
        counts = np.empty(len(ngrams), np.int64)
        ngram_ids = np.cumsum(change_mask(ngrams[sort_indices])) - 1
        count_table = np.bincount(
            ngram_ids, unpack_cells(partition["counts"], np.int32)[0][sort_indices]
        )
        counts[sort_indices] = count_table[ngram_ids]
        return pa.table(
            {
                "block": partition["block"],
                "part": partition["part"],
                **_pack_counts(counts, run_lengths),
            }
        ).filter(partition["scored"])

    partitioned = blocks.mapInArrow(
        partition_ngrams,
        "part int, grams binary, counts binary, block long, scored boolean",
    )
    joined = group_by_partition(partitioned).applyInArrow(
        count_and_join, "block long, part int, small binary, large binary"
    )
    return joined.withColumn("order", lit(order))


def _get_ngram_counts(
    ngrams: np.ndarray,
    doc_indices: np.ndarray,
    model_counts: np.ndarray,
    leave_one_out: bool,
) -> np.ndarray:
    """Return the model count of each n-gram in a block, excluding its own document if `leave_one_out` is set."""
    sort_indices = stable_argsort(ngrams)
    is_new_ngram = change_mask(ngrams[sort_indices])
    sorted_counts = model_counts[np.cumsum(is_new_ngram) - 1]
    if leave_one_out:
        ngram_doc_groups = np.cumsum(
            is_new_ngram | change_mask(doc_indices[sort_indices])
        )
        sorted_counts -= np.bincount(ngram_doc_groups)[ngram_doc_groups]
    ngram_counts = np.empty_like(sorted_counts)
    ngram_counts[sort_indices] = sorted_counts
    return ngram_counts


def _score_block(
    block: dict, counts: pa.Table, order: int, backoff: float, model_word_count: int
) -> pa.Table:
    hashes, doc_indices, positions = _decode_block(block)
    lengths = np.frombuffer(block["lengths"], np.int64)
    context_counts = model_word_count - lengths[doc_indices] * block["counted"]
    frequencies = 1 / (context_counts + 1)
    matched_order = np.zeros(len(hashes), np.int64)
    for n in range(1, order + 1):
        end_indices, ngrams = _extract_ngrams(hashes, positions, n)
        model_counts = _unpack_counts(
            counts.filter(pc.equal(counts["order"], n)).sort_by("part")
        )
        ngram_counts = np.zeros(len(hashes), np.int64)
        ngram_counts[end_indices] = _get_ngram_counts(
            ngrams, doc_indices[end_indices], model_counts, block["counted"]
        )
        is_known = (ngram_counts > 0) & (context_counts >= ngram_counts)
        np.divide(ngram_counts, context_counts, out=frequencies, where=is_known)
        matched_order[is_known] = n
        context_counts = np.roll(ngram_counts, 1)
    backoff_steps = np.minimum(positions + 1, order) - matched_order
    log_scores = np.log10(frequencies) + backoff_steps * np.log10(backoff)
    return pa.table(
        {
            "doc_id": np.frombuffer(block["doc_ids"], np.int64),
            "n_words": lengths,
            "n_backed_off": np.bincount(
                doc_indices[backoff_steps > 0], minlength=len(lengths)
            ),
            "n_unseen": np.bincount(
                doc_indices[matched_order == 0], minlength=len(lengths)
            ),
            "log10_score": np.bincount(doc_indices, log_scores, len(lengths)).astype(
                np.float64
            ),
        }
    )


def backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
) -> DataFrame:
    """Score each document's lower-cased words against the n-grams of `training`, or by default of all other documents.

    Returns `doc_id`, `n_words`, the number of words that backed off (`n_backed_off`) or are out of vocabulary
    (`n_unseen`), the summed `log10_score`, and the per-word `perplexity`. A document's first words use a shorter
    context without penalty. An out-of-vocabulary word backs off once more, to 1 / (words in the model + 1).

    Null, empty or blank texts score 0 and have null perplexity. Texts are never truncated. Rows are deduplicated
    by id as described in `corpus`, so identical texts with different ids raise each other's scores. Other columns
    are ignored, and empty input returns no rows.
    """
    sources = [_encode_blocks(docs, counted=training is None, scored=True)]
    if training is not None:
        sources.append(_encode_blocks(training, counted=True, scored=False))
    with Scratch(docs.sparkSession, "ngrams") as scratch:
        blocks = scratch.store(
            union_by_name(sources).withColumn("block", monotonically_increasing_id()),
            **WIDE_ROW_WRITE_OPTIONS,
        )
        word_counts = dict(blocks.groupBy("counted").sum("words").collect())
        num_partitions = compute_partition_count(
            blocks, sum(word_counts.values()), WORDS_PER_PARTITION
        )
        # Process one order at a time so that only one large shuffle is on disk.
        counts = union_by_name(
            scratch.store(
                _join_model_counts(blocks, context_size + 1, num_partitions),
                **WIDE_ROW_WRITE_OPTIONS,
            )
            for context_size in range(order)
        )

        def score_group(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            return _score_block(
                block.to_pylist()[0],
                block_counts,
                order,
                backoff,
                word_counts.get(True, 0),
            )

        cogrouped = (
            blocks.filter("scored").groupBy("block").cogroup(counts.groupBy("block"))
        )
        schema = "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
        scores = materialize(cogrouped.applyInArrow(score_group, schema))
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )
