"""Exact substring deduplication using a prefix-partitioned, word-level suffix tree.

A passage of at least `window` words is repeated if and only if it leads to an internal node of at least that depth.
The earliest suffix under such a node is the original and the rest are duplicates; adjacent duplicates are merged
into maximal repeated spans. The tree is never built in full, or deeper than `window` words:

1. `suffix_groups` partitions the suffixes by variable-length prefix into groups that fit in a task's memory.
2. Each group uses a checksum to prune suffixes that diverge before that depth, which eliminates most of them.
3. The remaining candidates are joined to their words. Each group builds its subtrees and finds nodes at that depth.

The last step compares the actual words, so hash collisions cannot cause false removals.
"""

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, struct, when

from stallmark.llm.arrays import (
    factorize,
    is_first_occurrence,
    lists,
    pack_by_partition,
    rebatch_by_text_size,
)
from stallmark.llm.corpus import (
    group_by_partition,
    estimate_word_count,
    deduplicate_by_key,
    compute_partition_count,
    broadcast_with_code,
    prepare_texts,
)
from stallmark.llm.id_filter import split_by_ids
from stallmark.llm.places import (
    PACKED_POSITIONS_SCHEMA,
    NgramBatch,
    assign_doc_partitions,
    pack_positions,
    find_duplicate_candidates,
    runs_by_document,
    unpack_positions,
)
from stallmark.llm.suffix_groups import plan_suffix_groups
from stallmark.llm.words import Words, hash_ngrams, ngram_positions
from stallmark.operators.rows import union_by_name
from stallmark.operators.sizes import get_shuffle_partitions
from stallmark.sources.scratch import Scratch, materialize

WINDOW_WORDS = 20
SUFFIXES_PER_GROUP = 500_000

# Candidate text is fetched in segments, which a task expands into suffix paths one chunk at a time.
SUFFIXES_PER_SEGMENT = 4096
SEGMENT_CHUNK_BYTES = 1 << 20

# Longer words are replaced in paths by their SHA-256 hex digest, whose 64 characters cannot match a shorter word.
MAX_PLAIN_WORD_LENGTH = 63

# Subtrees are built in passes. Each shuffles roughly the corpus word count or this minimum, whichever is larger.
LEAST_WORDS_PER_WAVE = 50_000_000


def _find_candidate_runs(
    texts: DataFrame, partitioner: Broadcast, num_partitions: int, window: int
) -> DataFrame:
    """Return each document's runs of consecutive suffixes whose first `window` words may be duplicated."""

    def hash_suffixes(batch: pa.RecordBatch) -> NgramBatch:
        words = Words.split(batch["text"])
        hashes, (positions, rows, starts) = words.hashes(), ngram_positions(
            words.lengths, window
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        return NgramBatch(
            doc_ids,
            starts,
            hash_ngrams(hashes, window)[positions],
            partitioner.value.of(hashes, positions),
        )

    return runs_by_document(
        find_duplicate_candidates(texts, hash_suffixes, num_partitions),
        cut_every=SUFFIXES_PER_SEGMENT,
    )


def _extract_segments(runs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return one segment per run of suffixes: its `doc_id`, its `start` offset and the `text` its paths cover."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            segments = []
            for doc in batch.to_pylist():
                words = doc["text"].split()
                for first, last in map(dict.values, doc["runs"]):
                    text = b" ".join(words[first : last + window])
                    segments.append(
                        {"doc_id": doc["doc_id"], "start": first, "text": text}
                    )
            yield pa.RecordBatch.from_pylist(segments)

    candidate_docs, _ = split_by_ids(texts, runs)
    # Cast to binary so that texts are split on ASCII whitespace only.
    affected_docs = candidate_docs.join(runs, "doc_id").withColumn(
        "text", col("text").cast("binary")
    )
    binary_segments = affected_docs.mapInArrow(
        slice_segments, "doc_id long, start long, text binary"
    )
    return binary_segments.withColumn("text", col("text").cast("string"))


def _extract_suffix_prefixes(
    words: Words, places: np.ndarray, window: int
) -> pa.BinaryArray:
    """Return the first `window` words of the suffix starting at each position in `places`."""
    is_long = pc.greater(pc.binary_length(words.vocabulary), MAX_PLAIN_WORD_LENGTH)
    digests = [
        hashlib.sha256(word).hexdigest()
        for word in words.vocabulary.filter(is_long).to_pylist()
    ]
    labels = pc.replace_with_mask(
        words.vocabulary, is_long, pa.array(digests, pa.binary())
    )
    word_codes = words.codes[(places[:, None] + np.arange(window)).ravel()]
    return pc.binary_join(
        lists(labels.take(word_codes), np.full(len(places), window)), b" "
    )


def find_duplicate_suffixes(
    paths: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes that have the same path as an earlier suffix.

    Subtrees are represented by their sorted leaves. The lowest common ancestor of two adjacent leaves is as deep as
    their common prefix, so each run of leaves with identical paths belongs to a single full-depth node.
    """
    suffixes = pa.table({"path": paths, "doc_id": doc_ids, "start": starts})
    sort_order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in suffixes.column_names]
    )
    sorted_paths = paths.take(sort_order)
    return (
        sort_order[1:].filter(pc.equal(sorted_paths[1:], sorted_paths[:-1])).to_numpy()
    )


def _find_repeat_positions(
    segments: DataFrame,
    partitioner: Broadcast,
    num_partitions: int,
    window: int,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    """Return the positions of duplicate suffixes in every `num_passes`-th group, starting at `pass_index`.

    Within a batch, only the first occurrence of a path is sent to its subtree; the rest bypass it as known duplicates.
    This limits skew: even a passage found in a third of the corpus adds only one leaf per batch.
    """

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SEGMENT_CHUNK_BYTES):
            batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            words = Words.split(batch["text"])
            positions, rows, starts = ngram_positions(words.lengths, window)
            group_ids = partitioner.value.of(words.hashes(), positions)
            in_pass = group_ids % num_passes == pass_index
            doc_ids = batch["doc_id"].to_numpy()[rows[in_pass]]
            paths = _extract_suffix_prefixes(words, positions[in_pass], window)
            is_first = is_first_occurrence(factorize(paths))
            yield pack_by_partition(
                np.where(
                    is_first,
                    group_ids[in_pass] // num_passes,
                    num_partitions + assign_doc_partitions(doc_ids, num_partitions),
                ),
                doc_ids=doc_ids,
                starts=(batch["start"].to_numpy()[rows] + starts)[in_pass].astype(
                    np.int32
                ),
                paths=pc.if_else(is_first, paths, b""),
            )

    def find_partition_duplicates(partition: pa.Table) -> pa.Table:
        doc_ids, starts = unpack_positions(partition)
        if partition["part"][0].as_py() < num_partitions:
            duplicate_indices = find_duplicate_suffixes(
                partition["paths"].combine_chunks().flatten(), doc_ids, starts
            )
            doc_ids = doc_ids[duplicate_indices]
            starts = starts[duplicate_indices]
        return pack_positions(doc_ids, starts, num_partitions)

    partitioned = segments.mapInArrow(
        partition_suffixes, f"{PACKED_POSITIONS_SCHEMA}, paths array<binary>"
    )
    return group_by_partition(partitioned).applyInArrow(
        find_partition_duplicates, PACKED_POSITIONS_SCHEMA
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return each `doc_id` with repeated text and its maximal repeated `spans`, as [`start`, `end`) word offsets.

    A word is in a span if it is part of a `window`-word sequence that also starts earlier, in a document with a lower
    id or in the same text. Words are compared exactly, ignoring the whitespace between them. Texts are never
    truncated, and null texts or those shorter than `window` have no spans. Rows are prepared as described in `corpus`,
    and other columns are ignored. Empty input returns no rows. `suffixes_per_group` does not affect the result.
    """
    texts = prepare_texts(docs)
    word_count = estimate_word_count(texts)
    num_partitions = compute_partition_count(texts, word_count, suffixes_per_group)
    partitioner = broadcast_with_code(
        texts, plan_suffix_groups(texts, window, word_count, num_partitions)
    )
    with Scratch(docs.sparkSession, "suffixes") as scratch:
        runs = scratch.store(
            _find_candidate_runs(texts, partitioner, num_partitions, window)
        )
        segments = _extract_segments(runs, texts, window).repartition(
            get_shuffle_partitions(texts), "doc_id", "start"
        )
        stored_segments = scratch.store(segments, compression="zstd")
        suffix_count = (
            runs.selectExpr("inline(runs)")
            .agg(expr("sum(last - first + 1)"))
            .first()[0]
            or 1
        )
        num_passes = math.ceil(
            suffix_count * window / max(word_count, LEAST_WORDS_PER_WAVE)
        )
        duplicates = union_by_name(
            scratch.store(
                _find_repeat_positions(
                    stored_segments,
                    partitioner,
                    num_partitions,
                    window,
                    pass_index,
                    num_passes,
                )
            )
            for pass_index in range(num_passes)
        )
        spans_sql = f"transform(runs, run -> struct(run.first AS start, run.last + {window} AS end)) AS spans"
        return materialize(
            runs_by_document(duplicates, reach=window).selectExpr("doc_id", spans_sql)
        )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the words in `spans`, preserving the whitespace after each remaining word."""
    words = re.findall(rb"\S+\s*", text)
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["end"])),
        len(words),
    ]
    return b"".join(
        b"".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )


def _remove_spans_expr(text: Column, spans: Column) -> Column:
    """Build an expression that removes `spans` from `text`. Texts without spans never leave the JVM."""

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            (
                doc_spans and _remove_spans(text.as_py(), doc_spans)
                for text, doc_spans in pairs
            ),
            pa.binary(),
        )

    return coalesce(
        remove_spans_udf(when(spans.isNotNull(), text.cast("binary")), spans).cast(
            "string"
        ),
        text,
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, counted_in: str | None = "n_removed"
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, storing the removed word count in `counted_in`.

    Texts without repeats, including nulls, are left unchanged. Other columns are preserved.
    """
    docs = deduplicate_by_key(docs)
    wrapped_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    cleaned_row = col("row").withField(
        "text", _remove_spans_expr(col("row.text"), col("spans"))
    )
    if counted_in:
        removed_count = expr(
            "coalesce(reduce(spans, 0L, (words, span) -> words + span.end - span.start), 0)"
        )
        cleaned_row = cleaned_row.withField(counted_in, removed_count)
    spans = find_repeated_spans(docs, window)
    candidate_docs, unaffected_docs = split_by_ids(wrapped_docs, spans)
    with_spans = candidate_docs.join(spans, "doc_id", "left").unionByName(
        unaffected_docs, allowMissingColumns=True
    )
    return with_spans.select(cleaned_row.alias("row")).select("row.*")
