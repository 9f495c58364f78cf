"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of token pieces.

Merging byte pairs is the expensive step, so it runs once per distinct word. The token ids are then joined back by
position in two ways. The most frequent words, up to a size limit, are broadcast, which covers most occurrences
and every potential hot key. Occurrences of all other words go through a shuffle join.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    floor,
    length,
    log2,
    sort_array,
    struct,
)

from stallmark.llm.arrays import (
    CHUNK_BYTES,
    expand_runs,
    unpack_cells,
    lists,
    run_sums,
    slice_by_weight,
    rebatch_by_text_size,
    to_cells,
)
from stallmark.llm.corpus import broadcast_with_code, prepare_texts
from stallmark.llm.tokenizer import (
    NOT_FOUND,
    TOKEN_ID_DTYPE,
    WordTokenizer,
    lookup_word_indices,
    pretokenize,
)
from stallmark.llm.words import Words
from stallmark.operators.sizes import get_shuffle_partitions
from stallmark.sources.scratch import Scratch, materialize

MAX_BROADCAST_BYTES = 32 << 20


def _build_word_table(texts: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each distinct `word` (including leading whitespace) with its occurrence count and token `ids`."""
    broadcast_tokenizer = broadcast_with_code(texts, tokenizer)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            words = pretokenize(chunk["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "occurrences": np.bincount(words.codes)}
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "ids", broadcast_tokenizer.value.encode_words(batch["word"])
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word binary, occurrences long"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return word_counts.mapInArrow(
        encode_words, "word binary, occurrences long, ids binary"
    )


def _collect_frequent_words(word_table: DataFrame, max_bytes: int) -> pa.Table:
    """Collect words in descending frequency, with a cutoff chosen so that they and their ids fit in `max_bytes`."""
    frequency_bucket = floor(4 * log2("occurrences"))
    bucket_sizes = sorted(
        word_table.groupBy(frequency_bucket)
        .agg(F.sum(length("word") + length("ids") + 8))
        .collect(),
        reverse=True,
    )
    selected_buckets = [
        row[0]
        for row, total in zip(
            bucket_sizes, accumulate(size for _, size in bucket_sizes)
        )
        if total <= max_bytes
    ]
    return (
        word_table.filter(frequency_bucket.isin(selected_buckets))
        .toArrow()
        .sort_by([("occurrences", "descending")])
    )


def _lookup_word_ranks(words: Words, frequent_words: pa.Array) -> np.ndarray:
    """Return each word's index in `frequent_words`, or `NOT_FOUND`."""
    return lookup_word_indices(words.vocabulary, frequent_words)[words.codes]


def _encode_rare_words(
    texts: DataFrame, word_table: DataFrame, frequent_words: Broadcast
) -> DataFrame:
    """Return `rare_ids`, the rare words' token ids in position order, for each `doc_id` that has rare words."""

    def explode_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            words = pretokenize(chunk["text"])
            (doc_indices, positions), is_rare = (
                expand_runs(words.lengths),
                _lookup_word_ranks(words, frequent_words.value) == NOT_FOUND,
            )
            columns = [chunk["doc_id"].take(doc_indices[is_rare]), positions[is_rare]]
            columns.append(words.vocabulary.take(words.codes[is_rare]))
            yield pa.record_batch(columns, ["doc_id", "position", "word"])

    rare_words = texts.mapInArrow(
        explode_rare_words, "doc_id long, position long, word binary"
    ).join(word_table, "word")
    ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
    return (
        rare_words.repartition(get_shuffle_partitions(texts), "doc_id")
        .groupBy("doc_id")
        .agg(ordered_ids.alias("rare_ids"))
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    *,
    and_decode: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, matching the tokenizer's output without added special tokens.

    Null or empty texts have no ids, and texts are never truncated. Rows are deduplicated by id as described in
    `corpus`, other columns are ignored, and empty input returns no rows. `broadcast_bytes` never affects the result.

    `and_decode` adds the same column as `decode`, but in the same Python process, which halves off-heap memory use.
    """
    texts = prepare_texts(docs)
    tokenizer = WordTokenizer(tokenizer_path)
    with Scratch(docs.sparkSession, "words") as scratch:
        word_table = scratch.store(
            _build_word_table(texts, tokenizer), compression="zstd"
        )
        frequent_table = _collect_frequent_words(word_table, broadcast_bytes)
        frequent_words, frequent_ids = (
            broadcast_with_code(texts, frequent_table[name].combine_chunks())
            for name in ("word", "ids")
        )
        rare_ids = materialize(
            _encode_rare_words(texts, word_table, frequent_words), compression="zstd"
        )

    def map_words_to_ranks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Replace each text with its word ranks, which are cheaper to shuffle in the join with the rare words."""
        for chunk in rebatch_by_text_size(batches):
            words = pretokenize(chunk["text"])
            yield chunk.set_column(
                1,
                "ranks",
                to_cells(
                    _lookup_word_ranks(words, frequent_words.value), words.lengths
                ),
            )

    pieces = broadcast_with_code(texts, tokenizer.pieces()) if and_decode else None

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lookup = pa.concat_arrays(
                [frequent_ids.value, batch["rare_ids"].flatten()]
            )
            ranks, lengths = unpack_cells(batch["ranks"], np.int32)
            lookup_indices = ranks.copy()
            lookup_indices[ranks == NOT_FOUND] = np.arange(
                len(frequent_ids.value), len(id_lookup)
            )
            ids = lists(
                *unpack_cells(
                    pc.binary_join(lists(id_lookup.take(lookup_indices), lengths), b""),
                    "<i4",
                )
            )
            decoded = (
                {"decoded": _decode_token_ids(ids, *pieces.value)} if pieces else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    joined = texts.mapInArrow(map_words_to_ranks, "doc_id long, ranks binary").join(
        rare_ids, "doc_id", "left"
    )
    return joined.mapInArrow(
        assemble_token_ids,
        "doc_id long, ids array<int>" + (", decoded string" if and_decode else ""),
    )


def _decode_token_ids(
    id_lists: pa.ListArray, pieces: pa.BinaryArray, separator: bytes
) -> pa.StringArray:
    """Decode each list of token ids by using the ids as indices into `pieces` and concatenating the results."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    matched_pieces = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
    counts = run_sums(
        matched_pieces.is_valid().to_numpy(zero_copy_only=False),
        id_lists.value_lengths().fill_null(0).to_numpy(),
    )
    texts = pc.binary_join(lists(matched_pieces.drop_null(), counts), separator)
    return pa.array(
        [text.as_py().decode(errors="replace") for text in texts], pa.string()
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, into the `decoded` column.

    The piece lookup table is only as large as the vocabulary, so it is broadcast. Null and out-of-vocabulary ids
    are skipped, and a null list decodes to an empty string. Rows are decoded independently and other columns are
    preserved.
    """
    pieces = broadcast_with_code(encoded, WordTokenizer(tokenizer_path).pieces())

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        slices = slice_by_weight(
            ids.value_lengths().fill_null(0).to_numpy(),
            CHUNK_BYTES // TOKEN_ID_DTYPE.itemsize,
        )
        return pa.concat_arrays(
            [_decode_token_ids(ids[row_slice], *pieces.value) for row_slice in slices]
        )

    return encoded.withColumn("decoded", decode_udf("ids"))
