"""Test the bin-packing plan against an item-by-item reference, and packed sequences against document token IDs."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallmark.llm.bin_plan import plan_bins
from stallmark.llm.packing import tokenize_and_chunk, pack_chunks, build_sequences
from stallmark.llm.queries import BYTE_TOKENIZER
from stallmark.llm.tokenizer import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.samples import (
    reference_token_ids,
    make_messy_documents,
    assign_doc_ids,
    prose,
)
from tests.tables import make_df


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_items:
        bins.append([large_items.pop()])
        if candidate_items := [
            length for length in large_items if length + bins[-1][0] <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            bins[-1].append(candidate_items[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            bin_items for bin_items in bins if sum(bin_items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length) placements, asserting no gaps or overlaps."""
    chunk_lengths = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(chunk_lengths[sequence_id])
        chunk_lengths[sequence_id].append(length)
    assert list(chunk_lengths) == list(range(len(chunk_lengths)))
    return sorted(map(sum, chunk_lengths.values()))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_bin_plan_matches_item_by_item_packing(case):
    capacity, lengths = case
    placements = {
        (run.length, item): (
            run.first_bin + i // run.per_bin,
            run.first_offset + i % run.per_bin * run.length,
        )
        for run in plan_bins(Counter(lengths), capacity)
        for i, item in enumerate(range(run.first_item, run.end_item))
    }
    assert set(placements) == {
        (length, item)
        for length, count in Counter(lengths).items()
        for item in range(count)
    }
    packed_lengths = sequence_lengths(
        [(*placement, length) for (length, _), placement in placements.items()]
    )
    assert packed_lengths == sorted(map(sum, reference_packing(lengths, capacity)))


def test_bin_plan_size_is_bounded_for_large_item_counts():
    assert (
        len(
            plan_bins(
                {length: 10**12 // length + length for length in range(1, 1025)}, 1024
            )
        )
        < 20 * 1024
    )


def test_packed_sequences_preserve_all_token_ids(cluster):
    texts = assign_doc_ids(
        [prose(seed, seed) for seed in range(60)]
        + [" a" * 63, " a" * 64, prose("long", 20_000)]
    )
    packed = pack_chunks(
        tokenize_and_chunk(
            make_messy_documents(cluster, texts),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            capacity=64,
        ),
        64,
    )
    chunks = sorted(packed.collect())
    sequences = {row.sequence_id: row for row in build_sequences(packed).collect()}
    lengths = [chunk.length for chunk in chunks]
    packed_lengths = sequence_lengths(
        [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    )
    assert packed_lengths == sorted(map(sum, reference_packing(lengths, 64)))
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    for doc_id, text in texts.items():
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        token_ids = [
            np.frombuffer(sequences[c.sequence_id].ids, TOKEN_ID_DTYPE)[
                c.offset : c.offset + c.length
            ]
            for c in doc_chunks
        ]
        assert np.concatenate(token_ids).tolist() == [
            *reference_token_ids(BYTE_TOKENIZER, text),
            2,
        ]
        assert [(c.piece, c.start + c.length) for c in doc_chunks] == list(
            enumerate(accumulate(c.length for c in doc_chunks))
        )
        assert all(chunk.length == 64 for chunk in doc_chunks[1:])


def test_packing_preserves_conflicting_columns_and_duplicate_rows(spark):
    rows = [
        (*chunk, "x", "y", 9)
        for chunk in [(1, 0, 4), (1, 0, 4), (None, None, 2), (2, 0, None), (3, 0, 0)]
    ]
    chunks = make_df(
        spark,
        "doc_id long, piece int, length long, item string, row string, offset int",
        rows,
    )
    packed = (
        pack_chunks(chunks, 10)
        .select("length", "item", "row", "sequence_id", "offset")
        .collect()
    )
    assert sorted(packed) == [
        (2, "x", "y", 0, 8),
        (4, "x", "y", 0, 0),
        (4, "x", "y", 0, 4),
    ]
    with pytest.raises(ValueError, match="between 1 and 3"):
        pack_chunks(chunks, 3)
