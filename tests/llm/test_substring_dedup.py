"""Tests for substring deduplication against a reference implementation that tracks seen n-grams in a set."""

import numpy as np
import pyarrow as pa
import pytest

from stallmark.llm import substring_dedup, suffix_groups
from stallmark.llm.substring_dedup import remove_repeats, find_repeated_spans
from stallmark.llm.words import Words, ngram_positions
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents,
    replace_random_words,
    make_messy_documents,
    assign_doc_ids,
    prose,
    split_words,
)


def reference_substring_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen_ngrams, deduped = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        deduped[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return deduped


@pytest.mark.parametrize("window", [20, 3])
def test_removes_only_later_occurrences_of_ngrams(cluster, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "LEAST_WORDS_PER_WAVE", 100_000)
    passage = prose("passage", 60)
    long_text = prose("book", 9000)
    long_word = "w" * 100
    texts = [
        f"{prose(seed, 30)} {passage} {prose(-seed, seed)}" for seed in range(1, 30)
    ]
    texts += [replace_random_words(passage, seed, 1) for seed in range(10)] + [
        long_text,
        replace_random_words(long_text, 0, 1),
        passage.upper(),
        "la " * 500,
    ]
    texts += [f"{i}x {prose(size, size)} {i}y" for size in (19, 20, 21) for i in (1, 2)]
    texts += [f"{long_word}{suffix} " * 20 for suffix in "aab"]
    texts = assign_doc_ids(texts)
    rows = remove_repeats(make_messy_documents(cluster, texts), window).collect()
    expected = reference_substring_dedup(texts, window)
    assert (
        len(rows) == len(texts)
        and {row.doc_id: split_words(row.text) for row in rows} == expected
    )
    for row in rows:
        assert row.n_removed == len(split_words(texts[row.doc_id])) - len(
            expected[row.doc_id]
        )
        assert row.n_removed or row.text == texts[row.doc_id]
        assert {row[name] for name in CONFLICTING_COLUMNS if name != "n_removed"} == {
            "extra"
        }


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs = make_documents(spark, {1: "a b c d e f", 2: "x\ty\na b c d  z\n\nc d e f"})
    assert find_repeated_spans(docs, window=3).collect() == [(2, [(2, 6), (7, 11)])]
    assert remove_repeats(docs, window=3).filter("doc_id = 2").first() == (
        2,
        "x\ty\nz\n\n",
        8,
    )


@pytest.mark.parametrize("most_prefixes", [1000, 0])
def test_skewed_prefixes_are_extended_until_groups_are_balanced(
    spark, monkeypatch, most_prefixes
):
    monkeypatch.setattr(suffix_groups, "MOST_CROWDED_PREFIXES", most_prefixes)
    text = " ".join(f"of the {i}" for i in range(10_000))
    groups = suffix_groups.plan_suffix_groups(
        make_documents(spark, {1: text}), depth=20, suffixes=30_000, count=30
    )
    words = Words.split(pa.array([text]))
    group_sizes = np.bincount(
        groups.of(words.hashes(), ngram_positions(words.lengths, 20)[0])
    )
    assert len(groups.crowded) <= most_prefixes and group_sizes.max() < 1300
