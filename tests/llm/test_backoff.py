"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from stallmark.llm.backoff import backoff_scores
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_documents,
    replace_random_words,
    make_messy_documents,
    assign_doc_ids,
    prose,
    split_words,
)


def lower_words(text: str | None) -> list[str]:
    return ["".join(char.lower()[0] for char in word) for word in split_words(text)]


def count_ngrams(texts, order: int) -> Counter:
    counts = Counter()
    for words in map(lower_words, texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts


def reference_score(
    doc_id: int, text: str | None, counts: Counter, held_out_counts: Counter, order: int
) -> tuple:
    def get_count(ngram: tuple) -> int:
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / (get_count(()) + 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    words = lower_words(text)
    ngrams = [
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    ]
    log10_score = math.fsum(math.log10(score(ngram)) for ngram in ngrams)
    unseen_counts = sum(not get_count(ngram) for ngram in ngrams), sum(
        not get_count(ngram[-1:]) for ngram in ngrams
    )
    return (
        doc_id,
        len(words),
        *unseen_counts,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


def test_leave_one_out_scores_match_reference(cluster):
    repetitive_texts = [
        prose(1, 80),
        prose(1, 80),
        replace_random_words(prose(1, 80), 0, 4),
        "a a a a a a",
        "A a b",
    ]
    texts = assign_doc_ids(
        [
            *repetitive_texts,
            *(prose(seed, 100) for seed in range(2, 12)),
            prose("long", 30_000),
        ]
    )
    counts = count_ngrams(texts.values(), 3)
    expected = [
        reference_score(doc_id, text, counts, count_ngrams([text], 3), 3)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        backoff_scores(make_messy_documents(cluster, texts)), expected, 1e-5
    )


def test_scores_with_separate_training_corpus_match_hand_computed_values(spark):
    training_docs = make_documents(spark, {1: "a b c", 2: "a b d a"})
    (row,) = backoff_scores(
        make_documents(spark, {1: "a b c a z"}), training_docs, order=2
    ).collect()
    word_scores = [3 / 7, 2 / 3, 1 / 2, 0.4 * 3 / 7, 0.4 * 0.4 / 8]
    assert row[:4] == (1, 5, 2, 1) and row.log10_score == pytest.approx(
        math.log10(math.prod(word_scores))
    )
