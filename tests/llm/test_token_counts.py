"""Tests for token statistics against lengths computed by tokenizing each document individually."""

import math

import pytest

from stallmark.llm.queries import BYTE_TOKENIZER
from stallmark.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_stats,
)
from stallmark.llm.tokenizer import resolve_tokenizer_path
from stallmark.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import (
    reference_token_ids,
    make_messy_documents,
    assign_doc_ids,
    prose,
)


@pytest.fixture(scope="module")
def docs(cluster):
    texts = [prose(seed % 7, 10 * (seed % 7)) for seed in range(20)] + [
        prose(0, 40_000)
    ]
    return make_messy_documents(cluster, assign_doc_ids(texts))


@pytest.fixture(scope="module")
def lengths(docs) -> list[int]:
    return sorted(
        len(reference_token_ids(BYTE_TOKENIZER, row.text)) for row in docs.collect()
    )


@pytest.fixture(scope="module")
def histogram(docs):
    return materialize(length_histogram(docs, resolve_tokenizer_path(BYTE_TOKENIZER)))


def test_histogram_counts_every_row_at_exact_token_length(histogram, lengths):
    def build_expected_row(limit: int) -> tuple:
        tail_lengths = [length for length in lengths if length >= limit]
        n_shorter = len(lengths) - len(tail_lengths)
        n_equal = lengths.count(limit)
        n_docs = len(lengths)
        retained_tokens = sum(min(length, limit) for length in lengths)
        cumulative_fractions = (n_shorter / n_docs, (n_shorter + n_equal) / n_docs)
        return (
            limit,
            n_equal,
            len(tail_lengths),
            sum(tail_lengths),
            retained_tokens,
            *cumulative_fractions,
            n_docs,
            sum(lengths),
        )

    assert_same_rows(histogram, map(build_expected_row, set(lengths)))


def test_truncation_stats_support_any_context_limit(histogram, lengths):
    limits = [*range(200), lengths[-1] - 1, lengths[-1], 2**40]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - retained_tokens[limit],
            retained_tokens[limit],
        )
        for limit in limits
    ]
    assert_same_rows(truncation_stats(histogram, limits), expected)


def test_quantiles_use_nearest_rank(histogram, lengths):
    expected = [
        (percent / 100, lengths[max(math.ceil(percent * len(lengths) / 100) - 1, 0)])
        for percent in range(101)
    ]
    assert_same_rows(
        length_quantiles(histogram, [quantile for quantile, _ in expected]), expected
    )
