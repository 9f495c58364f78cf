"""Tests for forward-backward against brute-force enumeration, and for the classifier against held-out labels."""

from itertools import pairwise, product

import numpy as np
import pytest

from stallmark.llm import crf, quality
from tests.llm.samples import (
    make_documents,
    make_messy_documents,
    assign_doc_ids,
    prose,
    split_words,
)
from tests.tables import make_df


def junk(seed: int, words: int) -> str:
    """Generate low-quality text using one of three synthetic corruption patterns."""
    clean_words = split_words(prose(seed, words))
    return [
        "$$$ ".join(clean_words),
        "!! ".join(clean_words).upper(),
        f"{clean_words[0]} " * words,
    ][seed % 3]


def test_marginals_match_brute_force_enumeration():
    chain_lengths = np.array([3, 1, 6, 2])
    coupling = 1.3
    log_odds = np.random.default_rng(0).normal(0, 2, chain_lengths.sum())
    expected = []
    for chain in np.split(log_odds, np.cumsum(chain_lengths)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(chain))))
        scores = [
            labels @ chain + coupling * sum(a == b for a, b in pairwise(labels))
            for labels in labellings
        ]
        expected.extend(np.average(labellings, axis=0, weights=np.exp(scores)))
    assert crf.marginals(log_odds, coupling, chain_lengths) == pytest.approx(expected)


@pytest.fixture(scope="module")
def training(spark):
    texts = {
        seed: (prose if seed % 2 else junk)(seed, 40 + seed) for seed in range(150)
    }
    labels = [(seed, seed % 2) for seed in texts] + [
        (0, 1),
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    return make_messy_documents(spark, texts), make_df(
        spark, "doc_id long, quality int", labels
    )


@pytest.fixture(scope="module")
def model(training) -> crf.ChainModel:
    return quality.fit_quality_model(*training)


def test_classifies_unseen_texts_and_scores_edge_cases(spark, model):
    good_texts = [prose(-seed, 90) for seed in range(9)] + [prose("long", 80_000)]
    bad_texts = [junk(-seed, 90) for seed in range(9)]
    docs = make_messy_documents(spark, assign_doc_ids(good_texts + bad_texts))
    rows = quality.classify(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.predicted == (row.text in good_texts)
        for row in rows
        if row.text in good_texts + bad_texts
    )
    assert all(row.score == 0 for row in rows if not split_words(row.text))
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == sum(
        row.predicted for row in rows
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        " ".join(split_words(prose(1, 60))) + ".",
        junk(3, 60),
        " ".join(split_words(prose(2, 60))) + ".",
    ]
    docs = make_documents(spark, {1: "\n".join(lines)})
    line_scores, score = docs.select(
        quality.line_scores("text", model), quality.quality_score("text", model)
    ).first()
    assert score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )
    assert line_scores[1] < min(line_scores[0], line_scores[2])


def test_fit_respects_document_and_line_limits(training, monkeypatch):
    monkeypatch.setattr(
        crf.ChainModel, "fit", lambda features, line_counts, *_: line_counts
    )
    assert len(quality.fit_quality_model(*training, most_documents=20)) == 20
    assert 150 < quality.fit_quality_model(*training, most_lines=400).sum() <= 400


def test_model_fitted_without_labels_returns_neutral_score(spark, training):
    untrained_model = quality.fit_quality_model(training[0], training[1].limit(0))
    assert (
        quality.classify(make_documents(spark, {1: "any text"}), untrained_model)
        .first()
        .score
        == 0.5
    )
