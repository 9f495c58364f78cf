"""Tests for the corpus queries and pipeline, against brute-force results on a sample corpus and on empty tables."""

import hashlib
import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallmark.llm import queries
from stallmark.llm.tokenizer import TOKEN_ID_DTYPE
from stallmark.session import run_concurrently
from stallmark.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import (
    replace_random_words,
    reference_token_ids,
    library_tokenizer,
    make_messy_documents,
    split_words,
)
from tests.llm.test_backoff import count_ngrams, reference_score
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_vector_search import brute_force_top_k

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_classes,
    queries.deduplicated_substrings,
    queries.nearest_vectors,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.token_length_histogram,
    queries.language_model_scores,
]


def column_by_id(folder: Path, table_name: str, column: str) -> dict:
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_all(spark, folder: Path) -> dict:
    actions = (
        lambda query=query: query(spark, str(folder)).collect() for query in QUERIES
    )
    return dict(zip(QUERIES, run_concurrently(spark, actions)))


@pytest.fixture(scope="module")
def folder(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return column_by_id(folder, "documents", "text")


@pytest.fixture(scope="module")
def results(spark, folder) -> dict:
    return run_all(spark, folder)


def test_nearest_vectors(results, folder):
    embeddings = column_by_id(folder, "embeddings", "embedding")
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert_same_rows(
        results[queries.nearest_vectors], brute_force_top_k(vectors, query_ids, 5)
    )


def test_quality_scores_match_held_out_labels(results, folder, texts):
    labels = column_by_id(folder, "labels", "quality")
    rows = results[queries.quality_scores]
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(str(key).encode()) % 4 == 2 for key in texts
    }
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_bpe_round_trip(results, texts):
    def build_expected_row(doc_id: int) -> tuple:
        ids = reference_token_ids(queries.WORD_TOKENIZER, texts[doc_id])
        decoded = library_tokenizer(queries.WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    assert_same_rows(results[queries.bpe_round_trip], map(build_expected_row, texts))


def test_packed_pieces_and_histogram_account_for_all_tokens(results, texts):
    ids = {
        doc_id: np.array(
            [*reference_token_ids(queries.BYTE_TOKENIZER, text), 2], TOKEN_ID_DTYPE
        )
        for doc_id, text in texts.items()
    }
    pieces = results[queries.packed_pieces]
    total_tokens = sum(map(len, ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    lengths = sequence_lengths(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert (
        sum(lengths) == total_tokens
        and max(lengths) == 1024
        and len(lengths) < 1.02 * total_tokens / 1024
    )
    assert {row.total_tokens for row in results[queries.token_length_histogram]} == {
        total_tokens - len(texts)
    }


def test_near_duplicate_classes(results, texts):
    assert_same_rows(
        results[queries.near_duplicate_classes], brute_force_jaccard_join(texts)
    )


def test_language_model_scores(results, texts):
    counts = count_ngrams(texts.values(), 3)
    expected = [
        reference_score(doc_id, text, counts, count_ngrams([text], 3), 3)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(results[queries.language_model_scores], expected, 1e-4)


def test_deduplicated_substrings(results, texts):
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    deduped = reference_substring_dedup(texts, 20).items()
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            sha256(" ".join(words)),
        )
        for doc_id, words in deduped
    ]
    assert_same_rows(results[queries.deduplicated_substrings], expected)


def test_pipeline_packs_filtered_and_deduplicated_text(results, texts):
    filtered = {
        row.doc_id: texts[row.doc_id]
        for row in results[queries.quality_scores]
        if row.predicted
    }
    deduped = {
        doc_id: filtered[doc_id]
        for doc_id, _, component, _ in brute_force_jaccard_join(filtered)
        if doc_id == component
    }
    ids_by_doc = {}
    for piece in sorted(results[corpus_pipeline.run]):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        )
    decode = library_tokenizer(queries.BYTE_TOKENIZER).decode
    assert {
        doc_id: split_words(decode(ids[:-1])) for doc_id, ids in ids_by_doc.items()
    } == reference_substring_dedup(deduped, 20)
    assert len(deduped) < len(filtered) < len(texts)


def test_every_stage_handles_messy_rows(spark, results, folder, texts):
    clean_text = max(
        (texts[row.doc_id] for row in results[queries.quality_scores] if row.predicted),
        key=len,
    )
    docs = make_messy_documents(
        spark,
        {1: clean_text, 2: replace_random_words(clean_text, 0, 1), 3: None, 4: ""},
    ).selectExpr("*", "0L AS n_chars")
    stages = (
        lambda stage=stage: materialize(stage(spark, docs, str(folder)))
        for _, stage in corpus_pipeline.STAGES
    )
    filtered_df, doc_deduped_df, substring_deduped_df, packed_df = run_concurrently(
        spark, stages
    )
    assert (
        filtered_df.dtypes
        == doc_deduped_df.dtypes
        == substring_deduped_df.dtypes
        == docs.dtypes
    )
    assert {row.doc_id for row in filtered_df.collect()} - {None} == {1, 2}
    assert sorted(row.doc_id for row in doc_deduped_df.collect()) == [1, 3, 4]
    char_counts = {row.doc_id: row.n_chars for row in substring_deduped_df.collect()}
    assert char_counts[1] > 10 * char_counts[2] > 0 and (
        char_counts[3],
        char_counts[4],
    ) == (None, 0)
    assert {row.doc_id for row in packed_df.collect()} == {1, 2, 3, 4}


def test_empty_tables_produce_no_rows(spark, folder, tmp_path):
    for table in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_schema(folder / table).empty_table(), tmp_path / table)
    assert not any(run_all(spark, tmp_path).values())
