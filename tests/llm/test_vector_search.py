"""Tests for top-k vector search against brute-force pairwise scoring."""

import math
import random

import pytest

from stallmark.llm.vector_search import quantize_vector, top_k
from tests.compare import assert_same_rows
from tests.tables import make_df


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        ranked = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def run_top_k(spark, rows: list[tuple], query_stride: int, **options):
    vectors_df = make_df(spark, "vec_id long, vector array<long>", rows).selectExpr(
        "*", "1 AS score", "1 AS position"
    )
    return top_k(
        vectors_df,
        vectors_df.filter(f"vec_id % {query_stride} = 0").withColumnRenamed(
            "vec_id", "query_id"
        ),
        **options,
    )


@pytest.mark.parametrize("bits, spread", [(6, 100), (1, 3), (3, 2**29)])
def test_top_k_is_exact_regardless_of_quantization_bits(cluster, bits, spread):
    rng = random.Random(bits)
    vectors = {
        vec_id: [rng.randint(-spread, spread) for _ in range(8)]
        for vec_id in range(-50, 400)
    }
    vectors |= dict.fromkeys(range(100, 250), vectors[100]) | {
        0: [0] * 8,
        10: [],
        20: [spread],
        31: [1] * 11,
    }
    dirty_rows = [
        (None, [1] * 8),
        (500, None),
        (510, [1, None]),
        (7, vectors[7]),
        (30, [-spread - 1] * 8),
    ]
    result_df = run_top_k(cluster, [*vectors.items(), *dirty_rows], 10, bits=bits)
    assert_same_rows(result_df, brute_force_top_k(vectors, range(-50, 400, 10), 5))


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert_same_rows(
        run_top_k(spark, [(0, [1, 2]), (1, [-3, 0]), (2, [1, 1])], 50),
        [(0, 1, 2, 3), (0, 2, 1, -3)],
    )


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    quantized_df = make_df(spark, "embedding array<float>", zip(embeddings)).select(
        quantize_vector("embedding")
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
        None,
    ]
