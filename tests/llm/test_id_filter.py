"""Test that the ID filter never loses rows, even when saturated."""

import pytest

from stallmark.llm.id_filter import MAX_FILTER_BLOCKS, split_by_ids, exclude_ids


def ids_of(rows) -> list[int]:
    return sorted(row.doc_id for row in rows.collect())


@pytest.mark.parametrize("most_cells", [1, 20, MAX_FILTER_BLOCKS])
def test_split_preserves_all_rows_and_has_no_false_negatives(cluster, most_cells):
    docs = cluster.range(-1000, 1000).selectExpr("int(id) AS doc_id")
    candidates, unmatched = map(
        ids_of,
        split_by_ids(docs, cluster.range(-1000, 1000, 5).toDF("doc_id"), most_cells),
    )
    assert sorted(candidates + unmatched) == list(range(-1000, 1000))
    assert set(candidates) >= set(range(-1000, 1000, 5))
    assert most_cells < MAX_FILTER_BLOCKS or len(candidates) < 440


@pytest.mark.parametrize("most_cells", [1, 20, MAX_FILTER_BLOCKS])
def test_exclude_ids_is_exact_with_nulls_duplicates_and_conflicting_columns(
    cluster, most_cells
):
    rows = [("a", doc_id, 1, None, "b") for doc_id in [None, 1, 5, *range(2000)]]
    docs = cluster.createDataFrame(
        rows, "cell string, doc_id long, mask int, bits string, row string"
    )
    result = exclude_ids(docs, cluster.range(0, 3000, 5).toDF("doc_id"), most_cells)
    assert result.dtypes == docs.dtypes
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        (r for r in rows if r[1] is None or r[1] % 5), key=str
    )


def test_exclude_ids_handles_empty_inputs(cluster):
    docs = cluster.range(10).toDF("doc_id")
    assert ids_of(exclude_ids(docs, cluster.range(0).toDF("doc_id"))) == list(range(10))
    assert exclude_ids(cluster.range(0).toDF("doc_id"), docs).isEmpty()
