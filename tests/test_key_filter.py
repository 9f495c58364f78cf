"""Verify that shuffling only duplicate keys gives the same rows as a full shuffle, regardless of filter saturation."""

import pytest
from pyspark.sql.functions import desc

from stallmark.operators.key_filter import MAX_FILTER_BLOCKS, deduplicate_mostly_unique
from tests.compare import assert_same_rows
from tests.tables import make_df


@pytest.mark.parametrize("most_cells", [1, 5, MAX_FILTER_BLOCKS])
@pytest.mark.parametrize(
    "repeats", [[], [None, None, "", *(f"K{i}" for i in range(0, 500, 7))]]
)
def test_deduplication_keeps_top_ranked_row_per_key(cluster, most_cells, repeats):
    keys = [None, "", *(f"K{i}" for i in range(500)), *repeats]
    rows = [(key, version) for version, key in enumerate(keys)]
    deduplicated_df = deduplicate_mostly_unique(
        make_df(cluster, "id string, count int", rows),
        "id",
        [desc("count")],
        most_cells,
    )
    assert_same_rows(deduplicated_df, list(dict(rows).items()))
