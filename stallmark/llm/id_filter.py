"""Pre-filter joins on `doc_id` to avoid shuffling texts that cannot match.

The other side's ids are loaded into the Bloom filter from `key_filter`, which is applied before the exact join.
Exceeding the filter's capacity shuffles more texts but does not change the result.
"""

from pyspark.sql import DataFrame

from stallmark.operators.key_filter import MAX_FILTER_BLOCKS, split_by_keys
from stallmark.sources.scratch import materialize


def split_by_ids(
    docs: DataFrame, ids: DataFrame, max_blocks: int = MAX_FILTER_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `ids` and all other rows. Both keep every column, whatever its name.

    `ids` is read more than once, so it should be materialized.
    """
    return split_by_keys(docs, ids, "bigint(doc_id)", max_blocks)


def exclude_ids(
    docs: DataFrame, ids: DataFrame, max_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids`.

    The Bloom filter's false positives are found by an anti join on ids alone, and a second filter recovers just
    those rows, so the excluded texts are not shuffled either.
    """
    candidates, unmatched = split_by_ids(docs, ids, max_blocks)
    false_positive_ids = materialize(
        candidates.select("doc_id").join(ids, "doc_id", "left_anti")
    )
    recovered, _ = split_by_ids(candidates, false_positive_ids, max_blocks)
    return unmatched.union(
        recovered.join(
            false_positive_ids,
            recovered["doc_id"].eqNullSafe(false_positive_ids["doc_id"]),
            "left_semi",
        )
    )
