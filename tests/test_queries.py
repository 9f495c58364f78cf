"""Test every query against its reference SQL on the sample archive, and on edge cases with large-cluster plans."""

import re

import pytest
from pyspark.sql import DataFrame

from stallmark import sql_twins
from stallmark.registry import QUERIES
from tests.compare import assert_matches_sql
from tests.parallel import precompute_in_parallel

REFERENCE_SQL = sql_twins.load()

# These queries round to six decimal places, so two correct sums can differ in the last digit.
ROUNDED_QUERIES = {
    "late_review_correlation",
    "review_delay_regression",
    "seller_revenue_forecast",
}

# Expected row counts for queries that return rows even when the archive is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "layer_row_counts": 10,
    "null_audit": 4,
    "dedupe_audit": 1,
    "quarantine_audit": 1,
    "revenue_reconciliation": 1,
    "cast_failure_report": 9,
    "broken_reference_report": 5,
    "implausible_value_report": 8,
    "approx_feed_profile": 21,
    "approx_delivery_percentiles": 1,
    "generate_test_feeds": 4,
}


@pytest.fixture(scope="module")
def compared_with_twin(request, spark, cluster, sample_archive, odd_archive):
    def run_and_compare(name: str, archive: str) -> DataFrame:
        session, folder = (
            (spark, sample_archive) if archive == "sample" else (cluster, odd_archive)
        )
        result = QUERIES[name](session, folder)
        assert_matches_sql(
            result,
            REFERENCE_SQL[name],
            folder,
            1.1e-6 if name in ROUNDED_QUERIES else 1e-9,
        )
        return result

    yield from precompute_in_parallel(request, run_and_compare)


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, empty_archive):
    yield from precompute_in_parallel(
        request, lambda name: len(QUERIES[name](spark, empty_archive).collect())
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(rows_from_nothing, name):
    assert rows_from_nothing(name=name) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
