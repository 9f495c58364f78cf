"""Id range filters for data skipping.

Ids are assigned in increasing order, so a batch's ids fall into a few narrow ranges. A filter on these ranges is
pushed down to the scan, which uses min/max statistics to skip files and pages of a table sorted by id.
Unordered ids produce wide ranges, in which case nothing is skipped but the result is still correct.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from stallmark.operators.rows import top_n_per_group

# A longer filter would make the scan's generated code too large for the JVM to compile.
MAX_RANGES = 32

# Ids are grouped by prefix, ignoring this many trailing characters. The finest grouping within MAX_GROUPS is used.
IGNORED_SUFFIX_LENGTHS = [2, 4, 6, 9]
MIN_PREFIX_LENGTH = 3
MAX_GROUPS = 500


def _extract_number(text: str) -> int:
    return int(re.sub("[^0-9]", "", text)[:40] or 0)


def _merge_ranges(ranges: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Merge sorted ranges into at most `MAX_RANGES` covering ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda i: -abs(
            _extract_number(ranges[i][0]) - _extract_number(ranges[i - 1][1])
        ),
    )
    split_points = sorted(indices_by_gap[: MAX_RANGES - 1])
    chunks = [
        ranges[start:end]
        for start, end in zip([0, *split_points], [*split_points, len(ranges)])
    ]
    return [
        (chunk[0][0], max(max_id for _, max_id in chunk)) for chunk in chunks if chunk
    ]


def build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a predicate matching every id in the string column `id_col`, including null, with few false positives."""
    exploded_ids = df.selectExpr(
        f"{id_col} AS id", f"explode(array{tuple(IGNORED_SUFFIX_LENGTHS)}) AS ignored"
    )
    prefix = expr(f"left(id, greatest(length(id) - ignored, {MIN_PREFIX_LENGTH}))")
    prefix_ranges = exploded_ids.groupBy("ignored", prefix).agg(
        F.min("id"), F.max("id")
    )
    groupings: dict[int, list] = {
        suffix_length: [] for suffix_length in IGNORED_SUFFIX_LENGTHS
    }
    for suffix_length, _, min_id, max_id, _ in top_n_per_group(
        prefix_ranges, ["ignored"], ["min(id)"], MAX_GROUPS + 1
    ).collect():
        groupings[suffix_length].append((min_id, max_id))
    finest = next(
        (grouping for grouping in groupings.values() if len(grouping) <= MAX_GROUPS),
        None,
    )
    if finest is None:
        return lit(True)
    ranges = _merge_ranges(sorted(bounds for bounds in finest if bounds[0] is not None))
    null_filter = isnull(id_col) if (None, None) in finest else lit(False)
    return reduce(or_, (col(id_col).between(*bounds) for bounds in ranges), null_filter)
