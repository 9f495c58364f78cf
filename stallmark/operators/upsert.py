"""Upsert for table formats that do not support MERGE."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, struct, when

from stallmark.operators.rows import union_by_name


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Collection[str],
) -> DataFrame:
    """Merge `source` into `target` and return the result with an `action` column. No rows are deleted.

    * `updated`: the key is on both sides. `update_cols` are taken from the source, even when null.
    * `inserted`: the row is only in the source.
    * `kept`: the row is only in the target.

    Each side must have at most one row per fully non-null key. Rows with a null in the key never match, so
    they bypass the join, where they would all be shuffled to one task.
    """
    keys = list(keys)
    value_cols = [name for name in target.columns if name not in (*keys, "action")]
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.filter(~has_null_key).select(*keys, struct(*value_cols).alias(name))

    def select_null_key_rows(df: DataFrame, action: str) -> DataFrame:
        return df.filter(has_null_key).select(
            *keys, *value_cols, lit(action).alias("action")
        )

    prefer_source = coalesce("_source", "_target")
    prefer_target = coalesce("_target", "_source")
    action = (
        when(isnull("_source"), "kept")
        .when(isnull("_target"), "inserted")
        .otherwise("updated")
    )
    joined = prepare_join_side(target, "_target").join(
        prepare_join_side(source, "_source"), keys, "full"
    )
    merged_cols = [
        (prefer_source if name in update_cols else prefer_target)[name].alias(name)
        for name in value_cols
    ]
    merged = joined.select(*keys, *merged_cols, action.alias("action"))
    result = union_by_name(
        [
            merged,
            select_null_key_rows(target, "kept"),
            select_null_key_rows(source, "inserted"),
        ]
    )
    return result.select(*target.drop("action").columns, "action")
