"""Row count audits across layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    unhex,
)

from stallmark.operators.rows import keep_first, union_by_name
from stallmark.plans.silver import (
    deduplicate_orders,
    build_seller_dimension,
    version_order,
    with_month,
)
from stallmark.schemas import FEED_COLUMNS, SELLER_MONTH
from stallmark.serving.summary import HAS_KEY, change_order


def row_counts(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Count the rows in each table, without scanning those in `known_counts`. The layer is the table name's prefix."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        if known_counts and name in known_counts:
            return df.sparkSession.range(0, 1, 1, 1).select(
                lit(known_counts[name]).cast("long").alias("row_count")
            )
        return df.select(count("*").alias("row_count"))

    return union_by_name(
        count_rows(name, df).select(
            lit(name.partition("_")[0]).alias("layer"),
            lit(name).alias("table_name"),
            "row_count",
        )
        for name, df in tables.items()
    )


def null_counts(
    stages: Mapping[str, tuple[DataFrame, str]],
    extra_aggs: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Count the rows and nulls for each stage, given as a (DataFrame, column name) pair.

    A stage's `extra_aggs` are computed in the same pass and are null for the other stages.
    """
    return union_by_name(
        df.select(
            lit(stage).alias("stage"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            *(extra_aggs or {}).get(stage, []),
        )
        for stage, (df, column) in stages.items()
    )


def non_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and non-null count for every column of every table."""

    def count_non_nulls(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count(column).alias("filled_count"),
            )
            for column in df.columns
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_by_name(count_non_nulls(name, df) for name, df in tables.items())


def file_fingerprints(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize row counts and row hashes per source file, to detect duplicate or truncated files."""
    row_hashes = union_by_name(
        df.select(
            lit(feed).alias("feed"), col("_source_file").alias("file_name"), "_row_hash"
        )
        for feed, df in bronze.items()
    )
    hash_counts = row_hashes.groupBy(
        "feed", "file_name", unhex("_row_hash").alias("digest")
    ).count()
    return hash_counts.groupBy("feed", "file_name").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_hashes"),
        expr("lower(hex(min(digest))) AS min_hash"),
        expr("lower(hex(max(digest))) AS max_hash"),
    )


def dedupe_audit(orders: DataFrame) -> DataFrame:
    """Count dropped bronze order rows, split into exact duplicates of the retained row and other versions."""
    variants = orders.groupBy(*FEED_COLUMNS["orders"]).agg(
        count("*").alias("copies"), F.max("_ingested_at").alias("_ingested_at")
    )
    latest = keep_first(
        variants.withColumn("_source_file", lit("")), ["order_id"], version_order()
    )
    counts = union_by_name(
        [
            orders.selectExpr("count(*) AS total"),
            latest.selectExpr("count(*) AS kept", "sum(copies) AS same"),
        ]
    )
    return counts.fillna(0).selectExpr(
        "sum(total) AS rows_before",
        "sum(kept) AS rows_after",
        "sum(total - kept) AS rows_dropped",
        "sum(same - kept) AS dropped_identical",
        "sum(total - same) AS dropped_different",
    )


def quarantine_audit(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Check that every line is either kept or quarantined. Lines are aggregated by seller before the join."""
    per_seller = (
        lines.groupBy("seller_id")
        .count()
        .join(build_seller_dimension(sellers), "seller_id", "left")
    )
    conditions = {
        "lines_in": "true",
        "lines_kept": "listed_at IS NOT NULL",
        "lines_rejected": "listed_at IS NULL",
        "rejected_null_seller": "seller_id IS NULL",
    }
    sums = [
        f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}"
        for name, condition in conditions.items()
    ]
    counts = per_seller.selectExpr(*sums)
    return counts.withColumn("balanced", expr("lines_in = lines_kept + lines_rejected"))


def line_row_counts(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute `row_counts` for the three order line tables in a single pass."""
    return quarantine_audit(lines, sellers).selectExpr(
        """stack(3, 'bronze', 'bronze_order_items', lines_in,
                    'silver', 'silver_items', lines_kept,
                    'silver', 'silver_rejects', lines_rejected) AS (layer, table_name, row_count)"""
    )


def order_row_counts(orders: DataFrame) -> DataFrame:
    """Compute `row_counts` for the silver orders and the scorecard in a single pass."""
    totals = (
        with_month(orders)
        .groupBy(*SELLER_MONTH)
        .count()
        .selectExpr("sum(count) AS orders", "count(*) AS keys")
    )
    return totals.selectExpr(
        """stack(2, 'silver', 'silver_orders', coalesce(orders, 0),
                    'gold', 'gold_seller_month', keys) AS (layer, table_name, row_count)"""
    )


def money_null_counts(accounts: DataFrame) -> DataFrame:
    """Compute `null_counts` from `line_accounts` for prices before and after quarantine, and for scorecard revenue."""
    totals = accounts.selectExpr(
        "sum(lines) AS typed",
        "sum(unpriced_lines) AS typed_nulls",
        "sum(if(listed, lines, 0)) AS kept",
        "sum(if(listed, unpriced_lines, 0)) AS kept_nulls",
        "count_if(has_orders) AS scored",
        "count_if(has_orders AND revenue IS NULL) AS scored_nulls",
    )
    return totals.fillna(0).selectExpr(
        """stack(3, 'typed_items', 'unit_price', typed, typed_nulls,
                    'silver_items', 'unit_price', kept, kept_nulls,
                    'gold_seller_month', 'revenue', scored, scored_nulls
           ) AS (stage, column_name, row_count, null_count)"""
    )


def volume_profile(scorecard: DataFrame) -> DataFrame:
    """Return the minimum and maximum order count across sellers for each month, to detect gaps and spikes."""
    min_max_aggs = [
        F.min("orders").alias("min_orders"),
        F.max("orders").alias("max_orders"),
    ]
    return (
        scorecard.groupBy("month")
        .agg(count("*").alias("seller_rows"), *min_max_aggs)
        .orderBy("month")
    )


def file_lineage(orders: DataFrame, flagged_lines: DataFrame) -> DataFrame:
    """Count the bronze rows kept, superseded or quarantined for each order file and line file."""
    file_name = col("_source_file").alias("file_name")
    arrival_aggs = [
        F.max("_ingested_at").alias("arrived_at"),
        count("*").alias("rows_in"),
    ]
    deduped_counts = (
        deduplicate_orders(orders).groupBy(file_name).agg(count("*").alias("rows_kept"))
    )
    order_files = (
        orders.groupBy(file_name)
        .agg(*arrival_aggs)
        .join(deduped_counts, "file_name", "left")
        .fillna(0)
    )
    line_files = flagged_lines.groupBy(file_name).agg(
        *arrival_aggs, count_if("listed").alias("rows_kept")
    )
    file_stats = [
        order_files.selectExpr(
            "'orders' AS feed", "*", "rows_in - rows_kept AS rows_superseded"
        ),
        line_files.selectExpr(
            "'order_items' AS feed", "*", "rows_in - rows_kept AS rows_quarantined"
        ),
    ]
    return union_by_name(file_stats).fillna(0)


def double_count_audit(serving_rows: DataFrame) -> DataFrame:
    """Compare monthly totals over the append-only serving table with deduplicated totals, to expose double counting."""
    latest = max_by(
        struct("orders", "revenue"), struct(*change_order(serving_rows))
    ).alias("last")
    seller_months = (
        serving_rows.filter(HAS_KEY)
        .groupBy(*SELLER_MONTH)
        .agg(
            count("*").alias("rows"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            latest,
        )
    )
    revenue_type = seller_months.schema["revenue"].dataType
    return seller_months.groupBy("month").agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("sellers"),
        count_if(col("rows") > 1).alias("repeated_sellers"),
        F.sum("orders").alias("stored_orders"),
        F.sum("last.orders").alias("current_orders"),
        F.sum("revenue").cast(revenue_type).alias("stored_revenue"),
        F.sum("last.revenue").alias("current_revenue"),
    )
