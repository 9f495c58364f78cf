"""Incremental storage for silver orders, whose versions may arrive duplicated, late or out of order.

Each batch appends only the latest versions, with a reference to the version each replaces, and rewrites nothing.
Readers use the `silver_orders` view, which selects each order's latest version; `compact_orders` removes the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct
from pyspark.sql.types import BooleanType

from stallmark.functions.times import descending_time_key
from stallmark.operators.id_ranges import build_id_range_filter
from stallmark.operators.joins import null_safe_join
from stallmark.operators.rows import keep_first
from stallmark.plans.silver import (
    VERSION_TIEBREAKERS,
    deduplicate_orders,
    parse_orders,
    with_month,
)
from stallmark.schemas import (
    DATE,
    FEED_COLUMNS,
    INGESTION_COLUMNS,
    TEXT,
    struct_of,
    text_schema,
)
from stallmark.sources.catalog import BATCH, Namespace, Table
from stallmark.sources.scratch import Scratch

ORDERS = "silver_orders"
CLEAN_COLUMNS = {**FEED_COLUMNS["orders"], "late": BooleanType(), **INGESTION_COLUMNS}

# The batch that earlier batches are compacted into. No increment can have this name.
COMPACTED_BATCH = "+folded"

# Stored with each version: the raw strings of the columns that cleaning changes, since they break ties between
# versions; and the replaced version's batch, along with the values it contributed to the scorecard.
RAW_SCHEMA = text_schema(
    ["order_purchase_ts", "estimated_delivery_at", "delivered_at", "seller_id"]
)
REPLACED_SCHEMA = struct_of(seller_id=TEXT, month=DATE, late=BooleanType(), _batch=TEXT)
STORED_SCHEMA = struct_of(
    **CLEAN_COLUMNS, month=DATE, _raw=RAW_SCHEMA, _replaced=REPLACED_SCHEMA, _batch=TEXT
)

STORED_TIEBREAKERS = [
    f"_raw.{name}" if name in RAW_SCHEMA.names else name for name in VERSION_TIEBREAKERS
]


def _version_window_sql() -> str:
    """Return a SQL window spec over each order's stored versions, ordered like `_version_sort_key`."""
    tiebreakers = ", ".join(f"{name} NULLS LAST" for name in STORED_TIEBREAKERS)
    return (
        f"PARTITION BY order_id ORDER BY _ingested_at DESC NULLS FIRST, {tiebreakers}"
    )


def version_table(namespace: Namespace) -> Table:
    table = namespace.table(
        "silver_order_versions", BATCH, sorted_by=("order_id",)
    ).ensure(STORED_SCHEMA)
    namespace.ensure_view(ORDERS, table, CLEAN_COLUMNS, _version_window_sql())
    return table


def read_orders(namespace: Namespace) -> DataFrame:
    """Read the stored orders, with the same columns as `clean_orders`."""
    version_table(namespace)
    return namespace.read(ORDERS)


def _version_sort_key() -> Column:
    """Return `version_order` as a single sort key for stored orders. The latest version has the smallest key."""
    tiebreakers = map(F.col, STORED_TIEBREAKERS)
    return struct(
        descending_time_key("_ingested_at"),
        *(part for col in tiebreakers for part in (col.isNull(), col)),
    )


def read_prior_versions(
    namespace: Namespace, order_ids: DataFrame, batch: str, scratch: Scratch
) -> DataFrame:
    """Return each given order's latest version prior to this batch. Only pages near those ids are read."""
    table = version_table(namespace).recover()
    prior = table.read().filter(F.col(BATCH) != batch)
    if set(table.partitions()) <= {batch}:
        return prior.limit(0)
    keys = scratch.store(order_ids.select("order_id").distinct())
    matched = null_safe_join(
        prior.filter(build_id_range_filter(keys, "order_id")),
        keys,
        ["order_id"],
        "left_semi",
    )
    return scratch.store(keep_first(matched, ["order_id"], [_version_sort_key()]))


def write_latest_versions(
    namespace: Namespace, versions: DataFrame, prior: DataFrame, batch: str
) -> None:
    """Deduplicate a batch of bronze order rows and write those that are new or supersede their `prior` version."""
    incoming = with_month(
        parse_orders(
            deduplicate_orders(versions).withColumn("_raw", struct(*RAW_SCHEMA.names))
        )
    )
    existing = prior.select(
        "order_id",
        _version_sort_key().alias("_held"),
        struct(*REPLACED_SCHEMA.names).alias("_replaced"),
    )
    joined = null_safe_join(incoming, existing, ["order_id"], "left")
    version_table(namespace).add_batch(
        joined.filter(isnull("_held") | (_version_sort_key() < F.col("_held"))), batch
    )


def upsert_orders(namespace: Namespace, versions: DataFrame, batch: str) -> None:
    """Upsert bronze order rows into the stored orders. Idempotent and independent of batch order."""
    with Scratch(namespace.spark) as scratch:
        write_latest_versions(
            namespace,
            versions,
            read_prior_versions(namespace, versions, batch, scratch),
            batch,
        )


def compact_orders(namespace: Namespace) -> None:
    """Compact all batches into one containing only the latest versions. All batches must be complete."""

    def keep_latest_versions(versions: DataFrame) -> DataFrame:
        latest = keep_first(
            versions, ["order_id"], [_version_sort_key()]
        ).repartitionByRange("order_id")
        return latest.withColumns(
            {"_replaced": lit(None).cast(REPLACED_SCHEMA), BATCH: lit(COMPACTED_BATCH)}
        )

    table = version_table(namespace)
    table.rewrite({*table.partitions(), COMPACTED_BATCH}, keep_latest_versions)
