"""Quarantine for batches of order lines: routed on arrival, and released once their seller is in the master."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, isnull, lit, when

from stallmark.operators.joins import lookup_join
from stallmark.plans.silver import (
    filter_valid_lines,
    flag_listed_sellers,
    filter_orphan_lines,
    build_seller_dimension,
)
from stallmark.schemas import FEED_COLUMNS, INGESTION_COLUMNS, TEXT, struct_of
from stallmark.session import run_concurrently
from stallmark.sources.catalog import BATCH, Namespace, Table
from stallmark.sources.scratch import Scratch

LINE_COLUMNS = {**FEED_COLUMNS["order_items"], **INGESTION_COLUMNS}
RELEASED_SUFFIX = "+released"


def _with_listing_time(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add `listed_at`, the time each line's seller was first listed, or null for orphan lines."""
    return lookup_join(
        lines,
        build_seller_dimension(sellers).drop("seller_state"),
        ["seller_id"],
        "left",
    )


@dataclass(frozen=True)
class LineStore:
    """The tables of valid and quarantined order lines. Each line is stored once across the two."""

    items: Table
    rejects: Table

    @classmethod
    def of(cls, namespace: Namespace) -> "LineStore":
        table = partial(namespace.table, sorted_by=("order_id",))
        items = table("silver_items", BATCH)
        rejects = table("silver_rejects", BATCH)
        return cls(
            items.ensure(struct_of(**LINE_COLUMNS, _batch=TEXT)),
            rejects.ensure(struct_of(**LINE_COLUMNS, reason=TEXT, _batch=TEXT)),
        )

    def lines(self, batches: list[str] | None = None) -> DataFrame:
        """Return the lines from both tables, optionally limited to the given batches."""
        return self.items.read(batches).unionByName(
            self.rejects.read(batches).drop("reason")
        )

    def route(self, lines: DataFrame, sellers: DataFrame, batch: str) -> None:
        """Validate a batch of typed lines against the seller master and write it idempotently."""
        with Scratch(self.items.spark) as scratch:
            self._add(flag_listed_sellers(lines, sellers, scratch.store), batch)

    def route_as_on_arrival(
        self, lines: DataFrame, sellers: DataFrame, batch: str
    ) -> None:
        """Backfill historical lines, validating each against the seller master as of its ingestion time."""
        listed_on_arrival = expr("coalesce(listed_at <= _ingested_at, false)")
        self._add(
            _with_listing_time(lines, sellers).withColumn("listed", listed_on_arrival),
            batch,
        )

    def _add(self, flagged_lines: DataFrame, batch: str) -> None:
        write_items = partial(
            self.items.add_batch, filter_valid_lines(flagged_lines), batch
        )
        write_rejects = partial(
            self.rejects.add_batch, filter_orphan_lines(flagged_lines), batch
        )
        run_concurrently(self.items.spark, [write_items, write_rejects])

    def review(self, sellers: DataFrame) -> DataFrame:
        """Preview `release`: return each quarantined line with the `status` and `released_at` it would get."""
        status = when(isnull("listed_at"), "held").otherwise("released").alias("status")
        quarantined = _with_listing_time(self.rejects.read(), sellers)
        return quarantined.select(
            *LINE_COLUMNS, status, col("listed_at").alias("released_at")
        )

    def release(self, sellers: DataFrame) -> int:
        """Move lines whose seller is now in the master out of quarantine, and return their count.

        Lines are copied before they are deleted. The copy goes to a small partition alongside their original
        batch and replaces any rows there for the same sellers. A failure between the two steps therefore
        loses no data, and a retry creates no duplicates.
        """
        master = sellers.select("seller_id")
        releasable = lookup_join(
            self.rejects.recover().read().drop("reason"),
            master,
            ["seller_id"],
            "left_semi",
        )
        lines_per_batch = dict(releasable.groupBy(BATCH).count().collect())
        released = releasable.withColumn(BATCH, concat(BATCH, lit(RELEASED_SUFFIX)))
        keys = released.select(BATCH, "seller_id").distinct()
        self.items.rewrite(
            [batch + RELEASED_SUFFIX for batch in lines_per_batch],
            lambda existing: lookup_join(
                existing, keys, keys.columns, "left_anti"
            ).unionByName(released),
        )
        self.rejects.rewrite(
            list(lines_per_batch),
            lambda existing: lookup_join(existing, master, ["seller_id"], "left_anti"),
        )
        return sum(lines_per_batch.values())
