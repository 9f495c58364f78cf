"""Access to a directory of archived marketplace tables and the layers derived from them."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallmark.functions.times import utc_literal
from stallmark.operators.sizes import materialize_if_large
from stallmark.plans import gold, silver
from stallmark.schemas import ARCHIVE_TABLES
from stallmark.serving.summary import current_summary
from stallmark.sources.feeds import Feeds, from_archive
from stallmark.sources.files import file_stream


@dataclass(frozen=True)
class Dataset:
    """Reads `feed_<name>.parquet`, `serving_rows.parquet` and `stage_lines.parquet` from one folder.

    Each may be a file or a folder of files. It is opened on first use, so the folder needs to hold only the
    tables that a query reads.
    """

    spark: SparkSession
    folder: str
    cutoff: str | datetime | None = None

    def as_of(self, cutoff: str | datetime) -> "Dataset":
        """Return a point-in-time view with only the feed rows ingested before `cutoff`."""
        return replace(self, cutoff=cutoff)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(ARCHIVE_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def table_stream(self, name: str, **options) -> DataFrame:
        """Read a table as a file stream. Options such as `maxBytesPerTrigger` are passed to the file source."""
        # The braces turn the path into a glob; otherwise the source would reject a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return file_stream(self.spark, ARCHIVE_TABLES[name], **options).parquet(pattern)

    def feed(self, name: str) -> DataFrame:
        """Read a feed with the bronze schema."""
        return self._until_cutoff(from_archive(self.table(f"feed_{name}")))

    def feed_stream(self, name: str, **options) -> DataFrame:
        """Read a feed as a stream with the bronze schema."""
        return self._until_cutoff(
            from_archive(self.table_stream(f"feed_{name}", **options))
        )

    def _until_cutoff(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(col("_ingested_at") < utc_literal(self.cutoff))
            if self.cutoff
            else df
        )

    @cached_property
    def feeds(self) -> Feeds:
        return Feeds.of(self.feed)

    @cached_property
    def sellers(self) -> DataFrame:
        return self.feed("sellers")

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned orders, deduplicated to one row per order."""
        return silver.clean_orders(self.feed("orders"))

    def shared_orders(self, *columns: str) -> DataFrame:
        """Select columns from `orders`, or the derived `month`, and materialize the result for reuse if large."""
        return materialize_if_large(
            silver.with_month(self.orders).select("order_id", *columns)
        )

    @cached_property
    def lines(self) -> DataFrame:
        """All parsed order lines, including orphans."""
        return silver.parse_lines(self.feed("order_items"))

    @cached_property
    def checked_lines(self) -> DataFrame:
        """`lines` with a `listed` flag indicating whether the seller is in the seller master."""
        return silver.flag_listed_sellers(self.lines, self.sellers)

    @cached_property
    def items(self) -> DataFrame:
        return silver.filter_valid_lines(self.checked_lines)

    @cached_property
    def rejects(self) -> DataFrame:
        return silver.filter_orphan_lines(self.checked_lines)

    @cached_property
    def reviews(self) -> DataFrame:
        return silver.clean_reviews(self.feed("order_reviews"))

    @cached_property
    def scored_orders(self) -> DataFrame:
        """The order columns required by the scorecard."""
        return self.shared_orders("seller_id", "month", "late")

    @cached_property
    def scorecard(self) -> DataFrame:
        return gold.scorecard(
            self.scored_orders, self.sellers, self.lines, self.reviews
        )

    @cached_property
    def revenues(self) -> DataFrame:
        """The scorecard without review scores. Avoids reading reviews."""
        return gold.scorecard(self.scored_orders, self.sellers, self.lines).drop(
            "avg_review_score"
        )

    @cached_property
    def lateness(self) -> DataFrame:
        """The scorecard's order counts and states. Avoids reading order lines and reviews."""
        return gold.scorecard(self.orders, self.sellers).drop(
            "revenue", "avg_review_score"
        )

    @cached_property
    def serving_rows(self) -> DataFrame:
        return self.table("serving_rows")

    @cached_property
    def summary(self) -> DataFrame:
        """The current metrics for each seller-month in the serving table."""
        return current_summary(self.serving_rows)

    @cached_property
    def stage_lines(self) -> DataFrame:
        return self.table("stage_lines")
