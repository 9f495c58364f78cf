"""Synthetic marketplace feed generator.

Orders are generated in blocks of 6,000. Each block covers the first half of 2025 and has the same defects: 120
duplicate orders, 300 undelivered orders, 90 lines with an unknown seller and 200 lines with an invalid price.
Late delivery rates increase with seller ID, and the rate triples for every fourth seller from April onward.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    split_part,
    when,
)

from stallmark.functions.text import padded_id
from stallmark.generator.draws import (
    inject_duplicates,
    inject_value,
    standard_normal,
    uniform_int,
)
from stallmark.operators.rows import union_by_name
from stallmark.plans.silver import LEGACY_SELLER_COUNT
from stallmark.session import run_concurrently
from stallmark.sources.csv_files import write_csv

# Each block's orders are distributed evenly over 150 of the 181 days starting at FIRST_DAY.
ORDERS_PER_BLOCK = 6000
FIRST_DAY = date(2025, 1, 1)
DAYS = 181
TRADING_DAYS = 150

# Inclusive ranges of offsets within a block where each defect is injected.
DUPLICATE_RANGE = (1000, 1119)
ORPHAN_RANGE = (3000, 3089)
INVALID_PRICE_RANGE = (4000, 4199)
UNDELIVERED_RANGE = (5700, 5999)
INVALID_PRICE = "NA"

# Offsets in days from the purchase date. Delivery takes up to three days longer than its minimum.
PROMISED_DAYS = 7
PUNCTUAL_DAYS = 2
LATE_DAYS = 8
EXTRA_DAYS = 3
REVIEW_DAYS = 12

# Late delivery probability: the first seller's baseline, the increase up to the last seller, and escalation settings.
LEAST_CHANCE, CHANCE_SPREAD = 0.02, 0.33
ESCALATES_FROM = date(2025, 4, 1)
ESCALATING_EVERY = 4
ESCALATION = 3
GREATEST_CHANCE = 0.9

# Cardinalities and value distributions.
STATES = ("KA", "MH", "TN", "DL", "WB", "GJ", "TG", "KL")
CUSTOMERS = 4000
PRODUCTS = 800
MOST_LINES = 4
MOST_UNITS = 3
LOG_PRICE_MEAN, LOG_PRICE_DEVIATION = 4.79, 0.5
FREIGHT_CENTS = range(1500, 5500)

# A separate salt per field keeps the random values independent of each other.
SALTS = {
    "customer": 1,
    "late": 2,
    "transit": 3,
    "product": 4,
    "quantity": 5,
    "freight": 6,
    "score": 7,
    "price": 42,
}

# Keeps the largest feed file at about 200 MB.
ORDERS_PER_TASK = 2_000_000


def _in_block_range(bounds: tuple[int, int]) -> Column:
    return (col("id") % ORDERS_PER_BLOCK).between(*bounds)


def _days_after_purchase(days: Column | int) -> Column:
    return date_add("purchased", days).cast("timestamp_ntz")


@dataclass(frozen=True)
class SyntheticMarketplace:
    """Generates four mutually consistent feeds. Each row depends only on its index, so no shuffle is needed."""

    spark: SparkSession
    order_count: int = ORDERS_PER_BLOCK
    seller_count: int = LEGACY_SELLER_COUNT
    partitions: int | None = None

    @classmethod
    def of_at_least(
        cls, spark: SparkSession, min_orders: int, **options
    ) -> "SyntheticMarketplace":
        """Create a marketplace with `min_orders` rounded up to a whole number of blocks."""
        return cls(
            spark, -(-min_orders // ORDERS_PER_BLOCK) * ORDERS_PER_BLOCK, **options
        )

    @property
    def unknown_seller(self) -> str:
        """A sentinel ID of all nines that is not in the seller master."""
        return "S" + "9" * max(3, len(str(self.seller_count + 1)))

    def sellers(self) -> DataFrame:
        hub_index = (col("id") % len(STATES)).cast("int")
        return self.spark.range(self.seller_count).select(
            padded_id("S", col("id") + 1, 3).alias("seller_id"),
            lit(list(STATES))[hub_index].alias("seller_state"),
            padded_id("Hub", hub_index + 1, 2).alias("seller_city"),
        )

    def _purchases(self) -> DataFrame:
        """Generate the columns shared by the three event feeds: order ID, seller, purchase date and late flag."""
        order_index = col("id")
        seller_index = order_index % self.seller_count
        trading_day = floor(
            order_index % ORDERS_PER_BLOCK / (ORDERS_PER_BLOCK // TRADING_DAYS)
        )
        purchase_date = date_add(
            lit(FIRST_DAY), floor(trading_day * DAYS / TRADING_DAYS).cast("int")
        )
        base_per_mille = rint(
            1000
            * (
                LEAST_CHANCE
                + CHANCE_SPREAD * seller_index / max(self.seller_count - 1, 1)
            )
        )
        is_escalated = (purchase_date >= ESCALATES_FROM) & (
            seller_index % ESCALATING_EVERY == 0
        )
        late_per_mille = when(
            is_escalated,
            least(base_per_mille * ESCALATION, lit(1000 * GREATEST_CHANCE)),
        ).otherwise(base_per_mille)
        default_partitions = max(
            self.order_count // ORDERS_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return self.spark.range(
            0, self.order_count, 1, self.partitions or default_partitions
        ).select(
            "id",
            padded_id("O", order_index, 6).alias("order_id"),
            padded_id("S", seller_index + 1, 3).alias("seller_id"),
            purchase_date.alias("purchased"),
            (uniform_int(1000, SALTS["late"], "id") < late_per_mille).alias(
                "runs_late"
            ),
        )

    def orders(self) -> DataFrame:
        """Generate orders with the legacy schema, where the seller must be derived from the order number."""
        min_days = when(col("runs_late"), LATE_DAYS).otherwise(PUNCTUAL_DAYS)
        transit_days = min_days + uniform_int(EXTRA_DAYS + 1, SALTS["transit"], "id")
        return inject_duplicates(
            self._purchases(), _in_block_range(DUPLICATE_RANGE)
        ).select(
            "order_id",
            padded_id("C", uniform_int(CUSTOMERS, SALTS["customer"], "id"), 5).alias(
                "customer_id"
            ),
            when(_in_block_range(UNDELIVERED_RANGE), "shipped")
            .otherwise("delivered")
            .alias("order_status"),
            _days_after_purchase(0).alias("order_purchase_ts"),
            _days_after_purchase(PROMISED_DAYS).alias("estimated_delivery_at"),
            when(
                ~_in_block_range(UNDELIVERED_RANGE), _days_after_purchase(transit_days)
            ).alias("delivered_at"),
        )

    def order_items(self) -> DataFrame:
        line_key = ("id", "item_no")
        item_numbers = sequence(lit(1), (col("id") % MOST_LINES + 1).cast("int"))
        price = exp(
            LOG_PRICE_MEAN
            + LOG_PRICE_DEVIATION * standard_normal(SALTS["price"], *line_key)
        )
        freight_cents = FREIGHT_CENTS.start + uniform_int(
            len(FREIGHT_CENTS), SALTS["freight"], *line_key
        )
        random_columns = {
            "product_id": padded_id(
                "PR", uniform_int(PRODUCTS, SALTS["product"], *line_key), 4
            ),
            "quantity": uniform_int(MOST_UNITS, SALTS["quantity"], *line_key) + 1,
            "unit_price": (rint(price * 100) / 100).cast("string"),
            "freight_value": freight_cents / 100,
        }
        lines_df = (
            self._purchases()
            .withColumn("item_no", explode(item_numbers))
            .withColumns(random_columns)
        )
        is_first_line = col("item_no") == 1
        lines_df = inject_value(
            lines_df,
            "seller_id",
            self.unknown_seller,
            is_first_line & _in_block_range(ORPHAN_RANGE),
        )
        lines_df = inject_value(
            lines_df,
            "unit_price",
            INVALID_PRICE,
            is_first_line & _in_block_range(INVALID_PRICE_RANGE),
        )
        return lines_df.select("order_id", "item_no", "seller_id", *random_columns)

    def order_reviews(self) -> DataFrame:
        """Generate one review per order. Late orders score one point lower, with a minimum of 1."""
        score = uniform_int(5, SALTS["score"], "id") + 1 - col("runs_late").cast("int")
        return self._purchases().select(
            padded_id("RV", col("id"), 6).alias("review_id"),
            "order_id",
            greatest(score, lit(1)).alias("review_score"),
            _days_after_purchase(REVIEW_DAYS).alias("review_ts"),
        )

    def feeds(self) -> dict[str, DataFrame]:
        return {
            "sellers": self.sellers(),
            "orders": self.orders(),
            "order_items": self.order_items(),
            "order_reviews": self.order_reviews(),
        }

    def write(self, output_dir: str) -> DataFrame:
        """Overwrite `<output_dir>/<feed>` as CSV with headers, and return row and defect counts from the files."""
        feeds = self.feeds()
        run_concurrently(
            self.spark,
            [
                partial(write_csv, df, f"{output_dir}/{feed}")
                for feed, df in feeds.items()
            ],
        )
        return union_by_name(
            self._census(feed, f"{output_dir}/{feed}", df.columns)
            for feed, df in feeds.items()
        )

    def _census(self, feed: str, feed_dir: str, columns: list[str]) -> DataFrame:
        """Count rows and defects. Generated values never need quoting, so lines are compared without CSV parsing."""

        def count_matching_rows(column: str, value: str) -> Column:
            if column not in columns:
                return lit(0)
            field = split_part("value", lit(","), lit(columns.index(column) + 1))
            return F.sum(when(field == value, col("count")))

        records_df = self.spark.read.text(feed_dir).filter(
            col("value") != ",".join(columns)
        )
        record_counts_df = records_df.groupBy("value").count()
        totals_df = record_counts_df.select(
            lit(feed).alias("feed"),
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_matching_rows("seller_id", self.unknown_seller).alias("orphan_rows"),
            count_matching_rows("unit_price", INVALID_PRICE).alias("unpriced_rows"),
        )
        return totals_df.fillna(0)
