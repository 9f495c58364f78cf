"""Column names and types shared by every layer. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Source columns of each feed in file order, with their types after cleaning.
FEED_COLUMNS = {
    "sellers": {"seller_id": TEXT, "seller_state": TEXT, "seller_city": TEXT},
    "orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_ts": TIMESTAMP,
        "estimated_delivery_at": TIMESTAMP,
        "delivered_at": TIMESTAMP,
        "seller_id": TEXT,
    },
    "order_items": {
        "order_id": TEXT,
        "item_no": IntegerType(),
        "seller_id": TEXT,
        "product_id": TEXT,
        "quantity": IntegerType(),
        "unit_price": DoubleType(),
        "freight_value": DoubleType(),
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": IntegerType(),
        "review_ts": TIMESTAMP,
    },
}

# Natural key of each feed. The source systems do not enforce uniqueness.
FEED_KEYS = {
    "sellers": ["seller_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "item_no"],
    "order_reviews": ["review_id"],
}

# Source file and ingestion time of a feed row. Persisted bronze tables add a hash of the row's values.
INGESTION_COLUMNS = {"_source_file": TEXT, "_ingested_at": TIMESTAMP}
PROVENANCE_COLUMNS = [*INGESTION_COLUMNS, "_row_hash"]

SELLER_MONTH = ["seller_id", "month"]
MEASURES = ["orders", "revenue", "late_orders", "late_rate", "avg_review_score"]

# Scorecard columns as they are exported, loaded and served.
EXPORT_COLUMNS = {
    "seller_id": TEXT,
    "seller_state": TEXT,
    "month": DATE,
    "orders": COUNT,
    "revenue": DecimalType(12, 2),
    "late_orders": COUNT,
    "late_rate": DoubleType(),
    "avg_review_score": DoubleType(),
}

# Disable dictionary encoding for these columns: Parquet would spend much of a write on dictionaries it then discards.
HIGH_CARDINALITY_COLUMNS = [
    "order_id",
    "review_id",
    "customer_id",
    "product_id",
    "unit_price",
    "_row_hash",
]
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": False for name in HIGH_CARDINALITY_COLUMNS
}


def struct_of(**columns) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(names, **extra_columns) -> StructType:
    """Build a schema of string columns, followed by `extra_columns`."""
    return struct_of(**dict.fromkeys(names, TEXT), **extra_columns)


# Table schemas of an archive folder. Feed tables store raw strings, plus the source file and arrival time.
ARCHIVE_TABLES = {
    **{
        f"feed_{feed}": text_schema(columns, file_name=TEXT, arrived_at=TIMESTAMP)
        for feed, columns in FEED_COLUMNS.items()
    },
    "serving_rows": struct_of(
        row_id=LongType(), **EXPORT_COLUMNS, file_name=TEXT, loaded_at=TIMESTAMP
    ),
    "stage_lines": struct_of(
        file_name=TEXT, line_no=LongType(), line_text=TEXT, staged_at=TIMESTAMP
    ),
}

GOLD_SCHEMA = struct_of(**{**EXPORT_COLUMNS, "revenue": DoubleType()})
