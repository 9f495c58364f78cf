"""Utilities for reading a corpus and deduplicating its rows into documents.

Operators that compare or number documents use `doc_id` as the key. They drop rows with a null id and deduplicate
rows that share an id, keeping the one whose text sorts last. Null text is treated as empty.
"""

import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_json,
)

from stallmark.llm.arrays import CHUNK_BYTES
from stallmark.operators.rows import keep_first
from stallmark.operators.sizes import get_shuffle_partitions

# Spark's defaults suit narrow rows. With document text, each of these buffers would take tens of megabytes per task.
TEXT_BUFFER_CONFIG = {
    # Each batch sent to Python, and its results, are copied several times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
    # A scan decodes this many texts into one array, which it grows by doubling.
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    # A vectored read fetches all of a row group's texts at once, and its threads retain an off-heap copy.
    "parquet.hadoop.vectored.io.enabled": False,
    # Larger allocations need contiguous free regions, and the garbage collector grows the heap to find them.
    "parquet.read.allocation.size": 256 << 10,
}

# Low-end estimate of the average word size, including the separator. Only used to size partitions.
BYTES_PER_WORD = 5

# Parquet options for rows of about a megabyte. The defaults would buffer at least a hundred such rows.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def limit_text_buffers(spark: SparkSession) -> None:
    """Configure Spark to read texts and send them to Python in small batches, without overriding explicit settings."""
    for name, value in TEXT_BUFFER_CONFIG.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_col` per non-null key. Only keys are shuffled unless there are duplicates."""
    df = df.filter(isnotnull(key_col))
    if df.groupBy(key_col).agg(count("*").alias("rows")).filter("rows > 1").isEmpty():
        return df
    nested_df = df.select(
        col(key_col).alias("key"),
        col(order_col).alias("value"),
        struct("*").alias("row"),
    )
    return keep_first(
        nested_df, ["key"], [desc_nulls_last("value"), to_json("row")]
    ).select("row.*")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return a non-null `doc_id` and `text` per document, and limit buffer sizes for processing in Python tasks."""
    limit_text_buffers(docs.sparkSession)
    return deduplicate_by_key(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            null_to_empty("text").alias("text"),
        )
    )


def estimate_word_count(texts: DataFrame) -> int:
    """Estimate the total word count from the text size, erring on the high side."""
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BYTES_PER_WORD


def compute_partition_count(
    df: DataFrame, num_entries: int, entries_per_partition: int
) -> int:
    """Return the number of task-sized partitions, rounded up to a multiple of the shuffle partitions to balance load."""
    shuffle_partitions = get_shuffle_partitions(df)
    return shuffle_partitions * max(
        1, math.ceil(num_entries / entries_per_partition / shuffle_partitions)
    )


def group_by_partition(df: DataFrame) -> GroupedData:
    """Group by the integer `part` column, assigning groups to partitions round-robin because hashing would skew them."""
    return df.repartitionById(get_shuffle_partitions(df), "part").groupBy("part")


class _SelfContainedPickle:
    """A wrapper that unpickles to its value, even where the value's class cannot be imported."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(df: DataFrame, value: object) -> Broadcast:
    """Broadcast an object defined in this package to the tasks that process `df`."""
    return df.sparkSession.sparkContext.broadcast(_SelfContainedPickle(value))
