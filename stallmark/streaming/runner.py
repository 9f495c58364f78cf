"""Helpers for starting streaming queries that resume from a checkpoint in their namespace."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallmark.operators.rows import union_by_name
from stallmark.schemas import PARQUET_OPTIONS
from stallmark.sources.catalog import TABLE_OPTIONS, Table
from stallmark.sources.scratch import Scratch, scratch_scope


def _writer(stream: DataFrame, checkpoint: str, every: str | None) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def append_to(
    stream: DataFrame, table: Table, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append each row to the table exactly once; the file sink's metadata log hides uncommitted batches."""
    table.ensure(stream.schema)
    return _writer(stream, checkpoint, every).start(
        table.folder.path, table.format, **PARQUET_OPTIONS
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call `handler(batch_df, batch_id)` for each micro-batch, then clean up its intermediate tables."""
    return (
        _writer(stream, checkpoint, every)
        .foreachBatch(scratch_scope()(handler))
        .start()
    )


def _materialize_joint_batch(batch_df: DataFrame, num_streams: int) -> DataFrame:
    """Write a multi-stream batch to scratch space and read it back. Settings affect only the query's own session."""
    spark = batch_df.sparkSession
    # With fewer concurrent writers, each task would first sort its rows by stream.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", num_streams + 1)
    # Each file holds one task's rows. Limit downstream tasks to one file each, however well the rows compress.
    spark.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    path = (Scratch(spark, "batch").folder / "rows").path
    batch_df.write.options(**TABLE_OPTIONS).partitionBy("_stream").parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def for_each_joint_batch(
    streams: Mapping[str, DataFrame],
    handler: Callable[[dict[str, DataFrame], int], object],
    checkpoint: str,
    every: str | None,
    *,
    store: bool = False,
) -> StreamingQuery:
    """Process several streams under one checkpoint, passing the handler their new rows keyed by stream name.

    Filters are not pushed down to a batch's sources, so any use of one stream's rows reads all columns of all streams.
    Set `store` if the handler does this often: the batch is then read once and materialized, partitioned by stream.
    """
    columns = {name: stream.columns for name, stream in streams.items()}
    tagged = union_by_name(
        stream.withColumn("_stream", lit(name)) for name, stream in streams.items()
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = (
            _materialize_joint_batch(batch_df, len(streams)) if store else batch_df
        )
        handler(
            {
                name: batch_df.filter(col("_stream") == name).select(columns[name])
                for name in columns
            },
            batch_id,
        )

    return for_each_batch(tagged, dispatch_batch, checkpoint, every)
