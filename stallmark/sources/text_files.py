"""Read text files with line numbers, splitting large files across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallmark.operators.joins import NO_HOT_KEYS, lookup_join
from stallmark.sources.scratch import Scratch

BLOCK_KEY = ["file_name", "block"]


def read_numbered_lines(
    spark: SparkSession, paths: str | Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return `file_name` (a URI), `line_no` (1-based) and `line_text` for every line, including empty ones.

    Lines are split on line feeds only, so carriage returns are preserved. Each task numbers the lines in its own
    block, and cumulative line counts give the block offsets. The files are read once, into scratch storage.
    """
    lines = scratch.store(
        spark.read.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    block_stats = lines.groupBy(*BLOCK_KEY).agg(
        F.max("place").alias("last"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = scratch.store(
        block_stats.select(*BLOCK_KEY, (cumulative_lines - col("last")).alias("shift"))
    )
    return lookup_join(lines, offsets, BLOCK_KEY, hot=NO_HOT_KEYS).selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )
