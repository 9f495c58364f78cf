"""Read and write CSV with headers, round-tripping whitespace, quotes, commas and line breaks.

In `multiLine` mode, Spark reads each file in a single task. Files larger than one input partition are therefore
scanned in parallel for line breaks inside quoted fields first, and split across tasks if they have none.
"""

import csv
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stallmark.functions.text import quoted
from stallmark.functions.times import to_utc
from stallmark.operators.rows import union_by_name
from stallmark.operators.sizes import parse_byte_size
from stallmark.schemas import TEXT, text_schema
from stallmark.sources.files import Location

# Escape quotes by doubling them, and preserve surrounding whitespace and microsecond precision.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Match a quoted field's content, and a whole field under lenient parsing, where only a leading quote opens quoting.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
LENIENT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'

MAX_CONCURRENT_FILES = 32


def readable_path(uri: str) -> str:
    """Convert a file URI to a path, escaping characters that Spark's readers would interpret as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def write_csv(rows: DataFrame, folder: str, **options) -> None:
    """Overwrite the directory with CSV files that include headers, by default one per task."""
    rows.write.options(**DIALECT, **options).csv(folder, mode="overwrite")


def files_in(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Return the sorted URIs of the directory's data files, as listed by Spark."""
    return sorted(spark.read.text(folder, pathGlobFilter=glob).inputFiles())


def _map_files(spark: SparkSession, files: Sequence[str], func) -> dict:
    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        return dict(
            zip(files, pool.map(func, (Location(spark, unquote(uri)) for uri in files)))
        )


def _find_splittable_files(spark: SparkSession, files: Sequence[str]) -> set[str]:
    """Return the files that exceed one input partition and have exactly one record per line."""
    max_partition_bytes = parse_byte_size(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    large_files = [
        uri
        for uri, size in _map_files(spark, files, Location.size).items()
        if size > max_partition_bytes
    ]
    if not large_files:
        return set()
    line = col("value")
    # Whitespace-only records also prevent splitting, because Spark skips them in single-line mode.
    has_open_quote = line.contains('"') & ~line.rlike(
        rf"\A{LENIENT_FIELD_PATTERN}(?:,{LENIENT_FIELD_PATTERN})*+\z"
    )
    unsafe_lines = spark.read.text([*map(readable_path, large_files)]).filter(
        has_open_quote | line.rlike(r"\A[\x00- ]++\z")
    )
    path_rows = unsafe_lines.select("_metadata.file_path").distinct().collect()
    unsplittable = {
        Location(spark, unquote(row.file_path)).qualified for row in path_rows
    }
    return {
        uri
        for uri in large_files
        if Location(spark, unquote(uri)).qualified not in unsplittable
    }


def _scan(
    spark: SparkSession, files: Sequence[str], schema: StructType, options: Mapping
) -> DataFrame:
    """Read CSV files, adding `_source_file` and the file's modification time as `_written_at`."""
    splittable = _find_splittable_files(spark, files)
    metadata_cols = {
        "_source_file": col("_metadata.file_path"),
        "_written_at": to_utc(col("_metadata.file_modification_time")),
    }
    scans = [
        (True, [uri for uri in files if uri not in splittable]),
        (False, sorted(splittable)),
    ]
    return union_by_name(
        spark.read.options(**options, multiLine=multiline)
        .csv([*map(readable_path, uris)], schema)
        .withColumns(metadata_cols)
        for multiline, uris in scans
        if uris or not files
    )


def read_typed_csv(
    spark: SparkSession, folder: str, schema: StructType, glob: str = "*.csv"
) -> DataFrame:
    """Read matching files with a schema. Empty strings and `NULL` become null; reading a malformed value fails."""
    df = _scan(
        spark,
        files_in(spark, folder, glob),
        schema,
        {**DIALECT, "mode": "FAILFAST", "nullValue": "NULL"},
    )
    return df.select(schema.names).replace(
        "", None, [field.name for field in schema if field.dataType == TEXT]
    )


def read_text_csv(
    spark: SparkSession, files: Sequence[str], id_column: str
) -> DataFrame:
    """Read all columns as strings, adding `_source_file` and the file's modification time as `_written_at`.

    Columns are resolved from each file's header: its first line, which must include `id_column`. By default Spark
    applies one header to all files, which drops or shifts columns when a directory mixes schema versions.
    """
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for uri, header in _map_files(spark, files, Location.first_line).items():
        if header is not None:
            names = tuple(next(csv.reader([header])))
            if id_column not in names:
                raise ValueError(
                    f"{uri} does not start with a header that names {id_column}"
                )
            files_by_header.setdefault(names, []).append(uri)
    headers = sorted(files_by_header, key=len, reverse=True) or [(id_column,)]
    df = union_by_name(
        _scan(spark, files_by_header.get(names, []), text_schema(names), DIALECT)
        for names in headers
    )
    columns = dict.fromkeys(quoted(name) for names in headers for name in names)
    return df.select(*columns, "_source_file", "_written_at")
