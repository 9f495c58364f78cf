"""Strict parsing and validation of staged exports.

Staged files come as a folder or as a table of their lines. One parser validates both and produces *records*:
`file_name`, `line_no`, the eight typed columns, and a `problem` that is null when the record is valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from stallmark.functions.parsing import parse
from stallmark.operators.joins import lookup_join
from stallmark.operators.ranking import running_totals
from stallmark.operators.rows import union_by_name
from stallmark.operators.sizes import materialize_if_large
from stallmark.schemas import EXPORT_COLUMNS, TEXT
from stallmark.sources.csv_files import QUOTED_TEXT_PATTERN
from stallmark.sources.scratch import Scratch
from stallmark.sources.text_files import read_numbered_lines

# Matches the names of the files to load. Case-sensitive.
CSV_FILE_PATTERN = r"\.csv\z"

# One CSV field: either quoted with inner quotes doubled, or containing no quotes or commas.
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",]*+)'

# The first and last lines of a multiline record (one with a line break inside a quoted field).
OPENING_LINE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
CLOSING_LINE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'

# Bucket size for the range join: a line is compared only with the multiline records that overlap its bucket.
LINES_PER_BUCKET = 64

MALFORMED_REASON = f"not {len(EXPORT_COLUMNS)} well-formed fields"


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes, or return null if a quote is misplaced.

    Most lines contain no quotes and skip the regex matching.
    """
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    has_valid_quoting = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, regex_fields
    )


def _parse_records(
    raw_records: DataFrame, is_well_formed: Column, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Cast the eight string columns. Empty strings and `NULL` become null; other unparseable values set `problem`."""
    typed_columns = {
        name: (
            expr(f"if({name} IN ('', 'NULL'), NULL, {name})")
            if data_type == TEXT
            else parse(name, data_type)
        )
        for name, data_type in EXPORT_COLUMNS.items()
    }
    problem = when(~is_well_formed, MALFORMED_REASON)
    for name in (
        name for name, data_type in EXPORT_COLUMNS.items() if data_type != TEXT
    ):
        is_null_marker = col("_text")[name].rlike(r"\A\s*+(?:NULL)?\s*+\z")
        problem = problem.when(isnull(name) & ~is_null_marker, f"unreadable {name}")
    parsed = raw_records.withColumns(
        {"_text": struct(*EXPORT_COLUMNS), **typed_columns}
    )
    return parsed.select(
        *passthrough_columns, *EXPORT_COLUMNS, problem.alias("problem")
    )


def records_from_lines(lines: DataFrame, pattern: str = CSV_FILE_PATTERN) -> DataFrame:
    """Parse a table of lines into records, skipping headers and files whose names do not match the pattern."""
    data_lines = lines.filter(col("file_name").rlike(pattern) & (col("line_no") != 1))
    tokenized = data_lines.withColumn("_fields", _fields(col("line_text")))
    raw_columns = {
        name: _unquote(get("_fields", index))
        for index, name in enumerate(EXPORT_COLUMNS)
    }
    is_well_formed = array_size("_fields").eqNullSafe(len(EXPORT_COLUMNS))
    return _parse_records(
        tokenized.withColumns(raw_columns),
        is_well_formed,
        ["file_name", "line_no", "line_text"],
    )


def _multiline_record_ranges(boundaries: DataFrame) -> DataFrame:
    """Pair the lines that open and close a quote to find the `first` and `last` line of each multiline record."""
    numbered = running_totals(
        boundaries.withColumn("one", lit(1)), ["file_name"], ["line_no"], "one"
    )
    pairs = numbered.groupBy("file_name", expr("weight_before div 2")).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        expr(
            "count(*) = 2 AND min_by(opens, line_no) AND max_by(closes, line_no) AS matched"
        ),
    )
    return pairs.filter("matched").select("file_name", "first", "last")


def _merge_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping the line number of its first line."""
    text = col("line_text")
    boundaries = lines.filter(text.contains('"') & (col("line_no") > 1)).select(
        "file_name",
        "line_no",
        text.rlike(OPENING_LINE_PATTERN).alias("opens"),
        text.rlike(CLOSING_LINE_PATTERN).alias("closes"),
    )
    if (boundaries := boundaries.filter("opens OR closes")).isEmpty():
        return lines
    buckets = f"explode(sequence(first div {LINES_PER_BUCKET}, last div {LINES_PER_BUCKET})) AS stretch"
    spans = scratch.store(
        _multiline_record_ranges(boundaries).selectExpr(
            "file_name AS file", "first", "last", buckets
        )
    )
    join_expr = f"file_name = file AND line_no div {LINES_PER_BUCKET} = stretch AND line_no >= first AND line_no <= last"
    joined = lines.join(spans, expr(join_expr), "left")
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    merged = (
        joined.filter("first IS NOT NULL")
        .groupBy("file_name", "first")
        .agg(record_text)
    )
    return joined.filter("first IS NULL").select(lines.columns).union(merged)


def records_from_files(
    spark: SparkSession, paths: str | Sequence[str], scratch: Scratch
) -> DataFrame:
    """Parse CSV files into records, allowing line breaks inside quoted fields. `file_name` is the file's URI."""
    lines = _merge_multiline_records(
        read_numbered_lines(spark, paths, scratch), scratch
    )
    text_without_cr = expr(
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )
    return records_from_lines(
        lines.withColumn("line_text", text_without_cr), pattern=""
    )


def compute_file_stats(files: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each file's upload completion time, total and bad record counts, and first data and bad line numbers.

    `files` must list every file at least once, with a `staged_at`, so that files without records also get a row.
    """
    rows = union_by_name(
        [
            files.select("file_name", "staged_at"),
            records.select("file_name", "line_no", "problem"),
        ]
    )
    return rows.groupBy("file_name").agg(
        F.max("staged_at").alias("staged_at"),
        count("line_no").alias("records"),
        count("problem").alias("bad_records"),
        F.min("line_no").alias("first_line"),
        F.min(when(isnotnull("problem"), col("line_no"))).alias("first_bad_line"),
    )


def validate_files(lines: DataFrame, pattern: str = CSV_FILE_PATTERN) -> DataFrame:
    """Dry-run a load and report each file's status: `good`, `bad` or `skipped`."""
    stats = compute_file_stats(lines, records_from_lines(lines, pattern))
    matches_pattern = col("file_name").rlike(pattern)
    status = (
        when(~matches_pattern, "skipped")
        .when(col("bad_records") > 0, "bad")
        .otherwise("good")
    )
    return stats.select(
        "file_name", status.alias("status"), "records", "bad_records", "first_bad_line"
    )


def bad_records(lines: DataFrame, pattern: str = CSV_FILE_PATTERN) -> DataFrame:
    """Return every line that would abort a load, with its text and its first validation error."""
    # Filter with explode: Spark would push a plain predicate down to the scan and re-split the line for each field.
    problem = explode(when(isnotnull("problem"), array("problem"))).alias("problem")
    return records_from_lines(lines, pattern).select(
        "file_name", "line_no", problem, "line_text"
    )


def find_duplicate_files(
    lines: DataFrame, pattern: str = CSV_FILE_PATTERN
) -> DataFrame:
    """Find loadable files that exactly duplicate an earlier one. Loads track files by name and would append them again.

    Files are compared by line count and a 128-bit digest built by XORing per-line hashes, so no file is ever
    collected into a single task.
    """
    digest_parts = [
        bit_xor(xxhash64(lit(salt), "line_no", "line_text")) for salt in (1, 2)
    ]
    loadable = lines.filter(col("file_name").rlike(pattern))
    files = materialize_if_large(
        loadable.groupBy("file_name").agg(
            F.max("staged_at").alias("staged_at"),
            count("*").alias("lines"),
            struct(*digest_parts).alias("digest"),
        )
    )
    original_file = min_by("file_name", struct("staged_at", "file_name")).alias(
        "repeats_file"
    )
    joined = lookup_join(
        files, files.groupBy("lines", "digest").agg(original_file), ["lines", "digest"]
    )
    return joined.filter("file_name != repeats_file").select(
        "file_name", "repeats_file", "staged_at", "lines"
    )
