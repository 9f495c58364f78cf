"""Test CSV sources, catalog tables and scratch storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from stallmark.sources.catalog import BATCH, Namespace, Table
from stallmark.sources.csv_files import (
    files_in,
    read_text_csv,
    read_typed_csv,
    write_csv,
)
from stallmark.sources.scratch import Scratch, materialize, scratch_root, scratch_scope
from tests.compare import assert_same_rows
from tests.faults import data_files, local_path, stopped_at
from tests.measure import measure_io
from tests.tables import make_df

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    return session


def read_folder(spark, folder):
    return read_text_csv(spark, files_in(spark, str(folder)), "id").drop(
        "_source_file", "_written_at"
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # Synthetic edge cases for CSV parsing.
    texts = [
        " a ",
        " ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        '\\"',
        "#x",
        "NULL",
        "\t",
    ]
    rows = [
        (text, text) for text in [*texts, 'a\0"b', "Ünï \U0001f600", "x" * 50_000, None]
    ]
    write_csv(
        make_df(spark, "id string, note string", [*rows, ("", "")]).coalesce(2),
        str(tmp_path),
    )
    assert_same_rows(read_folder(spark, tmp_path), [*rows, (None, None)])


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "old 100%[1].csv").write_text("id,status\n1,paid\n")
    (tmp_path / "new.csv").write_text("\ufeffseller,id,status\r\nS1,2,void\r\n")
    (tmp_path / "nothing.csv").write_text("")
    df = read_folder(spark, tmp_path)
    assert_same_rows(
        df.select("id", "status", "seller"), [("1", "paid", None), ("2", "void", "S1")]
    )


def test_file_without_header_is_rejected(spark, tmp_path):
    (tmp_path / "headless.csv").write_text("1,sent\n2,paid\n")
    with pytest.raises(ValueError, match="headless.csv"):
        read_folder(spark, tmp_path)


@pytest.mark.parametrize(
    "line, note",
    [('"a ""b"",\0""c"', 'a "b",\0"c'), ('5" pipe', '5" pipe'), ('"a\nb"', "a\nb")],
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    splitting, tmp_path, line, note
):
    (tmp_path / "large 100%[1].csv").write_text(
        "\ufeffid,note\r\n" + "".join(f"{n},{line}\r\n" for n in range(1000))
    )
    df = read_folder(splitting, tmp_path)
    assert_same_rows(df, [(str(n), note) for n in range(1000)])
    assert (df.select(spark_partition_id()).distinct().count() > 3) == (
        "\n" not in note
    )


def test_header_detection_reads_no_records(spark, tmp_path):
    write_csv(spark.range(10_000), str(tmp_path / "feed"), compression="gzip")
    assert (
        measure_io(spark, tmp_path, lambda: read_folder(spark, tmp_path / "feed"))[
            "read"
        ]
        == 0
    )
    assert read_folder(spark, tmp_path / "feed").count() == 10_000


def test_typed_csv_parses_null_markers_and_fails_on_malformed_value(spark, tmp_path):
    schema = StructType.fromDDL("name string, count long")
    (tmp_path / "good.csv").write_text('name,count\n,1\n"",2\nNULL,NULL\n"\0""",3\n')
    (tmp_path / "ignored.txt").write_text("name,count\nx,oops\n")
    assert_same_rows(
        read_typed_csv(spark, str(tmp_path), schema),
        [(None, 1), (None, 2), (None, None), ('\0"', 3)],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_typed_csv(spark, str(tmp_path), schema, "*.txt").collect()


def test_overwrite_replaces_rows_and_registers_table_in_catalog(spark, namespace):
    table = namespace.table("numbers")
    for size in (5, 2):
        table.overwrite(spark.range(size))
    assert_same_rows(spark.table(table.name), [(0,), (1,)])
    empty_copy = namespace.table("more_numbers").ensure_like(table)
    assert empty_copy.schema == table.schema and empty_copy.read().isEmpty()


def test_add_batch_replaces_batch_with_same_id(spark, namespace):
    table = namespace.table("numbers", BATCH)
    for batch_id in ("007", "a b:c", "007"):
        table.add_batch(spark.range(1), batch_id)
    assert_same_rows(spark.table(table.name), [(0, "007"), (0, "a b:c")])
    assert_same_rows(table.read(["a b:c", "absent"]), [(0, "a b:c")])
    assert table.read(["absent"]).isEmpty()


@pytest.fixture
def monthly(spark, namespace) -> Table:
    table = namespace.table("monthly", "month")
    table.overwrite_partitions(
        make_df(spark, "n int, month date", [(1, JANUARY), (2, FEBRUARY), (3, None)])
    )
    return table


def test_rewrite_can_empty_partition_without_modifying_others(spark, monthly):
    february_files = data_files(monthly, f"month={FEBRUARY}")
    monthly.rewrite([JANUARY, None], lambda df: df.withColumn("month", lit(JANUARY)))
    assert_same_rows(
        spark.table(monthly.name), [(1, JANUARY), (2, FEBRUARY), (3, JANUARY)]
    )
    monthly.rewrite([JANUARY], lambda df: df.limit(0))
    assert_same_rows(monthly.read(), [(2, FEBRUARY)])
    assert data_files(monthly) == february_files


def test_interrupted_rewrite_with_deleted_partition_is_recovered_exactly_once(monthly):
    def add_ten(df):
        return df.withColumn("n", col("n") + 10)

    with stopped_at(Table, "_write_partitions"):
        monthly.rewrite([JANUARY], add_ten)
    for file in data_files(monthly, f"month={JANUARY}"):
        file.unlink()
    monthly.rewrite([JANUARY], add_ten)
    assert_same_rows(
        monthly.recover().read(), [(21, JANUARY), (2, FEBRUARY), (3, None)]
    )


def test_scratch_uses_shared_root_and_deletes_only_its_own_folder(spark):
    with Scratch(spark) as other_scratch:
        with Scratch(spark) as scratch:
            assert scratch.store(spark.range(3)).count() == 3
            assert scratch.folder.path.startswith(scratch_root(spark))
        assert (
            not local_path(scratch.folder.path).exists()
            and other_scratch.folder.exists()
        )


def test_scratch_scope_cleans_up_its_tables_and_namespaces(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope():
        files = materialize(spark.range(3)).inputFiles()
        namespace = Namespace.temporary(spark, "brief")
        namespace.table("numbers").overwrite(spark.range(1))
    assert (
        files
        and not any(local_path(file).exists() for file in files)
        and unscoped_df.count() == 2
    )
    assert not namespace.folder.exists() and not spark.catalog.databaseExists(
        namespace.name
    )


@pytest.mark.parametrize(
    "shared, root",
    [("hdfs:/shared", "hdfs:/shared"), (None, "hdfs:///lake/stallmark_scratch")],
)
def test_scratch_space_is_always_on_shared_storage(shared, root):
    conf = {"spark.checkpoint.dir": shared, "spark.sql.warehouse.dir": "hdfs:///lake"}
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    assert scratch_root(SimpleNamespace(conf=conf, sparkContext=context)) == root
