"""Tables in a catalog namespace, and the write modes that the jobs use.

`overwrite` replaces a table, `add_batch` appends idempotently so that a retry cannot duplicate rows, and `rewrite`
updates selected partitions. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from stallmark.functions.text import quoted
from stallmark.schemas import PARQUET_OPTIONS, struct_of
from stallmark.sources.files import Location, file_stream
from stallmark.sources.scratch import Scratch, register_cleanup

# Partition column of tables that are appended to one batch at a time.
BATCH = "_batch"

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DEFAULT_FORMAT = "parquet"

# The hex-encoded hash makes up most of a bronze or silver row. Snappy cannot compress it, while zstd halves it.
# Parquet v2 pages store string lengths separately from the data, and delta-encode IDs and timestamps.
TABLE_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.writer.version": "v2",
}

# Rows per min/max statistics entry, which readers of a sorted table use for data skipping.
SORTED_OPTIONS = {"parquet.page.row.count.limit": 1000, "orc.row.index.stride": 1000}


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _sql_identifier(qualified_name: str) -> str:
    return ".".join(map(quoted, qualified_name.split(".")))


def _partition_value(folder: Location) -> str | None:
    value = unquote(folder.name.partition("=")[2])
    return None if value == NULL_PARTITION else value


def _partition_folders(parent: Location) -> list[Location]:
    return [child for child in parent.children() if "=" in child.name]


def partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of a partition column as strings, since Python dates cannot exceed year 9999."""
    return [
        row[0] for row in df.select(col(column).cast("string")).distinct().collect()
    ]


def read_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a catalog table or view, regardless of its location or format."""
    spark.catalog.refreshTable(_sql_identifier(name))
    return spark.table(_sql_identifier(name))


@dataclass(frozen=True)
class Namespace:
    """A catalog schema and the directory that holds its tables, staged files and streaming checkpoints."""

    name: str
    folder: Location
    table_format: str = DEFAULT_FORMAT

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str | None = None,
    ) -> "Namespace":
        """Create the schema if it does not exist, at `location` or the catalog's default location.

        All its tables use `table_format`, which is persisted. Full rebuilds support any Spark table format;
        incremental and streaming jobs require a columnar file format, `parquet` or `orc`.
        """
        location_clause = (
            f" LOCATION {_sql_literal(Location(spark, location).qualified)}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_sql_identifier(name)}{location_clause}"
        )
        folder = Location(
            spark, spark.catalog.getDatabase(_sql_identifier(name)).locationUri
        )
        table_format = (
            table_format
            or (folder / "kept_by" / "format").read_text()
            or DEFAULT_FORMAT
        )
        namespace = cls(name, folder, table_format.lower())
        namespace.claim("format", namespace.table_format)
        return namespace

    @classmethod
    def temporary(
        cls, spark: SparkSession, label: str, table_format: str | None = None
    ) -> "Namespace":
        """Create an empty scratch namespace. A `scratch_scope` drops it; otherwise its files are deleted on exit."""
        folder = Scratch(spark, label).folder
        register_cleanup(
            lambda: spark.sql(
                f"DROP SCHEMA IF EXISTS {_sql_identifier(folder.name)} CASCADE"
            )
        )
        return cls.ensure(spark, folder.name, folder.path, table_format)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def table(
        self, name: str, *partition_by: str, sorted_by: tuple[str, ...] = ()
    ) -> "Table":
        return Table(
            f"{self.name}.{name}",
            self.folder / name,
            partition_by,
            sorted_by,
            self.table_format,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Unqualified names resolve to this namespace."""
        return (
            read_by_name(self.spark, name) if "." in name else self.table(name).read()
        )

    def ensure_view(
        self, name: str, table: "Table", columns: Iterable[str], dedup_window: str = ""
    ) -> None:
        """Create a view of the given columns if missing. With a SQL window spec, keep the first row per group."""
        view = _sql_identifier(f"{self.name}.{name}")
        if not self.spark.catalog.tableExists(view):
            source = table.sql_name
            if dedup_window:
                source = f"(SELECT *, row_number() OVER ({dedup_window}) AS _position FROM {source}) WHERE _position = 1"
            query = f"SELECT {', '.join(map(quoted, columns))} FROM {source}"
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")

    def claim(self, layer: str, method: str) -> None:
        """Record which method maintains a layer and reject any other, since mixing them would corrupt its tables."""
        marker = self.folder / "kept_by" / layer
        if not (current := marker.read_text()):
            marker.write_text(method)
        elif current != method:
            raise RuntimeError(
                f"{layer} in {self.name} is kept by {current}; use another namespace for {method}"
            )

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run an idempotent action unless it has already completed in this namespace."""
        marker = self.folder / "finished" / step
        if not marker.exists():
            action()
            marker.write_text("")

    def checkpoint(self, consumer: str) -> str:
        """Return the checkpoint location of the named stream."""
        return (self.folder / "checkpoints" / consumer).path


@dataclass(frozen=True)
class Table:
    """A catalog table and its storage directory. Rows within each file are ordered by `sorted_by`."""

    name: str
    folder: Location
    partition_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    format: str = DEFAULT_FORMAT

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def sql_name(self) -> str:
        return _sql_identifier(self.name)

    @property
    def schema(self) -> StructType:
        return self.spark.table(self.sql_name).schema

    def is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def registered_format(self) -> str:
        """Return the table format recorded in the catalog."""
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name}").filter(
            "col_name = 'Provider'"
        )
        return details.first().data_type.lower()

    def ensure(self, schema: StructType) -> "Table":
        """Create the table if it is not registered, picking up any existing files in its directory."""
        if not self.is_registered():
            columns = ", ".join(
                f"{quoted(field.name)} {field.dataType.simpleString()}"
                for field in schema
            )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            self.folder.make_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns}) "
                f"USING {quoted(self.format)} {partition_clause} LOCATION {_sql_literal(self.folder.path)}"
            )
            if self.has_partitions():
                self.spark.catalog.recoverPartitions(self.sql_name)
        return self

    def ensure_like(self, other: "Table", **extra_fields: DataType) -> "Table":
        """Create the table if it is not registered, with the schema of `other` followed by `extra_fields`."""
        return (
            self
            if self.is_registered()
            else self.ensure(StructType([*other.schema, *struct_of(**extra_fields)]))
        )

    def partitions(self) -> list[str | None]:
        """Return the values of the first partition column that have a directory."""
        return [_partition_value(folder) for folder in _partition_folders(self.folder)]

    def has_partitions(self) -> bool:
        return bool(self.partitions())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given values of the first partition column.

        Registered, unpartitioned tables are read by name. The directory is read directly when it is the source of
        truth: a non-persistent catalog has lost the table, or these jobs maintain it per partition. Only the
        requested partitions are then listed, which also gives Spark their size.
        """
        registered = self.is_registered()
        if registered and not self.partition_by:
            return read_by_name(self.spark, self.name)
        reader = self.spark.read.format(self.format)
        reader = reader.schema(self.schema) if registered else reader
        if partitions is None:
            return reader.load(self.folder.path)
        paths = [folder.path for folder in self._folders_of(partitions)]
        return (
            reader.option("basePath", self.folder.path).load(paths)
            if paths
            else self.read().limit(0)
        )

    def read_appends(self, **options) -> DataFrame:
        """Read an append-only table as a stream, starting with its existing rows."""
        return file_stream(self.spark, self.schema, **options).load(
            self.folder.path, self.format
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self._writer(self._clustered(df), "static").saveAsTable(
            self.sql_name, path=self.folder.path
        )
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows to an unpartitioned log table. Unlike the other writes, this is not idempotent."""
        df.write.insertInto(self.sql_name)

    def overwrite_partitions(
        self, df: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Overwrite only the partitions present in `df`, creating the table if needed.

        If given, `partitions` must cover the first partition column's values in `df`; others are then not listed.
        """
        columns = self.ensure(df.schema).recover().schema.names
        self._write_partitions(self._clustered(df.select(columns)), partitions)

    def add_batch(self, df: DataFrame, batch_id: str | int) -> None:
        """Write rows to the partition for `batch_id`. Writing the same batch again overwrites it."""
        batch_col = (
            lit(batch_id) if isinstance(batch_id, str) else lit(batch_id).cast("long")
        )
        self.overwrite_partitions(df.withColumn(BATCH, batch_col), [batch_id])

    def rewrite(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the given partitions and overwrite them. Other partitions are not read.

        Spark replaces partitions one at a time, so a failure partway through could lose data. The new rows are
        therefore written to a staging directory first, from which `recover` can reapply them.
        """
        if not partitions:
            return
        existing_df = self.recover().read(partitions)
        updated_df = self._clustered(transform(existing_df).select(existing_df.columns))
        if not self._folders_of(partitions):
            self._write_partitions(updated_df, partitions)
            return
        staging_dir = self._pending / uuid4().hex
        updated_df.write.options(**PARQUET_OPTIONS).parquet((staging_dir / "rows").path)
        (staging_dir / "ready").write_text(json.dumps(list(partitions), default=str))
        self._apply(staging_dir)
        # Delete the marker first so that partially deleted staging data is never mistaken for a pending rewrite.
        for location in (staging_dir / "ready", staging_dir):
            fs, path = location.resolve()
            fs.delete(path, True)

    def recover(self) -> "Table":
        """Complete any interrupted rewrite. The writer calls this before reading; readers must not call it."""
        for staging_dir in self._pending.children():
            if (staging_dir / "ready").read_text() and not (
                staging_dir / "applied"
            ).exists():
                self._apply(staging_dir)
        return self

    def announce(self, partitions: Collection) -> None:
        """Register the existing directories for these values of the first partition column in the catalog."""
        dirs = [
            (folder, [_partition_value(folder)])
            for folder in self._folders_of(partitions)
        ]
        for _ in self.partition_by[1:]:
            dirs = [
                (sub, [*prefix, _partition_value(sub)])
                for base, prefix in dirs
                for sub in _partition_folders(base)
            ]
        specs = [
            ", ".join(
                map("{} = {}".format, self.partition_by, map(_sql_literal, values))
            )
            for _, values in dirs
        ]
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS PARTITION ({') PARTITION ('.join(specs)})"
            )

    @property
    def _pending(self) -> Location:
        return self.folder / "_pending"

    def _folders_of(self, values: Collection) -> list[Location]:
        """Return the existing directories for these values of the first partition column."""
        str_values = {None if value is None else str(value) for value in values}
        return [
            folder
            for folder in _partition_folders(self.folder)
            if _partition_value(folder) in str_values
        ]

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files while still splitting large partitions across tasks."""
        rebalance_cols = [name for name in self.partition_by if name != BATCH]
        return df.hint("rebalance", *rebalance_cols) if rebalance_cols else df

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        options = {
            "partitionOverwriteMode": overwrite_mode,
            **(TABLE_OPTIONS if self.format == "parquet" else {}),
        }
        if self.sorted_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sorted_by)
            options = options | SORTED_OPTIONS
        return (
            df.write.format(self.format)
            .mode("overwrite")
            .partitionBy(*self.partition_by)
            .options(**options)
        )

    def _write_partitions(self, df: DataFrame, partitions: Collection | None) -> None:
        self._writer(df, "dynamic").save(self.folder.path)
        self.announce(self.partitions() if partitions is None else partitions)

    def _apply(self, staging_dir: Location) -> None:
        """Commit a staged rewrite. Dynamic overwrite skips partitions that end up empty, so truncate those too."""
        (column,) = self.partition_by
        partitions = json.loads((staging_dir / "ready").read_text())
        staged_df = self.spark.read.schema(self.schema).parquet(
            (staging_dir / "rows").path
        )
        self._write_partitions(staged_df, partitions)
        for stale_dir in self._folders_of(
            set(partitions) - set(partition_values(staged_df, column))
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self.sql_name} PARTITION ({column} = {_sql_literal(_partition_value(stale_dir))}) "
                f"SELECT {', '.join(['NULL'] * (len(staged_df.columns) - 1))} WHERE false"
            )
        (staging_dir / "applied").write_text("")
