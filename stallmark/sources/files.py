"""Marker files, file listings and file streams on any Hadoop-compatible file system."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Default micro-batch size limit when processing a backlog. Override it with `spark.stallmark.bytesPerBatch`.
BYTES_PER_BATCH = 256 << 30


@dataclass(frozen=True)
class Location:
    """A file or directory on shared storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme. The catalog would resolve a relative path against its own directory."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toString()

    def resolve(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def children(self) -> list["Location"]:
        """Return the directory's entries, or an empty list if it does not exist."""
        fs, path = self.resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [self / entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        """Return a marker file's content, or an empty string if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self) -> int:
        fs, path = self.resolve()
        return fs.getFileStatus(path).getLen()

    def first_line(self) -> str | None:
        """Return the first non-blank line of a text file, if any, without reading the rest."""
        (fs, path), jvm = self.resolve(), self.spark._jvm
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            fs.getConf()
        ).getCodec(path)
        stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
        with closing(
            jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next(filter(str.strip, lines), None)

    def write_text(self, text: str) -> None:
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Recursively list the URI, size and modification time of data files without reading their content."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob
    )
    return reader.load(folder).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def file_stream(spark: SparkSession, schema: StructType, **options) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default Spark skips those a week older than the newest."""
    batch_bytes = spark.conf.get("spark.stallmark.bytesPerBatch", str(BYTES_PER_BATCH))
    rate_limit = (
        {} if "maxFilesPerTrigger" in options else {"maxBytesPerTrigger": batch_bytes}
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .options(**rate_limit | options)
    )


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `file_path` URI of each new file in a directory without reading its content."""
    schema = StructType.fromDDL(
        "path string, modificationTime timestamp_ltz, length long, content binary"
    )
    return (
        file_stream(spark, schema)
        .load(folder, "binaryFile")
        .select("_metadata.file_path")
    )
