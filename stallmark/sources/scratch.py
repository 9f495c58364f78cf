"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized results truncate lineage, survive executor loss, and give the optimizer accurate size statistics.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stallmark.schemas import PARQUET_OPTIONS
from stallmark.sources.files import Location

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_writers: Counter[SparkSession] = Counter()
_writers_lock = Lock()


def scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one in the warehouse, which all executors reach too."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/stallmark_scratch"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all intermediate tables created in the block. Write or collect results inside it."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the innermost `scratch_scope` exits. Do nothing outside a scope."""
    if scope := _scope.get():
        scope.callback(callback)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files right after a write instead of waiting for garbage collection.

    An explicit session setting is left unchanged.
    """
    with _writers_lock:
        managed = spark in _writers or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        if managed:
            _writers[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _writers_lock:
            if managed:
                _writers[spark] -= 1
                if not _writers[spark]:
                    del _writers[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP)


class Scratch:
    """A unique temporary directory, deleted when its `with` block, its `scratch_scope` or the application exits."""

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        self.folder = Location(spark, scratch_root(spark)) / f"{prefix}_{uuid4().hex}"
        self._system, self._path = self.folder.resolve()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        register_cleanup(self.discard)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the temporary directory and its contents."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def store(self, rows: DataFrame, **options) -> DataFrame:
        """Materialize the rows as Parquet and read them back. `options` are passed to the writer."""
        path = (self.folder / uuid4().hex).path
        with _eager_shuffle_cleanup(rows.sparkSession):
            rows.write.options(**PARQUET_OPTIONS | options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationState:
    """Checkpoints for an iterative algorithm. Each is deleted once the next has been written successfully."""

    def __init__(self) -> None:
        self._current: Scratch | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous, self._current = self._current, Scratch(rows.sparkSession, "iteration")
        materialized_df = self._current.store(rows)
        if previous:
            previous.discard()
        return materialized_df


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Materialize the rows until the enclosing `scratch_scope` exits, or the application if there is no scope."""
    return Scratch(rows.sparkSession).store(rows, **options)
