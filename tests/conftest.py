"""Spark session and table fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallmark.session import build_session
from stallmark.sources.catalog import Namespace
from tests.odd_tables import make_edge_case_tables
from tests.tables import write_archive

# The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone far from UTC and with DST, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Create a session that plans tiny inputs as large ones: no small-input shortcuts and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.stallmark.smallInputBytes", "0")
    session.conf.set("spark.stallmark.hotKeyRows", "3")
    return session


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace.ensure(spark, tmp_path.name.lower(), str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample archives")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("empty"), {name: [] for name in make_edge_case_tables()}
    )
