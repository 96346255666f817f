"""Shared Spark fixtures and input dataset selection for the query tests."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

DEFAULT_TABLES = "built"
# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="input tables for tests/queries, separated by commas: 'built' (small, with odd rows), "
        "'empty', or folders under TEST_DATA_DIR such as sf0.01",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("table_set", names, scope="session")


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared session, with a fractional-hour UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[4]")
        .appName("samplerounds-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared folder")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def remote_folder(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path`` that only the Hadoop FileSystem API can open."""
    name = f"store-{uuid.uuid4().hex}"
    mount_key = f"fs.viewfs.mounttable.{name}.link./work"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    return f"viewfs://{name}/work"
