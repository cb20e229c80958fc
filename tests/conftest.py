"""Shared fixtures for the Spark session and test data directories."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from headline_signals.sources.schemas import INPUT_TABLES
from tests import odd_rows
from tests.helpers import append_input_file


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("headline-signals tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny queries; these settings reduce per-query startup overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.wholeStage", "false")
        .config("spark.sql.codegen.factoryMode", "NO_CODEGEN")
        # Use a non-UTF-8 charset and a time zone far from UTC to catch results that depend on the environment.
        .config("spark.driver.extraJavaOptions", "-Dfile.encoding=US-ASCII")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    input_dir = tmp_path_factory.mktemp("odd")
    for make_rows in odd_rows.TABLES:
        append_input_file(
            input_dir,
            make_rows.__name__,
            pq.read_table(f"{small_dir}/{make_rows.__name__}.parquet"),
        )
        append_input_file(input_dir, make_rows.__name__, make_rows())
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        append_input_file(input_dir, name, [])
    return str(input_dir)


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
