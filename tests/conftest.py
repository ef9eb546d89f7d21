import os

import pytest

from loantrail.session import build_session
from loantrail.sources.store import FeatureStore
from tests.odd_book import generate_edge_case_tables
from tests.support import write_tables

# The test tables are tiny, so the optimising JIT compiler would cost more time than it saves.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession that retries failed tasks once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_book():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_book():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_book():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_book"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_book"))


@pytest.fixture
def book(tmp_path_factory):
    """Return a factory that writes input tables to a new directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("book"), **tables)


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(spark, str(tmp_path / "store"))
