"""Shared Spark session and dataset fixtures."""

import os
from contextlib import chdir

import pytest

from tests.helpers import cluster_conditions
from tests.odd_tables import write_tables
from tremorcast.session import build_session
from tremorcast.sources.catalog import Workspace
from tremorcast.sources.local import create_local_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start outside the repository so workers cannot import the library, as on a cluster without it.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_folder):
    return os.path.join(data_folder, "sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def as_on_a_cluster(spark):
    """Force small inputs through the code paths used for large datasets."""
    with cluster_conditions(spark):
        yield
