"""Shared Spark session and data source fixtures."""

import pytest

from casetide.operators.skew import HOT_KEY_ROWS_SETTING
from casetide.session import create_session
from casetide.sources.tables import REGISTER_TABLES
from tests.awkward import generate_edge_case_tables
from tests.support import sample_source, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Europe/Copenhagen",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_source("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(tmp_path):
    return lambda **tables: write_source(tmp_path / "source", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def database_with(spark, tmp_path):
    """Return a function that loads a source's register tables into Derby, inside Spark's JVM."""

    def load_database(source, prefix=""):
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{tmp_path}/derby.log"
        )
        url = f"jdbc:derby:memory:{tmp_path.name};create=true"
        for table in REGISTER_TABLES:
            column_names = (f"{prefix}{name}".upper() for name in table.columns)
            writer = table.read(spark, source).toDF(*column_names).write
            writer.option("createTableColumnTypes", f"{prefix}case_id VARCHAR(64)")
            writer.jdbc(url, f"{prefix}{table.name}")
        return url

    return load_database


@pytest.fixture
def as_if_large(spark):
    """Force large-table plans: disable auto-broadcast and set the hot key threshold to 8 rows."""
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: 8, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
