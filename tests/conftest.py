from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from feedlake.session import build_session
from feedlake.sources.layer import Lake
from feedlake.sources.tables import TABLES
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_rows

# Pickle test doubles by value: they run in Python workers, which cannot import the tests package.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in neither UTC nor the feeds' time zone, to test time zone independence."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("feedlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Simulate large inputs by forcing many shuffle partitions and disabling auto-broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return _write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


def _write_tables(output_dir, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", TABLES[name], rows)
    return str(output_dir)
