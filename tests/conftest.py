"""Shared fixtures for Spark sessions and input tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import local_session, sample_data_dir, session_without_broadcasts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["broadcast", "shuffled"])
def either_spark(request, spark) -> SparkSession:
    """Parametrize over the default session and one with broadcasts disabled, to cover the large-data code paths."""
    return spark if request.param == "broadcast" else session_without_broadcasts(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the directory of sample data containing nulls, duplicate rows and duplicate keys."""
    return sample_data_dir("odd")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
