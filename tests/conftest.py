from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from kentro import limits
from kentro.arrow import create_small_dataframe
from kentro.session import build_session
from tests.odd_tables import MODEL_TABLES, generate_edge_case_tables, write_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Return a factory that creates a DataFrame from rows and a schema."""
    return lambda rows, schema: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def lower_limits(monkeypatch) -> Callable[..., None]:
    """Return a function that lowers size thresholds, so small inputs use the large-scale plan."""

    def override_limits(**overrides: int) -> None:
        for name, value in overrides.items():
            monkeypatch.setattr(limits, name, value)

    return override_limits


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing, so small DataFrames keep multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(medium_dir) -> str:
    """Return the medium dataset with added nulls and duplicates, or ``medium_dir`` if absent."""
    return _get_data_dir("odd") if os.path.isdir(_get_data_dir("odd")) else medium_dir


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data directory with initial centroids and centroid files, but no input data."""
    model_tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name in MODEL_TABLES
    }
    return write_data_dir(tmp_path_factory.mktemp("empty"), model_tables)
