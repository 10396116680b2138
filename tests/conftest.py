"""Shared fixtures for the Spark session and source table directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import write_edge_case_tables
from tests.building import create_source_table
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.session import local_session_builder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local Spark session in a time zone with a DST transition inside the tested date range."""
    session = (
        local_session_builder()
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, covering about sixty restaurants."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small edge-case tables with many nulls, ties and boundary values."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a source table factory, ``table(name, "col_a col_b", *rows)``. Omitted columns except ``id`` are null."""
    return lambda name, columns="", *rows: create_source_table(
        spark, name, columns, *rows
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure: Callable[[dict], None]) -> None:
    """Disable automatic broadcast joins and lower the hot key threshold to exercise large-table code paths."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 5})
