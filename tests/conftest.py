"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
import uuid
from pathlib import Path

import pytest

from churnmill.operators.frames import create_small_dataframe
from churnmill.session import build_session
from churnmill.sources.catalog import create_database
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Start outside the repository so workers cannot import this package, as on a cluster where it is not installed.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        return build_session(8, spark_conf)


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    return write_dirty_copy(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def frame(spark):
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path))
    return name


@pytest.fixture
def fetched_bytes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver during the test."""
    sizes, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes
