"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from demandlens.operators.sizes import GROUP_LIMIT_SETTING
from demandlens.session import local_session
from tests import awkward

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    options = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.sql.shuffle.partitions": "8",
    }
    session = local_session(options=options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark) -> SparkSession:
    """Return a session that forces all large-data code paths and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(GROUP_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(params=["spark", "spark_without_broadcasts"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, seed=7)
    return str(data_dir)
