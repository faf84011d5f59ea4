"""Shared fixtures: a local SparkSession, sample tables and generated edge-case tables."""

import os

import pytest

from ripplecast.session import build_session
from ripplecast.sources.tables import read_table
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to check that it does not affect wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tables_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )


@pytest.fixture(scope="session")
def sample_dir(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return awkward.write_tables(awkward_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(awkward_tables, tmp_path_factory):
    empty_tables = {name: [] for name in awkward_tables}
    return awkward.write_tables(empty_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_posts(spark, awkward_dir):
    return read_table(spark, awkward_dir, "labeled_posts")
