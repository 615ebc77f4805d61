import os
from pathlib import Path

import pytest

from riskloom.models.bundles import ModelRegistry
from riskloom.session import build_session
from riskloom.sources.tables import Tables
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session configured to expose partitioning and time zone bugs on small data.

    Shuffle partitions are not coalesced, so every sort spans several tasks, and the time zone has
    a half-hour UTC offset and daylight saving time.
    """
    session = build_session(
        "riskloom tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def live_bundle(spark, data_dir):
    return ModelRegistry(spark, data_dir).live()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
