import os

import pytest
from pyspark.sql import SparkSession

from rosterline.session import SETTINGS
from tests.awkward import write_edge_case_folder


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes any arithmetic that depends on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to mimic a run on large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data folder with about ten thousand landed records."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small data folder in which nearly every row is an edge case."""
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"), seed=1)
