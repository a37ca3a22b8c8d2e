import os

import pytest

from tests import awkward_tables
from tideloom.session import build_session
from tideloom.workspace import CHECKPOINT_DIR_CONF_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession.

    Its time zone has a DST transition within the request feed's two-week range, which must not affect any result.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_CONF_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_all_tables()
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for the rest of the current test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
