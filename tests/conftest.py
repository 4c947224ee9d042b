"""Fixtures shared by all tests."""

import pytest

from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.store import Store
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xms2g -Dderby.system.home={temp_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample():
    return get_data_folder("sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Force large-table plans on small data: multiple partitions, no auto broadcast, no window group limit pushdown."""
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.optimizer.windowGroupLimitThreshold": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    with session_settings(spark, settings):
        yield
