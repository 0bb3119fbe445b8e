import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import awkward_library
from themeloom.models.matrix import BLOCK_CELLS_SETTING
from themeloom.operators.lookup import BROADCAST_BYTES_SETTING
from themeloom.operators.stop_lists import StopLists


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Reduce job startup overhead, which dominates the runtime on small test inputs.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to catch dates accidentally computed in the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with low broadcast and block size limits, so small inputs exercise large-scale code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, 300)
    session.conf.set(BLOCK_CELLS_SETTING, 1500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("library")
    awkward_library.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def stop_lists(spark):
    rows = [
        ("English", "the"),
        ("English", "and"),
        ("English", "of"),
        ("German", "die"),
        ("German", "und"),
    ]
    return StopLists(spark.createDataFrame(rows, "lang string, word string"))


@pytest.fixture
def settings(spark):
    """Return a context manager that sets Spark session config values and unsets them on exit."""

    @contextmanager
    def override_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)

    return override_conf
