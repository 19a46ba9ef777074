import os

import pytest
from pyspark.sql import SparkSession

from reelmill.runtime import settings
from reelmill.runtime.scratch import clear_scratch
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_settings

# Thresholds low enough that a few dozen rows exercise the code paths for very large tables.
LARGE_TABLE_LIMITS = {
    settings.BROADCAST_BYTES.key: -1,
    settings.HOT_KEY_ROWS.key: 8,
    settings.TILE_ROWS.key: 4,
    settings.SINGLE_TASK_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def large_table_limits(spark):
    with session_settings(spark, LARGE_TABLE_LIMITS):
        yield


@pytest.fixture(params=["default limits", "large table limits"])
def either_limits(request, spark):
    with session_settings(
        spark, LARGE_TABLE_LIMITS if request.param == "large table limits" else {}
    ):
        yield


@pytest.fixture(params=["ansi", "legacy"])
def either_sql_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param == "ansi"}):
        yield
