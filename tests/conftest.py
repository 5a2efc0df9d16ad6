import os
from pathlib import Path

import pytest

from gridwright.plans.limits import BROADCAST_BYTES, TASK_ROWS
from gridwright.session import build_session
from tests.helpers import session_settings
from tests.odd_tables import write_empty, write_odd


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "3000",
        # Some tests deliberately drop shuffle output, causing many stage retries.
        "spark.stage.maxConsecutiveAttempts": "100",
        # The optimizing JIT compiler costs more time than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving exposes code that does not treat timestamps as wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("gridwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["ordinary", "odd", "empty"])
def tables(request, data_root, tmp_path_factory):
    """Return a directory with the regular, edge-case or empty variant of the standard tables."""
    if request.param == "ordinary":
        return data_root / "sf0.01"
    write_tables = write_odd if request.param == "odd" else write_empty
    return write_tables(data_root / "sf0.001", tmp_path_factory.mktemp(request.param))


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test twice: with default limits, and with limits low enough to force the large-input query plans."""
    limits = {
        BROADCAST_BYTES: "3000",
        TASK_ROWS: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits if request.param == "large" else {}):
        yield request.param
