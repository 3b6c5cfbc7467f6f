"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from contextlib import ExitStack

import pytest

from millrace.operators.joins import BROADCAST_BYTES, PAIRS_PER_TILE
from millrace.schemas import TABLE_SCHEMAS
from millrace.session import build_session
from tests.building import write_tables
from tests.odd_rows import generate_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")

# Hadoop spawns a process for each local file it writes, and VFORK is the cheapest launch mechanism.
JAVA_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Denver",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "200",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""

    def apply_settings(settings):
        for name, value in settings.items():
            previous_value = spark.conf.get(name, None)
            if previous_value is None:
                cleanup.callback(spark.conf.unset, name)
            else:
                cleanup.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)

    with ExitStack() as cleanup:
        yield apply_settings


@pytest.fixture
def as_if_large(configure):
    """Make joins behave as they do when nothing is small enough to broadcast."""
    configure(
        {
            BROADCAST_BYTES: 0,
            PAIRS_PER_TILE: 25,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def executed(spark):
    """Return a function listing the physical plans the test has executed, including micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    prior_executions = list_executions()
    baseline_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )

    def get_executed_plans():
        newest_first = list_executions().reverseIterator()
        plans = []
        while (
            newest_first.hasNext()
            and (execution := newest_first.next()).executionId() > baseline_id
        ):
            plans.append(execution.physicalPlanDescription())
        return plans[::-1]

    return get_executed_plans
