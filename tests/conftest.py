"""Shared fixtures, including the Spark session and the study datasets used to test jobs."""

import os

import pytest
from pyspark import cloudpickle

import tests
from termjury import Table, build_session
from termjury.sources.scratch import unique_name
from tests.awkward import write_edge_case_study
from tests.clients import CallLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            # Use a large UTC offset to expose jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    cloudpickle.register_pickle_by_value(tests)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_study():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory):
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory):
    return write_edge_case_study(tmp_path_factory.mktemp("empty"), scale=0)


@pytest.fixture(scope="session", params=["sample_study", "awkward_study"])
def any_study(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for tables that do not exist yet. The space in the path is deliberate."""

    def make_table(label: str = "results") -> Table:
        name = unique_name(label)
        return Table(spark, name, str(tmp_path / "my tables" / name))

    return make_table


@pytest.fixture
def table(new_table):
    return new_table()


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path / "calls.jsonl")


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
