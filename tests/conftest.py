import os

import pytest
from pyspark.errors import StreamingQueryException

from forgetide import build_session
from tests.feeds import make_edge_case_tables, write_feed
from tests.support import FakeTopic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, so every test also checks time zone independence."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("forgetide tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_feed():
    """Return the path to a feed of about 15,000 archived events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_feed():
    """Return the path to a feed ten times the size of ``sample_feed``, enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_feed(tmp_path_factory):
    return write_feed(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a streaming job and fails it between the ``after`` method's write and the batch commit."""

    def run_until_crash(run, after):
        original_write = getattr(*after)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(*after, write_then_fail)
            run()

    return run_until_crash
