"""Tests for read consistency of the live dashboard across refreshes."""

import pytest
from pyspark.sql import functions as F
from forgetide.jobs.dashboard import refresh_dashboard
from forgetide.schemas import PUSH
from forgetide.sources.panels import read_panels, write_panels
from forgetide.sources.parquet_table import open_activity_table
from tests.support import create_activity_df, at, window

LATER_DAY = "2024-01-09"


@pytest.fixture
def table(spark, tmp_path):
    return open_activity_table(spark, str(tmp_path / "table"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "panels")


def total(spark, output):
    return read_panels(spark, output)["kpi"].first().total_events


def test_readers_see_consistent_snapshot_across_successful_and_failed_refreshes(
    spark, output
):
    refresh_dashboard(create_activity_df(spark, [window("12:00", 1)]), output)
    snapshot = read_panels(spark, output)
    refresh_dashboard(create_activity_df(spark, [window("12:00", 2)]), output)
    failing_panels = {
        **snapshot,
        "top": snapshot["top"].withColumn(
            "position", F.raise_error("simulated crash").cast("int")
        ),
    }
    with pytest.raises(Exception, match="simulated crash"):
        write_panels(spark, output, failing_panels)

    def collect_counts(panels):
        return {
            df.first()["total_events" if name == "kpi" else "event_count"]
            for name, df in panels.items()
        }

    assert (collect_counts(snapshot), collect_counts(read_panels(spark, output))) == (
        {1},
        {2},
    )
    for count in (3, 4):
        refresh_dashboard(create_activity_df(spark, [window("12:00", count)]), output)
    assert collect_counts(read_panels(spark, output)) == {4}
