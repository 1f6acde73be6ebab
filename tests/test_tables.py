"""Tests for the Parquet and JDBC activity tables and the merge-on-read state table."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forgetide.operators import views
from forgetide.schemas import PUSH
from forgetide.sources import database, state_table
from forgetide.sources.database import DIALECTS, DatabaseError, JdbcTable, get_jdbc_url
from forgetide.sources.files import StoragePath
from forgetide.sources.layout import HOURLY_ACTIVITY_LAYOUT, partition_date
from forgetide.sources.parquet_table import (
    ParquetTable,
    IncompleteWriteError,
    open_activity_table,
)
from forgetide.sources.state_table import MergeOnReadTable
from forgetide.streaming.live_tables import REPOSITORY_STATE_LAYOUT
from tests.support import (
    DAY,
    create_activity_df,
    at,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    window,
)

NEXT_DAY = "2024-01-02"


@pytest.fixture
def by_day(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


@pytest.fixture
def by_hour(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), HOURLY_ACTIVITY_LAYOUT)


@pytest.fixture
def relational(spark, tmp_path):
    return JdbcTable(
        spark, get_jdbc_url(spark, str(tmp_path / "database")), connections=3
    )


@pytest.fixture(params=["by_day", "by_hour", "relational"])
def table(request):
    table = request.getfixturevalue(request.param)
    table.ensure()
    return table


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def measure_bytes_written(spark, operation):
    storage_stats = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    bytes_before = storage_stats.getLong("bytesWritten")
    operation()
    return storage_stats.getLong("bytesWritten") - bytes_before


def test_upsert_overwrites_counts_and_is_idempotent(spark, table):
    assert table.read().isEmpty()
    table.upsert(
        create_activity_df(spark, [window("23:58", 5, "a"), window("23:58", 1, "b")])
    )
    batch_df = create_activity_df(
        spark, [window("23:58", 3, "a"), window("00:01", 2, "c", day=NEXT_DAY)]
    )
    expected = [
        window("23:58", 3, "a"),
        window("23:58", 1, "b"),
        window("00:01", 2, "c", day=NEXT_DAY),
    ]

    assert set(map(partition_date, table.upsert(batch_df))) == {
        date(2024, 1, 1),
        date(2024, 1, 2),
    }
    assert collect_sorted_rows(table.read()) == expected
    table.ensure()
    table.upsert(batch_df)
    assert table.upsert(batch_df.limit(0)) == set()
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(since=date(2024, 1, 2))) == expected[2:]


def test_keys_match_exactly_and_round_trip_unchanged(spark, table):
    names = ["a", "A", "a ", "a |", "a|", "", " ", "é😀'", "x" * 1_000]
    rows = [
        window("02:30", 2**40 + index, name, day="2024-03-10")
        for index, name in enumerate(names)
    ]
    table.upsert(create_activity_df(spark, rows))
    assert collect_sorted_rows(table.read()) == sorted(rows)


def test_mid_batch_failure_leaves_table_unchanged(spark, table):
    table.upsert(create_activity_df(spark, [window("12:00", 1)]))
    batch_df = create_activity_df(
        spark, [window("12:00", 2), window("12:01", 0)]
    ).repartition(2)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(batch_df.withColumn("event_count", F.expr("4 div event_count")))
    assert collect_sorted_rows(table.read()) == [window("12:00", 1)]


def test_upsert_does_not_rewrite_unaffected_partitions(spark, by_day, tmp_path):
    by_day.ensure()
    by_day.upsert(
        create_activity_df(
            spark, [window("12:00", 1), window("12:00", 1, day=NEXT_DAY)]
        )
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "table" / "window_date=2024-01-01")
    by_day.upsert(create_activity_df(spark, [window("12:00", 2, day=NEXT_DAY)]))
    assert (
        mtimes_before
        and get_parquet_mtimes(tmp_path / "table" / "window_date=2024-01-01")
        == mtimes_before
    )
    assert not get_parquet_mtimes(tmp_path / "table" / "_staging")


def test_recovers_from_crash_during_partition_swap_without_data_loss(
    spark, by_day, tmp_path, monkeypatch
):
    by_day.ensure()
    by_day.upsert(
        create_activity_df(spark, [window("12:00", 1, "a"), window("12:00", 1, "b")])
    )

    def failing_publish(_rows):
        (tmp_path / "table" / "window_date=2024-01-01").rename(tmp_path / "gone")
        raise OSError("crash")

    monkeypatch.setattr(by_day, "_publish", failing_publish)
    with pytest.raises(OSError):
        by_day.upsert(create_activity_df(spark, [window("12:00", 2, "a")]))

    reopened_table = ParquetTable(spark, str(tmp_path / "table"))
    with pytest.raises(IncompleteWriteError):
        reopened_table.read()
    reopened_table.ensure()
    assert collect_sorted_rows(reopened_table.read()) == [
        window("12:00", 2, "a"),
        window("12:00", 1, "b"),
    ]
    reopened_table.upsert(create_activity_df(spark, [window("12:00", 3, "a")]))
    reopened_table.ensure()
    assert collect_sorted_rows(reopened_table.read()) == [
        window("12:00", 3, "a"),
        window("12:00", 1, "b"),
    ]


def test_crash_between_partition_swaps_fails_reads_until_recovery(
    spark, by_day, monkeypatch
):
    initial_rows = [
        window("12:00", 1, name, day=day) for day in (DAY, NEXT_DAY) for name in "ab"
    ]
    updated_rows = [window("12:00", 2, "a", day=day) for day in (DAY, NEXT_DAY)]
    by_day.ensure()
    by_day.upsert(create_activity_df(spark, initial_rows))
    original_move_to = StoragePath.move_to

    def fail_on_second_partition(source, target):
        if NEXT_DAY in target.path:
            raise OSError("crash")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(StoragePath, "move_to", fail_on_second_partition)
        by_day.upsert(create_activity_df(spark, updated_rows))
    with pytest.raises(IncompleteWriteError):
        by_day.scan()
    by_day.ensure()
    assert collect_sorted_rows(by_day.read()) == sorted(
        updated_rows + initial_rows[1::2]
    )


def test_single_row_upsert_write_size_is_independent_of_other_hourly_partitions(
    spark, tmp_path
):
    def measure_upsert_bytes(rows_in_other_hours):
        table = open_activity_table(spark, str(tmp_path / str(rows_in_other_hours)))
        table.ensure()
        other_rows = [
            window(f"{n % 4:02}:00", n, f"repository/{n}")
            for n in range(rows_in_other_hours)
        ]
        table.upsert(
            create_activity_df(
                spark, [*other_rows, window("12:00", 1, "a"), window("12:00", 1, "b")]
            )
        )
        return measure_bytes_written(
            spark,
            lambda: table.upsert(create_activity_df(spark, [window("12:00", 2, "a")])),
        )

    assert measure_upsert_bytes(50_000) < 1.2 * measure_upsert_bytes(500)


def test_partition_rewrite_writes_unchanged_rows_once(spark, by_day):
    by_day.ensure()
    by_day.upsert(
        create_activity_df(
            spark, [window("12:00", n, f"repository/{n}") for n in range(50_000)]
        )
    )
    bytes_written = measure_bytes_written(
        spark, lambda: by_day.upsert(create_activity_df(spark, [window("12:00", 2)]))
    )
    assert bytes_written < 1.2 * by_day.folder_of(DAY).size()


def states(spark, counts):
    rows = [
        (repo_id, f"name/{repo_id}", PUSH, at("10:00"), at("12:00"), count)
        for repo_id, count in counts.items()
    ]
    return create_df(spark, rows, REPOSITORY_STATE_LAYOUT.schema)


def test_state_upsert_write_size_is_independent_of_repository_count(spark, tmp_path):
    def measure_upsert_bytes(repo_count):
        table = MergeOnReadTable(
            spark, str(tmp_path / str(repo_count)), REPOSITORY_STATE_LAYOUT
        )
        table.ensure()
        table.upsert(states(spark, dict.fromkeys(range(repo_count), 1)))
        return measure_bytes_written(
            spark, lambda: [table.upsert(states(spark, {7: count})) for count in (2, 3)]
        )

    assert measure_upsert_bytes(50_000) < 1.2 * measure_upsert_bytes(500)


@pytest.mark.parametrize(
    "limit, value", [("MIN_BYTES_TO_FOLD", 0), ("MAX_CHANGE_FILES", 1)]
)
def test_state_compaction_keeps_latest_rows(spark, tmp_path, monkeypatch, limit, value):
    monkeypatch.setattr(state_table, limit, value)
    table = MergeOnReadTable(spark, str(tmp_path), REPOSITORY_STATE_LAYOUT)
    expected = {}
    table.ensure()
    for batch in ({1: 1, 2: 1}, {2: 2}, {2: 3, 3: 1}, {3: 2}, {3: 2}):
        table.upsert(states(spark, batch))
        expected |= batch
        assert collect_sorted_rows(table.read(), "repo_id", "event_count") == sorted(
            expected.items()
        )
    assert (2, 2) not in collect_sorted_rows(
        spark.read.parquet(*table.read().inputFiles()), "repo_id", "event_count"
    )


def test_large_upsert_is_split_across_transactions(spark, relational, monkeypatch):
    monkeypatch.setattr(database, "ROWS_PER_TRANSACTION", 2)
    relational.ensure()
    for count in (1, 2):
        rows = [window(f"1{hour}:00", count) for hour in range(3 + 2 * count)]
        relational.upsert(create_activity_df(spark, rows))
        assert collect_sorted_rows(relational.read()) == rows


def test_upsert_changes_versions_of_updated_partitions_only(spark, table):
    table.upsert(
        create_activity_df(
            spark, [window("12:00", 1), window("12:00", 1, day=NEXT_DAY)]
        )
    )
    versions_before = table.versions()
    updated_partitions = table.upsert(
        create_activity_df(spark, [window("12:00", 2, day=NEXT_DAY)])
    )
    assert {
        partition for partition, _ in table.versions().items() - versions_before.items()
    } == updated_partitions
    assert (
        collect_sorted_rows(table.scan(updated_partitions), "event_count") == [(2,)]
        and table.scan([]).isEmpty()
    )


def test_read_fails_for_missing_table(by_day):
    with pytest.raises(FileNotFoundError):
        by_day.read()


def test_read_requires_matching_layout(spark, by_day, by_hour, tmp_path, capsys):
    by_hour.ensure()
    by_hour.upsert(
        create_activity_df(
            spark, [window("12:00", 1), window("12:00", 2, day=NEXT_DAY)]
        )
    )
    with pytest.raises(FileNotFoundError):
        by_day.read()
    views.register_views(open_activity_table(spark, str(tmp_path / "table")).scan())
    recent_df = views.sql_recent_activity(spark, now=at("12:30", NEXT_DAY))
    assert collect_sorted_rows(recent_df) == [window("12:00", 2, day=NEXT_DAY)]
    assert (
        ">= 2024-01-02)"
        in get_query_plan(recent_df, capsys)
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )


def test_ensure_rejects_path_containing_other_data(spark, by_day, by_hour, tmp_path):
    by_day.ensure()
    with pytest.raises(ValueError, match="holds a table of"):
        by_hour.ensure()
    with pytest.raises(ValueError, match="already in use"):
        ParquetTable(spark, str(tmp_path)).ensure()


def test_recent_activity_prunes_partitions_and_files_are_sorted(spark, by_day, capsys):
    by_day.ensure()
    by_day.upsert(
        create_activity_df(
            spark,
            [window("12:00", 1)]
            + [window("12:00", 1, name, day=NEXT_DAY) for name in "dbca"],
        )
    )
    views.register_views(by_day.scan())
    recent_df = views.sql_recent_activity(spark, now=at("12:30", NEXT_DAY))
    plan = get_query_plan(recent_df, capsys)
    assert ">= 2024-01-02)" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "GreaterThanOrEqual(window_start" in plan
    assert [row.repository_name for row in recent_df.collect()] == list("abcd")


def test_catalog_table_reflects_upserts_and_dropped_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), catalog_name="listed_activity")
    table.ensure()
    table.upsert(
        create_activity_df(
            spark, [window("12:00", 1), window("12:00", 2, day=NEXT_DAY)]
        )
    )
    assert collect_sorted_rows(spark.table("listed_activity"), "event_count") == [
        (1,),
        (2,),
    ]
    table.drop_partitions(["2024-01-01"])
    table.upsert(create_activity_df(spark, [window("12:00", 3, day=NEXT_DAY)]))
    assert collect_sorted_rows(spark.table("listed_activity"), "event_count") == [(3,)]


def test_recreated_partition_contains_only_new_rows(spark, by_day):
    by_day.ensure()
    by_day.upsert(create_activity_df(spark, [window("12:00", 1)]))
    by_day.drop_partitions(["2024-01-01"])
    assert by_day.read().isEmpty()
    by_day.upsert(create_activity_df(spark, [window("13:00", 2)]))
    assert collect_sorted_rows(by_day.read()) == [window("13:00", 2)]


def test_database_rolls_back_batch_on_constraint_violation(spark, relational):
    relational.ensure()
    relational.upsert(create_activity_df(spark, [window("12:00", 1)]))
    relational.execute("ALTER TABLE repository_activity ADD CHECK (event_count >= 0)")
    with pytest.raises(DatabaseError):
        relational.upsert(
            create_activity_df(spark, [window("12:00", 2), window("12:01", -1)])
        )
    assert collect_sorted_rows(relational.read()) == [window("12:00", 1)]


def test_jdbc_table_validates_settings_and_omits_password_from_address(spark):
    with pytest.raises(ValueError, match="must start with"):
        JdbcTable(spark, "jdbc:unknown://host/db")
    with pytest.raises(ValueError, match="plain table name"):
        JdbcTable(spark, "jdbc:postgresql://host/db", "activity; DROP TABLE x")
    # Dummy password, used only in this test.
    assert (
        "made-up"
        not in JdbcTable(spark, "jdbc:postgresql://host/db?password=made-up").address
    )


def test_postgresql_statements():
    dialect = DIALECTS["postgresql"]
    assert dialect.create_table("t").count("NOT NULL") == 5
    assert (
        "PRIMARY KEY (window_start, window_end, repository_name, event_type)"
        in dialect.create_table("t")
    )
    assert "DO UPDATE SET event_count = excluded.event_count" in dialect.merge("t", "s")
