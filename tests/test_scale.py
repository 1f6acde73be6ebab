"""Tests for partitioning, skew handling and physical query plans."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from forgetide import WindowSpec
from forgetide.operators import ordering, skew, windows
from forgetide.plans.catalog import QUERIES
from forgetide.schemas import LONG, STRING, make_schema
from forgetide.session import session_settings
from forgetide.streaming import conversions
from tests.support import create_df, get_query_plan, collect_sorted_rows


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("rows_per_slice", [5, 1_000])
def test_preceding_aggregates_span_slice_boundaries(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "", 'é"', "z"]), key, rng.choice([None, -3, 5, key]))
        for key in range(-9, 140)
    ]
    rng.shuffle(rows)

    expected = []
    for group in sorted({row[0] for row in rows}):
        group_rows = sorted(row for row in rows if row[0] == group)
        prefix_sums = accumulate((value or 0 for _, _, value in group_rows), initial=0)
        for index, (row, total) in enumerate(zip(group_rows, prefix_sums)):
            preceding_max = max(
                (value for _, _, value in group_rows[:index] if value is not None),
                default=None,
            )
            expected.append(
                (
                    *row,
                    total,
                    preceding_max,
                    group_rows[index - 1][1] if index else None,
                )
            )

    result_df = ordering.with_preceding_aggregates(
        create_df(spark, rows, make_schema(group=STRING, key=LONG, value=LONG)),
        ["key"],
        ["group"],
        total=ordering.preceding_sum(F.col("value")),
        largest=ordering.preceding_max(F.col("value")),
        previous=ordering.previous_row("key"),
    )
    assert (
        collect_sorted_rows(
            result_df, "group", "key", "value", "total", "largest", "previous.key"
        )
        == expected
    )


def test_global_row_numbering_is_distributed_across_partitions(spark):
    numbered_df = ordering.with_row_number(spark.range(20_000), [-F.col("id")])
    assert numbered_df.filter(F.col("position") != 20_000 - F.col("id")).isEmpty()
    assert get_max_partition_rows(numbered_df.filter("position > 0")) < 8_000


@pytest.fixture
def skewed(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    return spark.range(3_000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 100 END")
    )


@pytest.mark.parametrize("listed", [1, 1_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, skewed, how, listed):
    monkeypatch.setattr(skew, "LISTED_KEYS", listed)
    lookup_df = create_df(
        spark,
        [(7, "a"), (7, "b"), (10, "c"), (None, "d")],
        make_schema(key=LONG, label=STRING),
    )
    assert collect_sorted_rows(
        skew.salted_join(skewed, lookup_df, "key", how=how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_hot_key_is_salted_into_multiple_join_keys(skewed):
    hot_keys = skew.HotKeys.of(skewed, "key")
    assert (
        hot_keys.spread(skewed)
        .groupBy(*hot_keys.join_key)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_hot_keys_beyond_list_limit_are_also_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_KEY_ROWS", 50)
    monkeypatch.setattr(skew, "LISTED_KEYS", 3)
    df = spark.range(1_500).withColumn(
        "key", F.expr("CASE WHEN id < 300 THEN -1 WHEN id < 1400 THEN id % 20 END")
    )
    hot_keys = skew.HotKeys.crowded(df, "key")
    assert sum(map(len, hot_keys.hashes_by_salts.values())) == 3

    renamed_keys = hot_keys.under("other")
    salted_df = renamed_keys.spread(df.toDF("id", "other"))
    assert (
        salted_df.groupBy(*renamed_keys.join_key).count().agg(F.max("count")).first()[0]
        < 25
    )
    pairs_df = hot_keys.join(df, df.toDF("partner", "key"))
    assert pairs_df.columns == ["key", "id", "partner"]
    assert pairs_df.count() == pairs_df.distinct().count() == 300**2 + 20 * 55**2


def test_watch_to_fork_matching_distributes_skewed_actor_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(conversions, "PAIRS_PER_SHARE", 2_000)
    event_times_df = spark.sql(
        "SELECT 'al' AS actor_login, 'a/b' AS repository_name, TIMESTAMP_NTZ '1970-01-01' AS window_start,"
        " shuffle(sequence(0L, 599L)) AS watches, sequence(0L, 599L) AS forks"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        matches_df = conversions._match_watches_to_forks(event_times_df, 300)
        assert matches_df.count() == matches_df.distinct().count() == 300 * 301
        assert get_max_partition_rows(matches_df) < 300 * 301 / 5


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_window_activity_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr(windows, "BLOCKS_PER_TASK", 500)
    events_df = spark.range(size).selectExpr(
        "string(id) AS repo_name",
        "'PushEvent' AS type",
        "TIMESTAMP_NTZ '2024-01-01' AS created_time",
    )
    specs = [WindowSpec("5 minutes", "5 minutes"), WindowSpec("1 hour", "1 hour")]
    activity_df = windows.window_activity_for_specs(events_df, specs)
    assert activity_df.count() == 2 * size and get_max_partition_rows(activity_df) < 650


def test_filters_and_projections_are_pushed_down(spark, sample_feed, capsys):
    plan = get_query_plan(QUERIES["top_repositories"](spark, sample_feed), capsys)
    assert "PushedFilters: [In(event_type" in plan
    assert (
        "ReadSchema: struct<repository_name:string,event_type:string,event_count:bigint>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert "body" not in get_query_plan(
        QUERIES["poll_health"](spark, sample_feed), capsys
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("raw_page_scan", 0),
        ("flatten_events", 0),
        ("decode_messages", 0),
        ("dedup_events", 1),
    ],
)
def test_core_queries_avoid_python_udfs_and_repeated_json_parsing(
    spark, sample_feed, capsys, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, sample_feed), capsys)
    assert plan.count(") Exchange") == shuffles
    assert plan.count("from_json(") <= 1
    assert "Python" not in plan
    assert ("partial_" in plan) == (shuffles > 0)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_k_df = ordering.top_k_per_group(df, ["group"], [F.desc("id")], 1)
    assert "Partial" in get_query_plan(top_k_df, capsys)
    assert collect_sorted_rows(top_k_df) == [(98, 0, 1), (99, 1, 1)]
