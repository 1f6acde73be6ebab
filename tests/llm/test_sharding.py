import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgetide.llm.search_tree import SearchTree
from forgetide.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    fit_into_shards,
    with_sizes,
    write_shards,
)
from forgetide.operators import skew
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows

DESCENDING_SIZE_LISTS = st.lists(st.integers(1, 40), max_size=80).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def histogram(sizes):
    return np.array(sorted(Counter(sizes).items(), reverse=True), np.int64).reshape(
        -1, 2
    )


def get_shard_assignments(plan):
    return np.repeat(plan.shards, np.diff(plan.ends, prepend=0)).tolist()


def assign_shards_sequentially(sizes, capacity):
    free_space, assignments = [], []
    for size in sizes:
        _, shard = min(
            ((free, shard) for shard, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        assignments.append(shard)
    return assignments


def test_search_tree_stays_ordered_and_balanced():
    rng = random.Random(6)
    tree = SearchTree()
    keys = set()
    for i in range(3_000):
        if rng.random() < 0.6:
            keys.add(key := (rng.choice([i, rng.randrange(3_000)]), i))
            tree.add(key)
        else:
            lower_bound = (rng.randrange(3_000), 0)
            expected = min((key for key in keys if key >= lower_bound), default=None)
            assert tree.pop_at_least(lower_bound) == expected
            keys.discard(expected)
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@settings(deadline=None)
@given(DESCENDING_SIZE_LISTS, st.integers(1, 100))
def test_histogram_packing_matches_sequential_best_fit(sizes, capacity):
    assert get_shard_assignments(
        best_fit_decreasing(histogram(sizes), capacity)
    ) == assign_shards_sequentially(sizes, capacity)


@settings(deadline=None)
@given(DESCENDING_SIZE_LISTS, st.integers(1, 9))
def test_fixed_shard_count_produces_balanced_shards(sizes, num_shards):
    loads = np.bincount(
        get_shard_assignments(fit_into_shards(histogram(sizes), num_shards)) or [0],
        sizes or [0],
    )
    assert len(loads) <= num_shards and loads.max() <= sum(sizes) / num_shards + max(
        sizes, default=0
    )


def test_oversized_group_gets_own_shard_and_other_shards_stay_balanced():
    sizes = [5_000] + [10] * 700
    assert (
        np.bincount(
            get_shard_assignments(fit_into_shards(histogram(sizes), 8)), sizes
        ).tolist()
        == [5_000] + [1_000] * 7
    )


def test_spark_shard_assignment_matches_sequential_best_fit(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    rng = random.Random(7)
    rows = [
        (n, "é" * rng.randrange(30), rng.choice(["hot", f"g{rng.randrange(40):02}"]))
        for n in range(200)
    ]
    rows += [(None, None, None), (0, "x", None), (0, "x", None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "shard", "key", "row", "size", "_slice"
    )
    assigned_df = assign_shards(with_sizes(docs, F.col("lang")), capacity=300)

    group_sizes = Counter()
    for _, text, group in rows:
        group_sizes[group or ""] += len((text or "").encode()) + 1
    groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))
    shard_by_group = dict(
        zip(
            groups,
            assign_shards_sequentially([group_sizes[group] for group in groups], 300),
            strict=True,
        )
    )
    actual = collect_sorted_rows(assigned_df, "shard", "slot", "lang", "doc_id", "key")
    assert Counter(
        (shard, lang, doc_id, key) for shard, _, lang, doc_id, key in actual
    ) == Counter(
        (shard_by_group[group or ""], group, doc_id, "mine")
        for doc_id, _, group in rows
    )
    row_counts = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot)
        for shard in range(len(row_counts))
        for slot in range(row_counts[shard])
    ]

    write_shards(assigned_df, str(tmp_path / "shards"))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")),
            "shard",
            "slot",
            "lang",
            "doc_id",
            "key",
        )
        == actual
    )


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_assign_shards_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(with_sizes(create_documents_df(spark, [])), **limits)
