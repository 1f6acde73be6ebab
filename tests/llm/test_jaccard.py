import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgetide.llm import tiles
from forgetide.llm.jaccard import drop_near_duplicates, jaccard_join
from forgetide.llm.partenum import PartEnum, ShingleSets
from forgetide.operators import skew
from forgetide.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"new{rng.randrange(5)}"]
    return " ".join(words)


def generate_near_threshold_texts():
    """Generate (doc_id, text) rows with pairs at and near the similarity threshold for each small set size.

    Also includes a transitive chain, a loosely connected cluster, shared boilerplate and exact duplicates.
    """
    rng = random.Random(2)
    texts = [
        " ".join(f"w{size}.{n}" for n in range(length))
        for size in range(1, 70)
        for length in (
            size,
            size + size // 4,
            size + size // 4 + 1,
            size + size // 2 + 2,
        )
    ]
    texts += [
        " ".join(f"chain{n}" for n in range(start, start + 40))
        for start in range(0, 90, 3)
    ]
    texts += [
        apply_random_edits(generate_text("crowd", 80), rng.randrange(7), rng)
        for _ in range(90)
    ]
    texts += [
        f"{generate_text('footer', 12)} {generate_text(n, rng.randrange(9))}"
        for n in range(50)
    ]
    texts += [generate_text("copy", 30)] * 40 + [
        generate_text("copy", 30).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (0, texts[0]), (None, texts[1]), (None, "alone")]


@settings(deadline=None)
@given(
    st.integers(1, 3_000),
    st.sampled_from([30, 50, 80, 85, 100]),
    st.floats(0, 1),
    st.integers(),
)
def test_sets_at_similarity_threshold_share_a_signature(
    overlap, percent, split_ratio, seed
):
    num_differences = overlap * (100 - percent) // percent
    words = [f"{seed}.{n}" for n in range(overlap + num_differences)]
    split_index = int(split_ratio * num_differences)
    shingle_sets = ShingleSets.of(
        pa.array(
            [" ".join(words[: overlap + split_index]), " ".join(words[split_index:])]
        ),
        width=1,
    )
    set_indices, signatures = PartEnum(percent).signatures(shingle_sets)
    assert len(
        np.intersect1d(signatures[set_indices == 0], signatures[set_indices == 1])
    )


@pytest.mark.parametrize("width, percent, cell_sets", [(1, 80, 512), (3, 70, 7)])
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, cell_sets
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(skew, "CROWDED_KEY_ROWS", 10)
    rows = generate_near_threshold_texts()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_shingles", "owner", "text_key"
    )
    result_df = jaccard_join(docs_df, width, percent, cell_sets)
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        brute_force.find_near_duplicate_groups(rows, width, percent)
    )


def test_deduplication_keeps_one_row_with_min_id_per_component(spark):
    rows = generate_near_threshold_texts()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "identity", "repeat", "document"
    )
    deduplicated_df = drop_near_duplicates(docs_df, width=3, percent=70, cell_sets=7)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = {
        component_id
        for _, _, component_id, _ in brute_force.find_near_duplicate_groups(rows, 3, 70)
    }
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "repeat")) == {
        (doc_id, "mine"): 1 for doc_id in expected_ids
    }


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark, capsys):
    rows = [
        *((n, generate_text(n, 20)) for n in range(200)),
        *[(None, generate_text("repeated", 20))] * 100,
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
        plan_nodes = re.findall(
            r"^\(\d+\) (WindowGroupLimit|Exchange)",
            get_query_plan(deduplicated_df, capsys),
            re.MULTILINE,
        )
    assert plan_nodes[:2] == ["WindowGroupLimit", "Exchange"]
    assert deduplicated_df.count() == 201


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_compare, pair_counts = tiles.compare, []

    def compare_spy(cell_pairs_df, *args):
        pair_counts.append(cell_pairs_df.count())
        return original_compare(cell_pairs_df, *args)

    monkeypatch.setattr(tiles, "compare", compare_spy)
    cluster_df = create_documents_df(
        spark, [f"{generate_text('crowd', 100)} visitor{n % 900}" for n in range(1_000)]
    )
    assert (
        collect_sorted_rows(
            jaccard_join(cluster_df, cell_sets=10), "component_id", "n_links"
        )
        == [(0, 999)] * 1_000
    )
    assert sum(pair_counts) == 0
    assert collect_sorted_rows(
        drop_near_duplicates(cluster_df, cell_sets=10), "doc_id"
    ) == [(0,)]
    assert sum(pair_counts) <= 90
