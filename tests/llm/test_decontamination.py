import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgetide.llm.decontamination import decontaminate, find_contamination
from forgetide.llm.fm_index import FMIndex, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKEN_ID_LISTS = st.lists(st.sampled_from([1, 2, 3, 70_000]), max_size=150)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


@settings(deadline=None)
@given(TOKEN_ID_LISTS)
def test_suffix_array_is_sorted(token_ids):
    sequence = [*token_ids, 0]
    assert build_suffix_array(np.array(sequence)).tolist() == sorted(
        range(len(sequence)), key=lambda i: sequence[i:]
    )


@settings(deadline=None)
@given(TOKEN_ID_LISTS.filter(len), st.data(), st.sampled_from([1, 3, 8]))
def test_fm_index_locates_all_occurrences(token_ids, data, sample_rate):
    pattern = data.draw(st.lists(st.sampled_from(token_ids), min_size=1, max_size=4))
    index = FMIndex(np.array(token_ids), sample_rate)
    (start,), (end,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(token_ids)) if token_ids[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 150, "block_bytes": 60}], ids=["whole", "in parts"]
)
def test_hits_and_spans_match_brute_force_regardless_of_sharding(spark, sizes):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "😀x", "c9"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        ("long", make_text(9)),
        ("twice", make_text(6)),
        ("twice", make_text(4)),
        ("short", "é 😀X"),
        (None, make_text(5)),
        ("no", ""),
    ]
    texts = [*(make_text(rng.randrange(60)) for _ in range(40)), *EDGE_CASE_TEXTS]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        window=4,
        **sizes,
    )
    expected = brute_force.contamination(texts, items, window=4)
    for row, (num_words, hit_positions, item_ids) in zip(
        result_df.orderBy("doc_id").collect(), expected, strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            num_words,
            len(hit_positions),
            sorted(item_ids),
        )
        assert [
            i for span in row.spans for i in range(span.first_word, span.end_word)
        ] == sorted(hit_positions)
        for span in row.spans:
            assert span.end_word not in hit_positions
            span_text = row.text[span.start : span.end]
            assert (
                plain_words(span_text)
                == plain_words(row.text)[span.first_word : span.end_word]
            )


def test_matches_do_not_cross_document_boundaries(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["one two", "three four"]),
        create_benchmark_df(spark, [("q", "two three")]),
    )
    assert collect_sorted_rows(result_df, "n_hit") == [(0,), (0,)]


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    benchmark_text = "Was ist DIE Antwort"
    filler = generate_text(1, 76)
    texts = [
        f"{filler} was ist die antwort",
        f"é {filler} (was, ist die Antwort)",
        filler,
        None,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "spans", "document", "contaminated", "edited"
    )
    clean_df = decontaminate(
        docs_df, create_benchmark_df(spark, [("q", benchmark_text)])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text", "n_chars", "spans") == [
        (1, f"é {filler} ()", len(filler) + 5, "mine"),
        (2, filler, len(filler), "mine"),
        (3, None, None, "mine"),
    ]
    assert (
        collect_sorted_rows(
            find_contamination(docs_df, create_benchmark_df(spark, [])),
            "contaminated",
            "document",
        )
        == [(False, "mine")] * 4
    )
