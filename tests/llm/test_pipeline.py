"""Integration tests for the corpus pipeline. The password is a dummy value."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forgetide.llm.queries import read_corpus
from forgetide.session import materialize_as_table
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_packed_sequences_reflect_all_filters_and_redactions(
    spark, tmp_path, tokenizer_file
):
    benchmark_text = generate_text("item", 20)
    original = generate_text("original", 200)
    long_text = generate_text("long", 500)
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    dropped_rows = [
        (50, "123 456"),
        (51, None),
        (52, original),
        (53, f"{original} ka"),
        (54, f"{generate_text(54, 50)} {benchmark_text}"),
    ]
    retained_rows = [
        (40, original),
        (41, f"{long_text} {benchmark_text}."),
        (42, f"{generate_text(42, 50)} password=0123456789abcdef ka"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        clean_rows + dropped_rows + retained_rows,
        benchmark=[(1, benchmark_text)],
    )

    expected_texts = {n: text for n, text, _ in clean_rows} | {
        40: original,
        41: f"{long_text} .",
        42: f"{generate_text(42, 50)} [SECRET] ka",
    }
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in packed_rows
    ) == [
        (n, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for n, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES[:-1], ids=dict(corpus_pipeline.STAGES[:-1])
)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, corpora, name, stage):
    docs = with_conflicting_columns(
        read_corpus(spark, corpora["awkward"]),
        "score",
        "spans",
        "secrets",
        "document",
        "text_key",
    )
    output_df = materialize_as_table(stage(spark, docs, corpora["awkward"]), name)
    assert output_df.dtypes == docs.dtypes
    assert {*range(30), 231} <= {
        row.doc_id
        for row in output_df.filter("document = 'mine'").select("doc_id").collect()
    }


@pytest.mark.parametrize("labelled", [["aa"], ["aa", "bb"]])
def test_language_filter_drops_gibberish_and_unknown_languages_but_keeps_short_texts(
    spark, labelled
):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(labelled * 10)
    ]
    clean_rows += [
        (30, generate_text("short", 2), None),
        (31, generate_text("long", 2_000), None),
    ]
    # The gibberish and foreign-language sentences are synthetic test data.
    rejected_texts = [
        "z" * 500,
        "qx7 vv0 jjw 9fq " * 40,
        "qxw",
        "это другой язык " * 9,
        "le chat dort sous la table " * 900,
    ]
    docs = create_documents_df(
        spark,
        clean_rows + [(40 + n, text, None) for n, text in enumerate(rejected_texts)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n, *_ in clean_rows
    ]


def test_empty_corpus_produces_no_sequences(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()
