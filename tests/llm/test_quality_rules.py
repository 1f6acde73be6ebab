import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgetide.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from forgetide.llm.quality_rules import with_quality, with_signals
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows


def article(seed, end="."):
    return "\n".join(generate_text(f"{seed} {line}", 20) + end for line in range(6))


def test_signal_counts_match_brute_force(spark):
    rng = random.Random(9)
    fragments = ["a ", "a ", "A ", "é😀 ", "#", "\n", "\n", "\r\n", " ", "\t"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    signals_df = with_signals(
        with_conflicting_columns(
            create_documents_df(spark, texts), "words", "n_words", "document"
        )
    )
    counts = collect_sorted_rows(
        signals_df,
        "doc_id",
        "words",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == [
        (doc_id, "mine", *brute_force.quality_counts(text))
        for doc_id, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_labels_and_beats_all_rules_pass_baseline(
    spark,
):
    rng = np.random.default_rng(10)
    accuracy_on_good = np.array([0.98, 0.95, 0.9, 0.7, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.7, 0.5])
    true_labels = np.where(rng.random(20_000) < 0.7, GOOD, BAD)[:, None]
    votes = np.where(
        rng.random((20_000, 5))
        < np.where(true_labels == GOOD, accuracy_on_good, accuracy_on_bad),
        true_labels,
        -true_labels,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes_df = spark.createDataFrame(
        np.hstack([true_labels, votes]).tolist(), ["truth", *"abcde"]
    )

    vote_columns = list(map(F.col, "abcde"))
    model = LabelModel.fit(votes_df, vote_columns)
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.03
    )
    correct_count = votes_df.filter(
        (model.probability_good(vote_columns) >= 0.5) == (F.col("truth") == GOOD)
    ).count()
    assert correct_count > 1.3 * np.sum(
        (votes != BAD).all(axis=1) == (true_labels[:, 0] == GOOD)
    )


def test_quality_score_tolerates_one_failed_rule_but_rejects_spam(spark, capsys):
    spam_texts = [
        " | ".join(generate_text(n, 40).upper().split()) + "\nbuy now!!" * 8
        for n in range(20)
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [article("odd", end=""), None, *map(article, range(80)), *spam_texts]
        ),
        "quality",
    )
    scored_df = with_quality(with_signals(docs))
    unpunctuated_row, null_row, *other_rows = scored_df.orderBy("doc_id").collect()
    assert BAD in unpunctuated_row.votes and unpunctuated_row.quality > 0.5
    assert set(null_row.votes) == {ABSTAIN} and null_row.quality == pytest.approx(
        0.8, abs=0.02
    )
    assert [row.quality > 0.5 for row in other_rows] == [True] * 80 + [False] * 20
    assert "Python" not in get_query_plan(scored_df, capsys)
