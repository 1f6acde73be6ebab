import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgetide import session
from forgetide.llm import context_mixing, context_table
from forgetide.llm.context_mixing import (
    Coder,
    Contexts,
    fit_context_mixing,
    score_texts,
)
from forgetide.llm.context_table import (
    NO_ENTRIES,
    ContextTable,
    Entries,
    BroadcastHead,
    count_contexts,
)
from forgetide.llm.ngrams import fit_kneser_ney
from forgetide.llm.perplexity import (
    classify_by_perplexity,
    score_ngrams,
    select_trusted_texts,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TRAINING_TEXTS = [generate_text(n, 150) for n in range(40)] + EDGE_CASE_TEXTS
EVALUATION_TEXTS = [
    generate_text("unseen", 300),
    generate_text("foreign", 50, "bb"),
    TRAINING_TEXTS[0].upper(),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def mixer(spark):
    return fit_context_mixing(create_documents_df(spark, TRAINING_TEXTS))


def bits(model, *texts):
    return Coder(
        model.contexts, model.table.head.value, NO_ENTRIES, model.start
    ).code_lengths(pa.array(texts))[0]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_kneser_ney_matches_brute_force_for_any_broadcast_size(spark, order):
    probability, log_probability = brute_force.kneser_ney(TRAINING_TEXTS, order)
    vocabulary = {
        token for text in TRAINING_TEXTS for token in brute_force.tokens(text)
    } | {" unknown"}
    context = tuple(TRAINING_TEXTS[0].split()[: order - 1])
    assert sum(probability((*context, token)) for token in vocabulary) == pytest.approx(
        1
    )

    model = fit_kneser_ney(create_documents_df(spark, TRAINING_TEXTS), order)
    docs = with_conflicting_columns(
        create_documents_df(spark, EVALUATION_TEXTS), "weight", "row", "n_tokens"
    )
    expected = [
        (doc_id, "mine", pytest.approx(log_probability(text), 1e-9))
        for doc_id, text in enumerate(EVALUATION_TEXTS)
    ]
    for head_keys in (0, 300, 10**6):
        assert (
            collect_sorted_rows(
                score_ngrams(docs, model, head_keys),
                "doc_id",
                "weight",
                "log10_probability",
            )
            == expected
        )


def test_sliced_model_matches_brute_force_with_duplicate_and_null_ids(spark):
    def extract_ngrams(text):
        padded = [" start"] * 2 + brute_force.tokens(text)
        return [
            tuple(padded[end - n : end])
            for end in range(3, len(padded) + 1)
            for n in (1, 2, 3)
        ]

    _, log_probability = brute_force.kneser_ney(TRAINING_TEXTS, 3)
    training_ngrams = {
        ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text)
    }
    rows = [
        *enumerate(EVALUATION_TEXTS),
        (0, EVALUATION_TEXTS[0]),
        (0, TRAINING_TEXTS[1]),
        (None, TRAINING_TEXTS[2]),
        (None, TRAINING_TEXTS[2]),
    ]
    model = fit_kneser_ney(create_documents_df(spark, TRAINING_TEXTS), slices=4)
    scored_rows = score_ngrams(
        create_documents_df(spark, rows).withColumn("kept_text", F.col("text")),
        model,
        300,
    ).collect()
    assert Counter((row.doc_id, row.kept_text) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert row.n_known == sum(
            ngram in training_ngrams for ngram in extract_ngrams(row.kept_text)
        )
        assert row.log10_probability == pytest.approx(
            log_probability(row.kept_text), 1e-9
        )


def test_sliced_model_is_never_fully_materialized(spark, monkeypatch):
    def get_stored_bytes():
        return sum(
            file.stat().st_size
            for file in Path(session.get_shared_dir(spark)).rglob("*.parquet")
        )

    def write_and_measure(df, path, original_write=session._write_and_read):
        materialized_df = original_write(df, path)
        disk_usage.append(get_stored_bytes())
        return materialized_df

    rng = random.Random(3)
    disk_usage = [get_stored_bytes()]
    tokenized_texts = [
        [f"w{rng.randrange(500)}" for _ in range(2_000)] for _ in range(100)
    ]
    ngrams = {
        tuple(words[i : i + n])
        for words in tokenized_texts
        for n in (2, 3)
        for i in range(len(words) - n + 1)
    }
    docs = create_documents_df(spark, [" ".join(words) for words in tokenized_texts])
    monkeypatch.setattr(session, "_write_and_read", write_and_measure)
    assert score_ngrams(docs, fit_kneser_ney(docs, slices=5)).count() == 100
    assert max(disk_usage) - disk_usage[0] < 8 * len(ngrams)


def test_materialized_row_count_is_independent_of_slice_count(spark):
    def list_parquet_files():
        return set(Path(session.get_shared_dir(spark)).rglob("*.parquet"))

    def count_materialized_rows(slices):
        model = fit_kneser_ney(
            create_documents_df(spark, TRAINING_TEXTS), order=2, slices=slices
        )
        existing_files = list_parquet_files()
        assert score_ngrams(
            create_documents_df(spark, EVALUATION_TEXTS), model
        ).count() == len(EVALUATION_TEXTS)
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files() - existing_files
        )

    assert count_materialized_rows(3) == count_materialized_rows(1)


def test_perplexity_quantiles_are_per_language_and_ties_share_a_bucket(spark):
    rows = [(n, "easy", 10, -10.0 - n) for n in range(6)] + [
        (10 + n, None, 10, -50.0 - n) for n in range(6)
    ]
    rows += [(20 + n, "tied", 10, -30.0) for n in range(3)] + [
        (30, "easy", 1, -0.1),
        (31, "wordless", 1, -0.1),
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, n_tokens long, log10_probability double"
    )
    classified_df = classify_by_perplexity(
        with_conflicting_columns(scored_df, "kept", "step"), keep_share=0.8
    )
    expected_per_language = (
        [("head", True)] * 2
        + [("middle", True)] * 2
        + [("tail", True), ("tail", False)]
    )
    expected = expected_per_language * 2 + [("head", True)] * 3 + [("tail", False)] * 2
    assert [
        row[1:]
        for row in collect_sorted_rows(classified_df, "doc_id", "bucket", "kept")
    ] == expected


def test_trusted_texts_exclude_toxic_unlabelled_and_conflicting_documents(spark):
    docs = create_documents_df(
        spark,
        [
            (n, f"{lang} {n}", lang)
            for n, lang in enumerate(["aa"] * 4 + [None] + ["bb"] * 300)
        ],
    )
    labels = [
        (0, 0, 0),
        (1, 1, 1),
        (2, None, 0),
        (0, 1, 0),
        *((n, 1, 0) for n in range(3, 305)),
    ]
    trusted_df = select_trusted_texts(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    texts = [text for (text,) in collect_sorted_rows(trusted_df)]
    assert texts == ["None 4", "aa 3", *sorted(f"bb {n}" for n in range(5, 305))]


def test_model_is_trained_on_all_trusted_documents(spark):
    docs = create_documents_df(spark, [(n, f"word{n}", "aa") for n in range(2_500)])
    labels_df = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    model = fit_kneser_ney(select_trusted_texts(docs, labels_df), order=1)
    assert (model.tokens, model.weights.count()) == (5_000, 2_501)


def test_next_byte_probabilities_sum_to_one(mixer, monkeypatch):
    monkeypatch.setattr(context_mixing, "_as_read", pa.Array.to_pylist)
    prefix = generate_text("before", 100).encode()
    [prefix_bits], extended_bits = bits(mixer, prefix), bits(
        mixer, *[prefix + bytes([byte]) for byte in range(256)]
    )
    assert np.sum(2 ** (prefix_bits - extended_bits)) == pytest.approx(1, abs=1e-3)


def test_score_is_independent_of_batch_case_and_whitespace(mixer):
    text = generate_text("one", 3_000)
    long_text = generate_text("long", 250_000)
    batch_bits = bits(
        mixer, "x", text, long_text, f" {text.upper()}".replace(" ", "\n\t")
    )
    assert batch_bits[1:] == pytest.approx(
        [*bits(mixer, text), *bits(mixer, long_text), batch_bits[1]], 1e-6
    )


def test_in_domain_text_compresses_well_and_online_learning_beats_fixed_weights(
    mixer, monkeypatch
):
    text = generate_text("unseen", 1_500)
    scrambled = "".join(random.Random(8).sample(text, len(text)))
    in_domain_bits, scrambled_bits = bits(mixer, text, scrambled)
    assert in_domain_bits < 2.2 * len(text) < 0.5 * scrambled_bits
    monkeypatch.setattr(context_mixing, "_MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "_MAP_RATE", 0)
    assert all(bits(mixer, text, scrambled) > [in_domain_bits, scrambled_bits])


def test_pretrained_weights_improve_short_text_compression(mixer):
    texts = [generate_text(f"short {n}", 10) for n in range(50)]
    untrained = replace(mixer, start=context_mixing._Mixers.untrained(4))
    assert (
        max(map(len, texts)) < 128
        and bits(mixer, *texts).sum() < bits(untrained, *texts).sum()
    )


def test_mixer_state_persists_across_chunks_of_long_text(mixer, monkeypatch):
    block = generate_text("foreign", 2_000, "bb").replace("ü", "a")[:8_191] + "a"
    single_bits, double_bits, triple_bits, training_bits = bits(
        mixer, block, 2 * block, 3 * block, TRAINING_TEXTS[0] * 9
    )
    assert triple_bits - double_bits < double_bits - single_bits - 1
    monkeypatch.setattr(context_mixing, "_STEPS_AT_ONCE", 7)
    monkeypatch.setattr(context_mixing, "_BYTES_AT_ONCE", 128)
    assert bits(mixer, block, 3 * block, TRAINING_TEXTS[0] * 9) == pytest.approx(
        [single_bits, triple_bits, training_bits]
    )


def test_counts_do_not_depend_on_partitions_or_flushes(spark, mixer, monkeypatch):
    monkeypatch.setattr(context_table, "_FLUSH_KEYS", 1)
    monkeypatch.setattr(context_table, "_BATCH_BYTES", 5_000)
    refitted_model = fit_context_mixing(
        create_documents_df(spark, TRAINING_TEXTS).repartition(3)
    )
    assert collect_sorted_rows(refitted_model.table.rows) == collect_sorted_rows(
        mixer.table.rows
    )
    assert refitted_model.start == pytest.approx(mixer.start)


@pytest.mark.parametrize("orders", [(), (7, 0), (1, 8)])
def test_context_table_matches_direct_key_counts_for_any_orders(spark, orders):
    docs = create_documents_df(spark, [*TRAINING_TEXTS[-20:], "\0\0a\0 ÿÿÿÿÿÿ"])
    contexts = Contexts(orders)
    expected_df, _ = count_contexts(docs, contexts.text_keys)
    assert collect_sorted_rows(
        fit_context_mixing(docs, contexts).table.rows
    ) == collect_sorted_rows(expected_df)


def test_windows_reduce_aggregation_input_by_more_than_half():
    texts = pa.array(TRAINING_TEXTS[:40])
    contexts = Contexts()
    input_size = sum(
        len(windows) + len(keys) for windows, keys in contexts.text_windows(texts)
    )
    assert 2 * input_size < sum(keys.size for _, keys in contexts.text_keys(texts))


def test_peak_memory_is_below_size_of_batch_log_odds(mixer):
    texts = TRAINING_TEXTS[:40] * 50
    tracemalloc.start()
    try:
        bits(mixer, *texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 8 * sum(map(len, texts))


def test_small_groups_are_coalesced_up_to_row_limit(monkeypatch):
    monkeypatch.setattr(context_table, "_ROWS_TOGETHER", 3)
    groups = (
        (
            pa.record_batch({"text": [f"t{n}"]}),
            Entries(np.array([n, 9]), np.array([-n, -9])),
        )
        for n in range(4)
    )
    coalesced = [
        (batch["text"].to_pylist(), tail.log_odds.tolist())
        for batch, tail in context_table._together(groups)
    ]
    assert coalesced == [(["t0", "t1", "t2"], [0, -1, -2, -9]), (["t3"], [-3, -9])]


def test_log_odds_match_brute_force_counts_per_context(mixer):
    def iter_bit_decisions(text):
        data = b"\n" * 8 + b" ".join((text or "").encode().lower().split()) + b"\n"
        for pos in range(8, len(data)):
            word = data[pos - 8 : pos].replace(b"\n", b" ").split(b" ")[-1]
            for context in enumerate(
                [*(data[pos - order : pos] for order in (2, 3, 5)), word]
            ):
                yield from (
                    (context, 256 + data[pos] >> shift) for shift in range(7, -1, -1)
                )

    counts = Counter(
        decision for text in TRAINING_TEXTS for decision in iter_bit_decisions(text)
    )
    assert mixer.table.rows.count() == sum(path >= 256 for _, path in counts)
    for text in EVALUATION_TEXTS:
        odds = [
            (counts[context, path] + 0.2) / (counts[context, path ^ 1] + 0.2)
            for context, path in iter_bit_decisions(text)
        ]
        [(_, keys)] = mixer.contexts.text_keys(pa.array([text or ""]))
        log_odds, _ = mixer.table.head.value.look_up(keys.T.ravel())
        assert (
            log_odds.view(np.int8).tolist()
            == np.clip([round(12 * math.log(x)) for x in odds], -127, 127).tolist()
        )


@pytest.mark.parametrize("head_keys", [0, 2_000])
def test_context_mixing_scores_are_independent_of_broadcast_size(
    spark, mixer, head_keys
):
    model = fit_context_mixing(
        create_documents_df(spark, TRAINING_TEXTS), head_keys=head_keys
    )
    assert (
        len(model.table.head.value.entries.keys) <= head_keys < model.table.rows.count()
    )
    rows = [
        (0, EVALUATION_TEXTS[0]),
        *enumerate([*EVALUATION_TEXTS, generate_text("long", 3_000)]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "key", "log_odds", "shard"
    )
    scored_df = score_texts(docs, model)
    assert scored_df.columns == [*docs.columns, "bits", "bits_per_byte"]
    assert collect_sorted_rows(scored_df, "doc_id", "bits") == [
        (n, pytest.approx(bits(mixer, text or "")[0])) for n, text in rows
    ]


def test_lookup_join_batches_entries_and_preserves_other_columns(spark, mixer):
    model = replace(
        mixer,
        table=ContextTable(
            mixer.table.rows, context_table._MIN_SHARD_BITS, head_keys=0
        ),
    )
    text = generate_text("long", 3_000)
    input_df = create_documents_df(spark, [text]).selectExpr("7 AS label", "text")
    response_blocks = model.table._answer(
        model.table._ask(input_df, model.contexts.text_keys)
    ).collect()
    assert (
        0
        < 1_000 * len(response_blocks)
        < sum(len(block.data) // 16 for block in response_blocks)
    )

    extra_columns = [
        "map('a', array(doc_id)) AS data",
        "timestamp_micros(doc_id) AS label",
        "named_struct('x', 1.5) AS `a.b`",
    ]
    docs = create_documents_df(spark, [text, None, ""]).selectExpr(
        "*", *extra_columns, "NULL AS salt"
    )
    scored_rows = sorted(score_texts(docs, model).collect())
    assert [row[:-2] for row in scored_rows] == sorted(map(tuple, docs.collect()))
    assert [row.bits for row in scored_rows] == pytest.approx(bits(mixer, text, "", ""))


def test_broadcast_head_prioritizes_contexts_that_save_most_join_lookups(spark):
    def generate_keys(texts):
        keys = np.array(
            [[1 << 8] * 50 + [2 << 8] * 40 + [3 << 8 | byte for byte in range(60)]]
        )
        yield np.zeros(keys.size, np.int32), keys

    table = ContextTable(
        *count_contexts(create_documents_df(spark, ["any"]), generate_keys),
        head_keys=60,
    )
    assert table.head.value.entries.keys.tolist() == [1 << 8, 2 << 8]


@pytest.mark.parametrize("contexts", [0, 1, 3_000])
@pytest.mark.parametrize("bits_of_context", [12, 55])
def test_head_lookup_and_search_find_exactly_the_stored_contexts(
    contexts, bits_of_context
):
    rng = np.random.default_rng(4)
    stored_contexts, other_contexts = (
        rng.integers(-(1 << bits_of_context), 1 << bits_of_context, n) << 8
        for n in (contexts, 500)
    )
    keys = np.unique(
        np.concatenate(
            [
                stored_contexts | 7,
                stored_contexts[::3] | 200,
                (stored_contexts[:1, None] | np.arange(256)).ravel(),
            ]
        )
    )
    log_odds = rng.integers(-127, 128, 8 * len(keys), np.int8).view(np.int64)
    lookup_keys = np.concatenate(
        [
            keys,
            stored_contexts,
            stored_contexts | 255,
            other_contexts,
            [-(1 << 63), 0, (1 << 63) - 1],
        ]
    )
    expected_misses = np.flatnonzero(
        ~np.isin(lookup_keys >> 8, stored_contexts >> 8)
    ).tolist()

    head = BroadcastHead(keys, log_odds, rng.integers(1, 9, len(keys)))
    (head_values, misses), (search_values, hit_mask) = head.look_up(
        lookup_keys
    ), Entries(keys, log_odds).search(lookup_keys)
    assert (
        misses.tolist()
        == head.lacking(lookup_keys).tolist()
        == np.flatnonzero(~hit_mask).tolist()
        == expected_misses
    )
    assert (
        head_values.tolist() == search_values.tolist()
        and head_values[: len(keys)].tolist() == log_odds.tolist()
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["Two  words", None]), "bits"
    )
    scored_df = score_texts(docs, fit_context_mixing(docs.filter(F.lit(False))))
    expected = [pytest.approx(row, 1e-4) for row in ((0, 80, 8), (1, 8, 8))]
    assert collect_sorted_rows(scored_df, "doc_id", "bits", "bits_per_byte") == expected
