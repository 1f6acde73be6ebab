"""Check every corpus query against a brute-force reference on the sample, edge-case and empty corpora."""

import math
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from forgetide.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import plain_words, read_rows, word_ngrams

CORE_LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

pytestmark = pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def results(request, spark, corpora):
    """Run the selected tests' queries concurrently. Each test must be named ``test_<query name>``."""

    def run_query(item):
        query = getattr(queries, item.originalname.removeprefix("test_"))
        return query(
            spark.newSession(), corpora[item.callspec.params["corpus"]]
        ).collect()

    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(run_query, item)
        for item in request.session.items
        if item.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(request, results):
    return results[request.node].result()


@pytest.fixture
def docs(corpora, corpus):
    return [row[:2] for row in read_rows(corpora[corpus])]


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def is_held_out(doc_id, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 0


def test_benchmark_contamination(rows, docs, corpora, corpus):
    expected = brute_force.contamination(
        [text for _, text in docs], read_rows(corpora[corpus], "benchmark")
    )
    assert Counter(row[:6] for row in rows) == Counter(
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            digest(sorted(map(str, item_ids))),
            bool(hits) and 20 * len(hits) >= n_words,
        )
        for (doc_id, _), (n_words, hits, item_ids) in zip(docs, expected, strict=True)
    )


def test_license_mentions(rows, docs):
    def summarize_mentions(words):
        phrases = [
            (pos, " ".join(ngram))
            for n in (2, 4)
            for pos, ngram in enumerate(word_ngrams(words, n))
        ]
        positions = [pos for pos, phrase in phrases if phrase in CORE_LICENSE_NAMES]
        labels = sorted(
            {
                CORE_LICENSE_NAMES[phrase]
                for _, phrase in phrases
                if phrase in CORE_LICENSE_NAMES
            }
        )
        return (
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
            ",".join(labels),
        )

    assert Counter(row[:6] for row in rows) == Counter(
        (doc_id, *summarize_mentions(plain_words(text))) for doc_id, text in docs
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_packed_sequences(rows, docs, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    expected = Counter()
    for (doc_id, _), encoding in zip(docs, encodings, strict=True):
        ids = np.array([*encoding.ids, 2], "<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected[
                doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)
            ] += 1
    assert Counter(row[:5] for row in rows) == expected

    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [piece.offset for piece in pieces] == offsets and total_length <= 4096
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / 4096 + 1


def test_secret_spans(rows, docs):
    def summarize_spans(spans):
        kind_counts = Counter(kind for kind, *_ in spans)
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(":".join(map(str, span)) for span in spans),
        )

    expected = Counter(
        (doc_id, *summarize_spans(brute_force.find_secret_spans(text)))
        for doc_id, text in docs
    )
    assert Counter(row[:5] for row in rows) == expected
    for row in rows:
        assert (
            digest(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == row.base_sha256
        )
    assert sum("random" in row.spans for row in rows) <= 1


def test_document_languages(rows, corpora, corpus):
    docs = read_rows(corpora[corpus])
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == Counter(
        (doc_id, is_held_out(doc_id, 5), not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in docs
    )
    true_langs = {
        doc_id: lang
        for doc_id, text, lang, *_ in docs
        if len(text or "") > 300 and is_held_out(doc_id, 5)
    }
    is_correct = [
        row.lang_pred == true_langs[row.doc_id]
        for row in rows
        if row.doc_id in true_langs
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_text_likelihoods(rows, docs, corpus):
    training_texts = [text for doc_id, text in docs if not is_held_out(doc_id, 10)]
    counts = Counter(
        token for text in training_texts for token in brute_force.tokens(text)
    )
    total_tokens = counts.total()

    def score_unigram_baseline(tokens):
        score = sum(
            math.log10((counts[token] + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
            score,
        )

    expected = [
        (
            doc_id,
            is_held_out(doc_id, 10),
            *score_unigram_baseline(brute_force.tokens(text)),
        )
        for doc_id, text in docs
    ]
    assert sorted((row[:6] for row in rows), key=str) == [
        (*exact_fields, pytest.approx(score, 1e-9))
        for *exact_fields, score in sorted(expected, key=str)
    ]
    assert all(-math.inf < row.score < 0 for row in rows)
    if corpus == "sample":
        assert np.mean([row.bits_per_byte for row in rows if row.held_out]) < 2.4


def test_perplexity_quality(rows, docs, corpora, corpus):
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(
        (doc_id, len(brute_force.tokens(text))) for doc_id, text in docs
    )
    for row in rows:
        assert row.kept == (row.n_tokens > 1 and row.perplexity <= row.max_perplexity)
    if corpus == "sample":
        kept_by_id = {row.doc_id: row.kept for row in rows}
        labels = read_rows(corpora[corpus], "labels")
        good_kept, bad_kept = (
            [kept_by_id[doc_id] for doc_id, quality, _ in labels if quality == label]
            for label in (1, 0)
        )
        assert np.mean(good_kept) > 0.97 and np.mean(bad_kept) < 0.4


def test_similar_documents(rows, docs):
    assert Counter(map(tuple, rows)) == Counter(
        brute_force.find_near_duplicate_groups(docs, 4, 85)
    )


def test_rule_quality(rows, docs, corpora, corpus):
    expected = Counter(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs
    )
    assert Counter(row[:6] for row in rows) == expected
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    if corpus == "sample":
        predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
        labels = read_rows(corpora[corpus], "labels")
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id, quality, _ in labels
                    if doc_id in predictions
                ]
            )
            > 0.98
        )


def test_document_shards(rows, docs, corpus):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = Counter(
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes), "bytes")
        for doc_id, text_bytes in encoded_docs
    )
    assert Counter(row[:4] for row in rows) == expected
    shards = [[row for row in rows if row.shard == shard] for shard in range(8)]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    if corpus == "sample":
        shard_sizes = [sum(row.size for row in shard) for shard in shards]
        assert max(shard_sizes) < 1.01 * min(shard_sizes)
