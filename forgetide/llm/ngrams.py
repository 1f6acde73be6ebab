"""Word n-gram language models on Spark: an additively smoothed unigram model and modified Kneser-Ney.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so a null or empty text has one
token. Words and n-grams are represented by 64-bit hashes.

An unpruned model is several times larger than its training text. However, apart from the unigram term, a token's
Kneser-Ney probability depends only on n-grams with the same second-to-last word. The model is therefore partitioned
into slices by that word, and only one slice has to be on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.llm import blocks
from forgetide.llm.blocks import (
    BLOCK_SCHEMA,
    Batches,
    LabelledRecords,
    shuffle_by_shard,
    float_column,
    map_blocks,
    stack_records,
    shard_of,
)
from forgetide.llm.columns import text_or_empty
from forgetide.llm.tasks import map_texts
from forgetide.llm.weight_blocks import entries
from forgetide.llm.words import (
    GOLDEN_GAMMA,
    LOWERCASE_WHITESPACE_BYTE_MAP,
    TokenizedTexts,
    mix64,
)
from forgetide.session import scratch_tables, session_settings, materialize_as_table

_START, _END = mix64(np.array([1, 2], np.uint64))
_ROTATION = 7
_MARK_FACTOR = np.uint32(GOLDEN_GAMMA >> 32)
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Each slice requires a pass over the texts, so the slice count is capped. The shard count per slice is not.
_TEXT_BYTES_PER_SLICE, _MAX_SLICES = 1 << 24, 10
_TEXT_BYTES_PER_SHARD, _MIN_SHARDS = 1 << 20, 256
# Counting needs about this many times less space than computing weights, so it can use fewer, larger slices.
_SLICES_PER_COUNT = 3
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class HashSlice:
    """Tokens whose preceding word hashes to slice ``number`` of ``count``. Each text's first token goes to slice 0."""

    order: int
    number: int
    count: int
    shards: int

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's text index and the ``order`` word hashes ending at it, one row per window position."""
        words = TokenizedTexts.of(texts, LOWERCASE_WHITESPACE_BYTE_MAP)
        # Assign slices from a cheap fingerprint of a few bytes, so only this slice's words need a full hash.
        fingerprints = (words.ends - words.starts).astype(np.uint32)
        for positions in (
            words.starts,
            words.starts + words.ends - 1 >> 1,
            words.ends - 1,
        ):
            fingerprints += words.data.take(positions)
            fingerprints *= _MARK_FACTOR
        prev_indices = np.flatnonzero(
            (fingerprints >> 16) * self.count >> 16 == self.number
        )
        text_indices = np.arange(len(texts)).repeat(
            np.diff(np.searchsorted(prev_indices, words.offsets))
        )
        if self.number == 0:
            prev_indices = np.append(prev_indices, words.offsets[:-1] - 1)
            text_indices = np.append(text_indices, np.arange(len(texts)))
        positions = prev_indices + np.arange(2 - self.order, 2)[:, None]
        before_start = positions < words.offsets[text_indices]
        past_end = positions >= words.offsets[1:][text_indices]
        windows = np.where(before_start, _START, _END)
        in_bounds = ~(before_start | past_end)
        windows[in_bounds] = words.hashes(positions[in_bounds])
        return text_indices, windows.view(np.int64)

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's text index, plus a row of n-gram keys and a row of context keys for each order >= 2."""
        text_indices, words = self.windows(texts)
        key_pairs = [
            (_ngram_key(words[-n:]), _context_key(words[-n:-1]))
            for n in range(2, self.order + 1)
        ]
        return text_indices, np.stack([keys for pair in key_pairs for keys in pair])


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. A text's log10 probability sums ``per_token`` per token and its n-gram and context weights.

    ``weights`` has a ``key``, ``weight`` and ``priority`` for each observed token. ``slices`` holds the same for
    higher-order n-grams and their contexts, as lazily evaluated tables in the :mod:`weight_blocks` format.
    """

    order: int
    weights: DataFrame
    per_token: float
    tokens: int
    slices: Sequence[tuple[HashSlice, DataFrame]] = ()


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each text and a flat array of all token keys in order."""
    words = TokenizedTexts.of(texts, LOWERCASE_WHITESPACE_BYTE_MAP)
    return words.counts + 1, np.insert(words.hashes(), words.offsets[1:], _END).view(
        np.int64
    )


def fit_unigrams(docs: DataFrame, smoothing: float = 0.1) -> NgramModel:
    """Fit a unigram model, adding ``smoothing`` to the count of every token and of one out-of-vocabulary token."""
    counts = materialize_as_table(_count_tokens(docs), "token-counts")
    total_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    weight = F.log10(F.col("count") / smoothing + 1)
    weights = counts.select(
        "key", weight.alias("weight"), F.col("count").alias("priority")
    )
    return NgramModel(
        1,
        weights,
        math.log10(smoothing / (total_tokens + smoothing * (vocab_size + 1))),
        total_tokens,
    )


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, slices: int | None = None
) -> NgramModel:
    """Fit an unpruned, interpolated modified Kneser-Ney model (Chen and Goodman, 1998) on all of ``docs``.

    Lower orders use continuation counts: the number of distinct words preceding an n-gram. Unigrams are interpolated
    with a uniform distribution over the vocabulary plus one unknown token. With no training data, every probability is 1.

    Each higher order multiplies the probability by the context's backoff mass and, if the n-gram was observed, by a
    gain. These factors are the context and n-gram weights. More ``slices`` use less disk but need more passes over the
    texts, without changing the scores. By default the slice count scales with the size of ``docs``.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    if slices is not None and slices < 1:
        raise ValueError("there must be at least one slice")
    if order == 1:
        counts = materialize_as_table(_count_tokens(docs), "token-counts")
        unigrams, oov_prob = _interpolate_unigrams(counts)
        total_tokens = counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
        return NgramModel(
            1, unigrams.drop("probability"), math.log10(oov_prob), total_tokens
        )

    with session_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        texts = materialize_as_table(
            docs.select(text_or_empty().alias("text")), "training-texts"
        )
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    slices = slices or min(total_bytes // _TEXT_BYTES_PER_SLICE + 1, _MAX_SLICES)

    def make_slices(num_slices: int) -> list[HashSlice]:
        shards = max(_MIN_SHARDS, total_bytes // num_slices // _TEXT_BYTES_PER_SHARD)
        return [
            HashSlice(order, index, num_slices, shards) for index in range(num_slices)
        ]

    with scratch_tables(docs.sparkSession) as materialize:
        slice_stats = [
            materialize(_compute_slice_stats(texts, part))
            for part in make_slices(math.ceil(slices / _SLICES_PER_COUNT))
        ]
        totals = (
            reduce(DataFrame.union, slice_stats)
            .groupBy("n", "key")
            .agg(F.sum("count").alias("count"))
        )
        stats_df = materialize_as_table(totals, "ngram-tallies")
    stats = {(n, key): count for n, key, count in stats_df.where("n != 1").collect()}
    discounts = {
        n: _estimate_discounts([stats.get((n, freq), 0) for freq in (1, 2, 3, 4)])
        for n in range(2, order + 1)
    }
    unigrams, oov_prob = _interpolate_unigrams(stats_df.where("n = 1"))
    weight_tables = [
        (part, _weights(texts, part, unigrams, discounts))
        for part in make_slices(slices)
    ]
    return NgramModel(
        order,
        unigrams.drop("probability"),
        math.log10(oov_prob),
        stats.get((0, 0), 0),
        weight_tables,
    )


def _ngram_key(words: Sequence[np.ndarray]) -> np.ndarray:
    unsigned = (column.view(np.uint64) for column in words)
    return reduce(
        lambda key, word: (key << _ROTATION | key >> 64 - _ROTATION) ^ word, unsigned
    ).view(np.int64)


def _context_key(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return a context key, inverted so that it differs from the n-gram key of the same words."""
    return ~_ngram_key(words)


def _sum_ngram_counts(n: int, records: np.ndarray) -> np.ndarray:
    """Sum counts by n-gram. Records hold ``n`` words, then counts: the model count first and the raw count last."""
    return blocks.sum_by_key(_ngram_key(records.T[:n]), records, n)


def _extract_suffixes(n: int, records: np.ndarray) -> np.ndarray:
    """Drop the first word of each distinct n-gram and give the suffix a continuation count of 1."""
    return stack_records(
        *records.T[1:n], np.ones(len(records), np.int64), records[:, -1]
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[dict]:
        batch_counts = (
            stack_records(*np.unique(token_keys(batch["text"])[1], return_counts=True))
            for batch in batches
        )
        for records in blocks.pre_aggregate(
            batch_counts, partial(_sum_ngram_counts, 1)
        ):
            yield {"key": records[:, 0], "count": records[:, 1]}

    partial_counts = map_texts(
        docs.select("text"), count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_windows(texts: DataFrame, part: HashSlice, shard_by: slice) -> DataFrame:
    """Return partial counts of the highest-order n-grams, sharded by the words that ``shard_by`` selects."""

    def count_partition(batches: Batches) -> LabelledRecords:
        for batch in batches:
            text_indices, words = part.windows(batch["text"])
            records = _sum_ngram_counts(
                part.order, stack_records(*words, np.ones_like(text_indices))
            )
            yield shard_of(_ngram_key(records.T[:-1][shard_by]), part.shards), records

    texts = texts.coalesce(blocks.task_count(texts, part.shards))
    return shuffle_by_shard(
        part.shards,
        map_texts(
            texts,
            lambda batches: blocks.pack_blocks(count_partition(batches)),
            BLOCK_SCHEMA,
            _BATCH_BYTES,
        ),
    )


def _compute_slice_stats(texts: DataFrame, part: HashSlice) -> DataFrame:
    """Compute one slice's contribution to the global statistics, as a ``count`` per ``n`` and ``key``.

    It counts tokens for n = 0, distinct words preceding token ``key`` for n = 1, and n-grams with count ``key`` otherwise.
    """

    def compute_shard_stats(batches: Batches) -> Iterator[np.ndarray]:
        for records in blocks.iter_shard_totals(
            batches, partial(_sum_ngram_counts, part.order)
        ):
            yield np.array([[0, 0, records[:, -1].sum()]])
            for n in range(part.order, 1, -1):
                yield np.array(
                    [
                        [n, freq, np.count_nonzero(records[:, n] == freq)]
                        for freq in (1, 2, 3, 4)
                    ]
                )
                records = _sum_ngram_counts(n - 1, _extract_suffixes(n, records))
            yield stack_records(np.ones(len(records), np.int64), *records.T[:2])

    def shard_stats_by_key(batches: Batches) -> LabelledRecords:
        for records in blocks.pre_aggregate(
            compute_shard_stats(batches), partial(_sum_ngram_counts, 2)
        ):
            yield shard_of(records[:, 1], part.shards), records

    def merge_stats(batches: Batches) -> Batches:
        for records in blocks.iter_shard_totals(batches, partial(_sum_ngram_counts, 2)):
            yield pa.record_batch(list(records.T), ["n", "key", "count"])

    partial_stats = map_blocks(
        _count_windows(texts, part, slice(-2, None)), shard_stats_by_key
    )
    return shuffle_by_shard(part.shards, partial_stats).mapInArrow(
        merge_stats, "n long, key long, count long"
    )


def _estimate_discounts(n: Sequence[int]) -> Sequence[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from ``n``, the numbers of n-grams with counts 1 to 4."""
    if not all(n):
        return _FALLBACK_DISCOUNTS
    estimated = [
        k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)
    ]
    return estimated if min(estimated) > 0 else _FALLBACK_DISCOUNTS


def _interpolate_unigrams(counts: DataFrame) -> tuple[DataFrame, float]:
    """Return each token's unigram ``weight`` and ``probability``, along with the out-of-vocabulary probability."""
    count = F.col("count")
    total, vocab_size, *n = counts.agg(
        F.sum(count), F.count("*"), *[F.count_if(count == k) for k in range(1, 5)]
    ).first()
    d1, d2, d3_plus = _estimate_discounts(n)
    total_discount = d1 * n[0] + d2 * n[1] + d3_plus * (vocab_size - n[0] - n[1])
    oov_prob = total_discount / total / (vocab_size + 1) if vocab_size else 1.0
    discounted_prob = (
        count - F.when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)
    ) / F.lit(total)
    columns = {
        "weight": F.log10(1 + discounted_prob / oov_prob),
        "priority": count,
        "probability": discounted_prob + oov_prob,
    }
    return counts.withColumns(columns).select("key", *columns), oov_prob


def _weights(
    texts: DataFrame,
    part: HashSlice,
    unigrams: DataFrame,
    discounts: dict[int, Sequence[float]],
) -> DataFrame:
    """Compute a slice's weights: discount each order by context, then join it to the next lower order on suffix."""
    counts_by_order = {part.order: _count_windows(texts, part, slice(-1))}
    shards = part.shards
    for n in range(part.order, 2, -1):
        counts_by_order[n - 1] = shuffle_by_shard(
            shards, map_blocks(counts_by_order[n], _count_continuations, n, shards)
        )
    lower_order = map_blocks(
        unigrams.select("key", "probability"), _shard_token_probabilities, shards
    )
    weight_tables = []
    for n in range(2, part.order + 1):
        discounted = map_blocks(
            counts_by_order[n], _discount_ngrams, n, discounts[n], part
        )
        copartitioned = shuffle_by_shard(shards, lower_order, discounted)
        weight_tables += [
            map_blocks(counts_by_order[n], _compute_backoff_weights, n, discounts[n]),
            map_blocks(copartitioned, _gains),
        ]
        lower_order = map_blocks(copartitioned, _interpolate_probabilities, shards)
    return reduce(DataFrame.union, weight_tables)


def _count_continuations(batches: Batches, n: int, shards: int) -> LabelledRecords:
    suffixes = (
        _extract_suffixes(n, records)
        for records in blocks.iter_shard_totals(batches, partial(_sum_ngram_counts, n))
    )
    for records in blocks.pre_aggregate(suffixes, partial(_sum_ngram_counts, n - 1)):
        yield shard_of(_ngram_key(records.T[: n - 2]), shards), records


def _iter_shard_contexts(
    batches: Batches, n: int, discounts: Sequence[float]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each shard's n-gram records, their discounts, their context indices and the distinct context keys."""
    for records in blocks.iter_shard_totals(batches, partial(_sum_ngram_counts, n)):
        discount = np.take(discounts, records[:, n] - 1, mode="clip")
        yield records, discount, *pd.factorize(_context_key(records.T[: n - 1]))


def _compute_backoff_weights(
    batches: Batches, n: int, discounts: Sequence[float]
) -> LabelledRecords:
    for records, discount, context_ids, context_keys in _iter_shard_contexts(
        batches, n, discounts
    ):
        backoff_mass = np.bincount(context_ids, discount) / np.bincount(
            context_ids, records[:, n]
        )
        yield entries(
            context_keys,
            np.log10(backoff_mass),
            np.bincount(context_ids, records[:, -1]),
        )


def _discount_ngrams(
    batches: Batches, n: int, discounts: Sequence[float], part: HashSlice
) -> LabelledRecords:
    """Yield (suffix key, key, discounted probability / backoff mass, raw count), plus the mass for lower orders."""
    for records, discount, context_ids, _ in _iter_shard_contexts(
        batches, n, discounts
    ):
        total_discount = np.bincount(context_ids, discount)[context_ids]
        suffix_keys = _ngram_key(records.T[1:n])
        columns = [
            suffix_keys,
            _ngram_key(records.T[:n]),
            (records[:, n] - discount) / total_discount,
            records[:, -1],
        ]
        if n < part.order:
            columns.append(
                total_discount / np.bincount(context_ids, records[:, n])[context_ids]
            )
        yield shard_of(suffix_keys, part.shards), stack_records(*columns)


def _gains(batches: Batches) -> LabelledRecords:
    for ngrams, lower_order in blocks.iter_shard_matches(batches):
        yield entries(
            ngrams[:, 1],
            np.log10(1 + float_column(ngrams, 2) / float_column(lower_order, 1)),
            ngrams[:, 3],
        )


def _interpolate_probabilities(batches: Batches, shards: int) -> LabelledRecords:
    for ngrams, lower_order in blocks.iter_shard_matches(batches):
        probabilities = float_column(ngrams, 4) * (
            float_column(ngrams, 2) + float_column(lower_order, 1)
        )
        yield shard_of(ngrams[:, 1], shards), stack_records(ngrams[:, 1], probabilities)


def _shard_token_probabilities(batches: Batches, shards: int) -> LabelledRecords:
    for batch in batches:
        keys = batch["key"].to_numpy()
        yield shard_of(keys, shards), stack_records(
            keys, batch["probability"].to_numpy()
        )
