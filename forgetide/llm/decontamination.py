"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into bounded-size shards and builds a word-level FM-index for each shard. Benchmark
n-grams are matched by backward search, and overlapping or adjacent occurrences are merged into spans. The documents
are never shuffled, so duplicates and frequent passages cause no task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.llm.columns import replace_spans, text_or_empty, with_text
from forgetide.llm.fm_index import FMIndex
from forgetide.llm.tasks import BATCH_BYTES, annotate
from forgetide.llm.words import (
    BYTE_NORMALIZATION_TABLE,
    TokenizedTexts,
    explode_indices,
    to_list_array,
    counts_to_offsets,
)
from forgetide.session import materialize

BLOCK_BYTES = 16 << 20

_BOUNDARY, _FIRST_WORD = 1, 2
_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Every n-gram of ``window`` words is searched for, and shorter
    items are matched in full. Matching ignores ASCII case and ASCII punctuation. A word is a hit if any match covers
    it, and a document is contaminated if it has at least one hit and at least ``min_percent`` of its words are hits.
    ``spans`` holds the ranges of consecutive hits, as code point and word offsets with exclusive ends.

    Null texts and texts without words never match. Item ids are deduplicated, and null ids are omitted although their
    n-grams still match. The benchmark is broadcast in blocks of about ``block_bytes``, each of which requires one pass
    over the documents.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    annotated = docs.withColumns(
        {"spans": F.array().cast(_SPANS_SCHEMA), "item_ids": F.array().cast(ids_type)}
    )
    for block_idx, items in enumerate(_blocks(benchmark, block_bytes)):
        annotated = _search_block(
            materialize(annotated) if block_idx else annotated,
            _Phrases(items, window),
            ids_type,
            shard_bytes,
        )
    meets_threshold = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return annotated.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving the input columns."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("document")), benchmark, **options
    )
    return with_text(
        annotated.filter(~F.col("contaminated")),
        replace_spans(F.col("text"), F.col("spans"), ""),
    )


class _Phrases:
    """The n-grams of a block of benchmark items, stored as slices of a single token id array."""

    def __init__(self, items: pa.Table, window: int) -> None:
        tokens = TokenizedTexts.of(
            items["text"].combine_chunks(), BYTE_NORMALIZATION_TABLE
        )
        encoded = tokens.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.item_ids = items["item_id"].combine_chunks()
        widths = np.minimum(tokens.counts, window)
        self.items, ngram_offsets = explode_indices(
            np.where(widths > 0, tokens.counts - widths + 1, 0)
        )
        self.starts, self.lengths = (
            tokens.offsets[self.items] + ngram_offsets,
            widths[self.items],
        )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        ).toArrow()


def _search_block(
    docs: DataFrame, phrases: _Phrases, ids_type: str, shard_bytes: int
) -> DataFrame:
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(phrases)

    def search_shard(
        texts: pa.Array, previous_spans: pa.Array, previous_ids: pa.Array
    ) -> dict:
        tokens = TokenizedTexts.of(texts, BYTE_NORMALIZATION_TABLE)
        starts, ends, (text_indices, item_indices) = _find_occurrences(
            tokens, broadcast_phrases.value
        )
        text_indices = np.concatenate(
            [pc.list_parent_indices(previous_ids).to_numpy(), text_indices]
        )
        item_ids = pa.concat_arrays(
            [
                previous_ids.flatten(),
                broadcast_phrases.value.item_ids.take(item_indices),
            ]
        )
        order = np.argsort(text_indices, kind="stable")
        return {
            "n_words": tokens.counts,
            "item_ids": to_list_array(
                text_indices[order], item_ids.take(order), len(texts)
            ),
            **_merge_spans(tokens, starts, ends, previous_spans),
        }

    schema = f"n_words long, n_hit long, spans {_SPANS_SCHEMA}, item_ids {ids_type}"
    return annotate(
        docs, search_shard, schema, "spans", "item_ids", batch_bytes=shard_bytes
    )


def _text_offsets(tokens: TokenizedTexts) -> np.ndarray:
    """Return each text's start offset in the indexed sequence, where a boundary token follows every text."""
    return tokens.offsets + np.arange(len(tokens.offsets))


def _find_occurrences(
    tokens: TokenizedTexts, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of all matches in the indexed sequence, and the distinct (text, item) pairs."""
    encoded = tokens.strings().dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, tokens.offsets[1:], _BOUNDARY
        )
    )

    token_ids = (
        pc.index_in(phrases.vocabulary, encoded.dictionary)
        .fill_null(-1)
        .to_numpy()[phrases.words]
    )
    oov_cumsum = counts_to_offsets(token_ids < 0)
    candidates = np.flatnonzero(
        oov_cumsum[phrases.starts + phrases.lengths] == oov_cumsum[phrases.starts]
    )
    lo, hi = index.search(
        token_ids + _FIRST_WORD, phrases.starts[candidates], phrases.lengths[candidates]
    )
    match_ranges = np.stack([lo, hi, phrases.lengths[candidates]])[:, lo < hi]

    # Items that share an n-gram have the same suffix array range, so deduplicate to locate each range only once.
    item_indices = phrases.items[candidates[lo < hi]]
    (lo, hi, lengths), phrase_indices = np.unique(
        match_ranges, axis=1, return_inverse=True
    )
    match_phrases, offsets = explode_indices(hi - lo)
    starts = index.locate(lo[match_phrases] + offsets)

    text_indices, text_phrases = _distinct_pairs(
        np.searchsorted(_text_offsets(tokens), starts, "right") - 1, match_phrases
    )
    posting_phrases, posting_items = _distinct_pairs(
        phrase_indices.ravel(), item_indices
    )
    bounds = np.searchsorted(posting_phrases, np.arange(len(lo) + 1))
    pair_indices, offsets = explode_indices(np.diff(bounds)[text_phrases])
    return (
        starts,
        starts + lengths[match_phrases],
        _distinct_pairs(
            text_indices[pair_indices],
            posting_items[bounds[text_phrases[pair_indices]] + offsets],
        ),
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(np.divmod(np.unique(left << 32 | right), 1 << 32))


def _merge_spans(
    tokens: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    previous_spans: pa.Array,
) -> dict:
    """Merge new matches with the spans from previous blocks into contiguous spans for each text."""
    text_offsets = _text_offsets(tokens)
    flat_spans = previous_spans.flatten()
    base_offsets = text_offsets[pc.list_parent_indices(previous_spans).to_numpy()]
    coverage_deltas = np.zeros(text_offsets[-1], np.int32)
    np.add.at(
        coverage_deltas,
        np.concatenate(
            [starts, base_offsets + flat_spans.field("first_word").to_numpy()]
        ),
        1,
    )
    np.add.at(
        coverage_deltas,
        np.concatenate([ends, base_offsets + flat_spans.field("end_word").to_numpy()]),
        -1,
    )
    starts, ends = (
        np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )

    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    n_texts = len(tokens.counts)
    char_offsets = tokens.code_points(
        text_indices,
        np.stack(
            [tokens.starts[starts - text_indices], tokens.ends[ends - text_indices - 1]]
        ),
    )
    fields = [
        *char_offsets,
        starts - text_offsets[text_indices],
        ends - text_offsets[text_indices],
    ]
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], fields=list(flat_spans.type)
    )
    return {
        "spans": to_list_array(text_indices, spans, n_texts),
        "n_hit": np.bincount(text_indices, ends - starts, n_texts),
    }
