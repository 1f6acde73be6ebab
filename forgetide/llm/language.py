"""Language identification with a string kernel.

Passages are compared by the cosine similarity of their byte n-gram sets, over all lengths up to a limit: the blended
spectrum presence kernel (Ionescu, Popescu and Cahill, 2014). Each language has a one-vs-rest kernel ridge regression,
whose solution is restricted to a few landmark passages (the Nystrom approximation).

Each text is split into passages and all of them are scored. With a single n-gram set for a long text, a short
quotation in another language would carry nearly as much weight as the rest of the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.llm.sampling import sample_per_class
from forgetide.llm.tasks import annotate, map_texts
from forgetide.llm.words import (
    LOWERCASE_WHITESPACE_BYTE_MAP,
    explode_indices,
    counts_to_offsets,
)
from forgetide.operators.ordering import top_k_per_group
from forgetide.session import scratch_tables

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MIN_LANDMARKS_PER_LANGUAGE = 4
_PASSAGES_PER_PRODUCT = 16
# Below this size, even clean text has too few n-grams for an output of 1. Expect about (size / this size) ** 0.25.
_FULL_OUTPUT_BYTES = 200
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class SpectrumKernel:
    """A kernel on n-grams of 1 to ``max_order`` bytes, hashed to ``bits`` bits, in passages up to ``passage_bytes``."""

    max_order: int = 4
    bits: int = 15
    passage_bytes: int = 2048

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into passages. Return the normalized bytes, each passage's text index and the passage offsets."""
        encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b"".join(encoded).translate(LOWERCASE_WHITESPACE_BYTE_MAP), np.uint8
        )
        sizes = np.array([len(text) for text in encoded], np.int64)
        passage_counts = -(-sizes // self.passage_bytes)
        text_indices, passage_indices = explode_indices(passage_counts)
        return (
            data,
            text_indices,
            np.append(
                counts_to_offsets(sizes)[text_indices]
                + sizes[text_indices] * passage_indices // passage_counts[text_indices],
                len(data),
            ),
        )

    def features(self, passages: Sequence[bytes]) -> np.ndarray:
        """Return L2-normalized feature vectors for passages produced by :meth:`cut`."""
        offsets = counts_to_offsets(np.array([len(passage) for passage in passages]))
        return self._embed(np.frombuffer(b"".join(passages), np.uint8), offsets)

    def passages(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield passage batches as text indices and L2-normalized features whose dot products give the kernel."""
        data, text_indices, offsets = self.cut(texts)
        for start in range(0, len(text_indices), _PASSAGES_PER_PRODUCT):
            batch_offsets = offsets[start : start + _PASSAGES_PER_PRODUCT + 1]
            yield text_indices[start : start + _PASSAGES_PER_PRODUCT], self._embed(
                data[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )

    def _embed(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n_passages = len(offsets) - 1
        lengths = np.diff(offsets)
        padded = np.pad(data, (0, self.max_order)).astype(np.uint32) + 1
        row_offsets = np.repeat(np.arange(n_passages) << self.bits, lengths)
        present = np.zeros(n_passages + 1 << self.bits, bool)
        hashes = np.zeros(len(row_offsets), np.uint32)
        for shift in range(self.max_order):
            hashes = (
                (hashes ^ hashes >> 15) + padded[shift : shift + len(row_offsets)]
            ) * _HASH_MULTIPLIER
            present[row_offsets + (hashes >> 32 - self.bits)] = True
            # Longer n-grams starting here would cross a passage boundary, so route them to a discarded extra row.
            row_offsets[offsets[1:][lengths > shift] - shift - 1] = (
                n_passages << self.bits
            )
        features = present.reshape(n_passages + 1, -1)[:n_passages].astype(np.float32)
        features *= np.vecdot(features, features)[:, None] ** -0.5
        return features


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` is landmark features times coefficients, so scoring is one matrix product."""

    kernel: SpectrumKernel
    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        scores = np.zeros((len(texts), len(self.languages) + 1))
        passage_counts = np.zeros(len(texts))
        for text_indices, features in self.kernel.passages(texts):
            np.add.at(scores[:, :-1], text_indices, features @ self.weights)
            np.add.at(passage_counts, text_indices, 1)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        positive_scores = np.maximum(scores, 0) * has_letter[:, None]
        scores[:, -1] = np.where(has_letter, -np.inf, np.inf)
        sizes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        expected_output = (
            np.maximum(passage_counts, 1)
            * np.minimum(sizes / _FULL_OUTPUT_BYTES, 1) ** 0.25
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                scores.argmax(axis=1)
            ),
            "score": np.round(
                positive_scores.max(axis=1)
                / np.maximum(positive_scores.sum(axis=1), 1e-12),
                4,
            ),
            "output": np.round(positive_scores.max(axis=1) / expected_output, 4),
        }


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1_000,
    landmarks: int = 256,
    ridge: float = 0.01,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Fit a model on a sample of at most ``examples_per_language`` distinct texts for each ``lang``.

    Rows with a null ``lang`` or no letters are ignored. The ``landmarks`` are divided equally among the languages.
    Tasks compute partial sums of the normal equations, whose size depends only on the landmark and language counts.
    """
    labeled_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    with scratch_tables(docs.sparkSession) as store:
        examples = store(
            sample_per_class(
                labeled_docs, F.col("lang").cast("string"), examples_per_language
            )
        )
        languages = sorted(
            row.label
            for row in examples.filter(F.col("position") == 1).select("label").collect()
        )
        if not languages:
            return LanguageModel(
                kernel, [], np.zeros((1 << kernel.bits, 0), np.float32)
            )
        landmark_passages = _choose_landmarks(
            examples,
            kernel,
            max(landmarks // len(languages), _MIN_LANDMARKS_PER_LANGUAGE),
        )
        normal_equations = _build_normal_equations(
            examples, kernel, landmark_passages, languages
        )

    basis = kernel.features(landmark_passages)
    gram, targets = np.hsplit(normal_equations, [len(basis)])
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(kernel, languages, basis.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of all positive regression outputs), using only the text.

    Ties are broken alphabetically. A text that is null or has no letters gets ``und`` and a score of 0, as does every
    text if the model had no training data.
    """
    return _with_predictions(docs, model, "lang_pred string, score double")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_output: float = 0.5,
) -> DataFrame:
    """Keep documents whose predicted language meets ``min_score`` and ``min_output``, preserving the input columns.

    The score is relative, so it can be high even when all outputs are weak. ``min_output`` therefore also checks the
    predicted language's mean regression output per passage, adjusted for very short texts. The regression target is 1
    for the correct language and 0 for the others.
    """
    packed_docs = docs.select("text", F.struct("*").alias("document"))
    predictions = _with_predictions(
        packed_docs, model, "lang_pred string, score double, output double"
    )
    is_confident = (F.col("score") >= min_score) & (F.col("output") >= min_output)
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & is_confident
    ).select("document.*")


def _with_predictions(docs: DataFrame, model: LanguageModel, schema: str) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, lambda texts: broadcast_model.value.predict(texts), schema)


def _choose_landmarks(
    examples: DataFrame, kernel: SpectrumKernel, per_language: int
) -> list[bytes]:
    """Sample landmarks by hash from each language's distinct passages, regardless of their position in a text."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            data, text_indices, offsets = kernel.cut(batch["text"])
            passages = [data[start:end].tobytes() for start, end in pairwise(offsets)]
            yield {"label": batch["label"].take(text_indices), "passage": passages}

    passages = map_texts(
        examples, split_passages, "label string, passage binary"
    ).distinct()
    landmarks = top_k_per_group(
        passages, ["label"], [F.xxhash64("passage"), "passage"], per_language
    )
    return sorted(bytes(row.passage) for row in landmarks.collect())


def _build_normal_equations(
    examples: DataFrame,
    kernel: SpectrumKernel,
    landmarks: list[bytes],
    languages: list[str],
) -> np.ndarray:
    """Return ``[K.T @ K | K.T @ Y]`` for the passage-by-landmark kernel matrix ``K`` and one-hot labels ``Y``."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        basis = kernel.features(landmarks)
        active_features = np.flatnonzero(basis.any(axis=0))
        basis = basis.take(active_features, axis=1)
        sums = np.zeros((len(basis), len(basis) + len(languages)))
        for batch in batches:
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            ]
            for text_indices, features in kernel.passages(batch["text"]):
                similarity = (features.take(active_features, axis=1) @ basis.T).astype(
                    np.float64
                )
                sums += similarity.T @ np.hstack([similarity, targets[text_indices]])
        row, column = np.indices(sums.shape).reshape(2, -1)
        yield {"row": row, "column": column, "value": sums.ravel()}

    partial_sums = map_texts(
        examples, compute_partial_sums, "row int, column int, value double"
    )
    totals = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    row, column, value = (array.to_numpy() for array in totals.columns)
    sums = np.zeros((row.max() + 1, column.max() + 1))
    sums[row, column] = value
    return sums
