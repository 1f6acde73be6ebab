"""Classify tokens as random strings or ordinary identifiers with two character-level Markov models, without UDFs."""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.llm.columns import extract_matches, once, text_or_empty
from forgetide.llm.sampling import sample_per_class

# Character classes used in keys and identifiers. State 0 represents both the start of a token and any other character.
_CHAR_CLASSES = (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_BY_STATE = [
    0,
    *(class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for _ in chars),
]
_STATES = range(len(_CLASS_BY_STATE))

# Transition probabilities interpolate a character-level estimate, a class-level estimate and a uniform floor.
_INTERPOLATION_WEIGHTS = (0.8, 0.19, 0.01)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every state transition, in row-major order."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit on the ``sample`` and ``is_random`` columns. Nulls are ignored, and empty input gives log ratios of 0."""
        transitions = samples.select(
            "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
        ).dropna()
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][divmod(transition, len(_STATES))] = count
        pairs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
            strict=True,
        )
        return cls(
            [
                round(math.log(p_random / p_ordinary), 3)
                for p_random, p_ordinary in pairs
            ]
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character: positive if the token looks random, null if empty."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        ratios = once(
            lookup,
            lambda table: F.transform(
                _transition_indices(token), lambda index: table[index]
            ),
        )
        return F.try_divide(
            F.aggregate(ratios, F.lit(0.0), lambda acc, ratio: acc + ratio),
            F.length(token),
        )


def bootstrap_samples(docs: DataFrame, sample_documents: int = 200) -> DataFrame:
    """Generate training samples from at most ``sample_documents`` documents, for when no labelled data exists.

    Ordinary identifiers are built by joining corpus words in common naming styles. Random strings are digests of the
    same words, encoded in the alphabets of common key formats.
    """
    texts = sample_per_class(docs, F.lit(0), sample_documents)
    phrases = texts.select(
        F.explode(
            extract_matches(text_or_empty(), "[A-Za-z]{1,32}(?: [A-Za-z]{1,32}){0,2}")
        ).alias("phrase")
    )
    phrase = F.col("phrase")
    digest = F.sha2("phrase", 256)
    suffix = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    base64_digest = F.base64(F.unhex(digest))

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    ordinary_styles = [
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), "_"),
        F.concat(join_words(F.initcap(phrase), ""), suffix),
        F.concat_ws("_", join_words(phrase, "_"), suffix),
    ]
    random_styles = [
        F.left(digest, F.lit(20)),
        base64_digest,
        F.translate(base64_digest, "+/", "-_"),
        *[
            F.regexp_replace(convert_case(base64_digest), "[+/]", "")
            for convert_case in (F.upper, F.lower)
        ],
    ]
    labelled = [
        F.struct(
            F.array(*styles)[F.pmod(F.hash(digest), F.lit(len(styles)))].alias(
                "sample"
            ),
            label.alias("is_random"),
        )
        for styles, label in (
            (ordinary_styles, F.lit(False)),
            (random_styles, F.lit(True)),
        )
    ]
    return phrases.distinct().select(F.inline(F.array(*labelled)))


def _transition_indices(token: Column) -> Column:
    """Return each character's index into the flattened transition matrix, given the preceding character."""

    def to_indices(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.zeroifnull(F.get(states, i - 1)) * len(_STATES) + state,
        )

    return once(
        F.transform(
            F.split(token, ""), lambda character: F.instr(F.lit(_ALPHABET), character)
        ),
        to_indices,
    )


def _transition_probabilities(counts: Mapping[tuple[int, int], int]) -> list[float]:
    state_totals = Counter()
    class_totals = Counter()
    class_counts = Counter()
    for (prev_state, next_state), count in counts.items():
        state_totals[prev_state] += count
        class_totals[_CLASS_BY_STATE[prev_state]] += count
        class_counts[_CLASS_BY_STATE[prev_state], _CLASS_BY_STATE[next_state]] += count

    def estimate_probability(prev_state: int, next_state: int) -> float:
        source = _CLASS_BY_STATE[prev_state]
        target = _CLASS_BY_STATE[next_state]
        p_uniform = 1 / len(_STATES)
        p_class = (
            class_counts[source, target] / _CLASS_BY_STATE.count(target) + p_uniform
        ) / (class_totals[source] + 1)
        p_state = (counts[prev_state, next_state] + len(_STATES) * p_class) / (
            state_totals[prev_state] + len(_STATES)
        )
        return sum(
            weight * p
            for weight, p in zip(
                _INTERPOLATION_WEIGHTS, (p_state, p_class, p_uniform), strict=True
            )
        )

    return [
        estimate_probability(prev_state, next_state)
        for prev_state in _STATES
        for next_state in _STATES
    ]
