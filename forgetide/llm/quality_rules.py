"""Quality filtering by weak supervision, using only DataFrame operations.

Heuristic rules vote on each text or abstain. A label model weights the votes by each rule's estimated accuracy, so a
single outlier signal does not reject a good document, as it would if every rule had to pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.llm.columns import SPACED_WORD_PATTERN, extract_matches, text_or_empty
from forgetide.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel

_WINDOW_FIELDS = ("first", "second", "third")
_MAX_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class Rule:
    """A labeling function that votes good if ``part / whole`` is within ``good`` and bad if outside ``tolerated``.

    It abstains in between, and when ``whole`` is below ``min_whole`` because the ratio is then unreliable.
    """

    part: str
    whole: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    min_whole: int = 10

    def vote(self) -> Column:
        ratio = F.when(
            F.col(self.whole) >= self.min_whole, F.try_divide(self.part, self.whole)
        )
        return (
            F.when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("word_chars", "n_words", good=(3.5, 7), tolerated=(3, 8)),
    Rule("n_symbols", "n_words", good=(0, 0.02), tolerated=(0, 0.1)),
    Rule("n_shouts", "n_words", good=(0, 0.05), tolerated=(0, 0.2)),
    Rule("n_short_words", "n_words", good=(0.2, 0.7), tolerated=(0.12, 0.85)),
    Rule("n_repeat_words", "n_words", good=(0, 0.15), tolerated=(0, 0.3)),
    Rule("n_dup_lines", "n_lines", good=(0, 0.1), tolerated=(0, 0.3), min_whole=3),
    Rule("n_sentence_lines", "n_lines", good=(0.8, 1), tolerated=(0.4, 1), min_whole=2),
    Rule(
        "n_words", "n_lines", good=(10, math.inf), tolerated=(4, math.inf), min_whole=3
    ),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signals used by the rules. Words are split on ASCII whitespace; all counts are 0 for null text.

    ``n_words``, ``word_chars``: number of words and their total length in code points.
    ``n_symbols``: occurrences of ``# * $ % & | < >``.
    ``n_shouts``: runs of three or more uppercase letters, or of two or more ``!`` and ``?`` characters.
    ``n_short_words``: words of up to three letters, a proxy for function words in most languages.
    ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    ``n_lines``, ``n_dup_lines``, ``n_sentence_lines``: non-blank lines, those that duplicate an earlier line, and
    those that end in terminal punctuation.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    num_windows = F.greatest(F.size(words) - len(_WINDOW_FIELDS) + 1, F.lit(0))
    shifted_words = [
        F.slice(words, start, num_windows).alias(name)
        for start, name in enumerate(_WINDOW_FIELDS, 1)
    ]
    positions = F.slice(F.sequence(F.lit(0), num_windows), 1, num_windows).alias("at")
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_shouts": F.regexp_count(text, F.lit(r"\p{Lu}{3,}|[!?]{2,}")),
        "n_short_words": F.size(F.filter(words, _is_short)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_sentence_lines": F.size(F.filter(lines, _ends_like_a_sentence)),
    }
    return (
        docs.drop(*signals)
        .select(F.struct("*").alias("document"), text_or_empty().alias("text"))
        .withColumn("words", extract_matches(text, SPACED_WORD_PATTERN))
        .withColumn("windows", F.sort_array(F.arrays_zip(*shifted_words, positions)))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD_PATTERN)),
        )
        .select(
            "document.*",
            *[count.cast("long").alias(name) for name, count in signals.items()],
        )
    )


def with_quality(signals: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the rules' ``votes`` and ``quality``, the probability a row is good under a label model fitted on all rows.

    ``signals`` is read twice. Materialize it first to avoid recomputing the signals.
    """
    votes = [rule.vote() for rule in rules]
    model = LabelModel.fit(signals, votes)
    return signals.withColumns(
        {"votes": F.array(*votes), "quality": model.probability_good(votes)}
    )


def _is_short(word: Column) -> Column:
    return (F.length(word) <= _MAX_SHORT_WORD_LENGTH) & word.rlike(r"^\p{L}+$")


def _ends_like_a_sentence(line: Column) -> Column:
    return F.right(F.btrim(line, F.lit(" \t\r")), F.lit(1)).isin(*".!?\"')»”。")


def _count_repeated_words(sorted_windows: Column) -> Column:
    """Count the word positions covered by repeated trigrams. The input must be sorted so duplicates are adjacent."""

    def get_repeated_positions(window: Column, index: Column) -> Column:
        previous = F.get(sorted_windows, index - 1)
        first_equal, second_equal, third_equal = (
            window[name] == previous[name] for name in _WINDOW_FIELDS
        )
        positions = [
            trigram["at"] + offset
            for trigram in (previous, window)
            for offset in range(len(_WINDOW_FIELDS))
        ]
        return F.when(third_equal & second_equal & first_equal, F.array(*positions))

    return F.size(
        F.array_distinct(
            F.flatten(
                F.array_compact(F.transform(sorted_windows, get_repeated_positions))
            )
        )
    )
