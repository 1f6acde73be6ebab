"""Detect and mask credentials using regex patterns and token randomness scores, in a single scan with no shuffle."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.llm.columns import (
    extract_matches,
    once,
    replace_spans,
    prefix_scan,
    text_or_empty,
    with_text,
)
from forgetide.llm.randomness import RandomnessModel

KINDS = ASSIGN, ACCESS, HEX, RANDOM = ("assign", "access", "hex", "random")
MASK = "[SECRET]"
MIN_LOG_RATIO = 0.5

# Match assignments to sensitive names, cloud access keys, long hex strings, and any token long enough to be a key.
_PATTERNS = {
    ASSIGN: r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{14,}",
    HEX: r"[0-9a-f]{16,}",
    RANDOM: r"[A-Za-z0-9+/_-]{16,}",
}
_MIN_ASSIGNED_LENGTH = 12


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add a ``secrets`` column of (start, end, kind) spans, sorted by start and then in ``KINDS`` order.

    Offsets are in code points and ends are exclusive. Matches of one kind are leftmost and non-overlapping, but spans
    of different kinds may overlap. A token is ``random`` if its log-likelihood ratio per character is at least
    ``min_log_ratio`` and no other span contains it. Null or empty text has no spans.
    """
    validators = {
        ASSIGN: lambda match: F.length(F.regexp_extract(match, _PATTERNS[ASSIGN], 2))
        >= _MIN_ASSIGNED_LENGTH,
        RANDOM: lambda match: model.log_ratio(match) >= min_log_ratio,
    }

    def find_valid_spans(kind: str) -> Column:
        candidates = _find_match_spans(text_or_empty(), kind)
        return (
            F.filter(candidates, lambda span: validators[kind](span["match"]))
            if kind in validators
            else candidates
        )

    spans = once(
        F.sort_array(F.concat(*map(find_valid_spans, KINDS))), _drop_contained_tokens
    )
    secrets = F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return docs.withColumn("secrets", secrets)


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans. All rows, columns and nulls are preserved."""
    scanned = find_secrets(
        docs.select("text", F.struct("*").alias("document")), model, min_log_ratio
    )
    return with_text(scanned, replace_spans(F.col("text"), F.col("secrets"), mask))


def _find_match_spans(text: Column, kind: str) -> Column:
    """Return a pattern's matches as spans, deriving offsets from the cumulative lengths of the matches and gaps."""

    def make_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(KINDS.index(kind)),
            "end": end,
            "kind": F.lit(kind),
        }
        return F.struct(
            *[value.alias(name) for name, value in fields.items()], match.alias("match")
        )

    def with_positions(matches: Column) -> Column:
        gaps = F.slice(F.split(text, _PATTERNS[kind]), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, make_span)
        ).otherwise(F.array())

    return once(extract_matches(text, _PATTERNS[kind]), with_positions)


def _drop_contained_tokens(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda s, i: (s["kind"] != RANDOM)
            | (s["end"] > F.zeroifnull(F.get(max_ends, i - 1))),
        )

    return once(prefix_scan(spans["end"], F.greatest), filter_spans)
