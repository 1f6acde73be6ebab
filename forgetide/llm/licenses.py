"""Detect license names and notices with n-gram diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to the positions of the same n-gram in the templates. A match at
word ``i`` of the document and word ``j`` of a template votes for the diagonal (alignment offset) ``i - j``. An exact
match puts all its votes on one diagonal, while an inserted or deleted word shifts later votes to an adjacent one.
Nearby diagonals are therefore merged, and each candidate span is verified by word-level edit distance to the template.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgetide.llm.columns import (
    PLAIN_WORD_PATTERN,
    TEXT_KEY,
    ascii_lower,
    extract_matches,
    text_key,
    text_or_empty,
    join_text_results,
)
from forgetide.llm.license_templates import TEMPLATES, Template
from forgetide.session import materialize_as_table

MAX_BROADCAST_WORDS = 1_000_000

# Base code point for encoding words as single characters when comparing spans. There are no surrogates above it.
_FIRST_SYMBOL = 0x10000


def build_template_table(
    spark: SparkSession, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    schema = (
        "array<struct<name: string, label: string, text: string, min_score: double>>"
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(templates_json, schema))
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, ngram_size: int = 3, max_drift: int = 16
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a sorted array of verified spans (first_word, end_word, label, name, score).

    ``templates`` has the columns of :class:`Template`. Matching ignores ASCII case and punctuation. Word offsets are
    zero-based and span ends are exclusive. Diagonals are merged if their gap is within both ``max_drift`` and the
    number of edits the template's ``min_score`` allows; when ``min_score`` is 1, each exact match is a separate span.
    Spans may overlap, so text matching two templates yields a span for each. Null or wordless text yields no spans.

    Templates are broadcast if they total at most ``MAX_BROADCAST_WORDS`` words, and are shuffled otherwise. Duplicate
    texts produce identical votes, which are deduplicated by partial aggregation before the shuffle.
    """
    tokenized_templates = templates.select(
        "name", "label", "min_score", _extract_words().alias("template")
    )
    tokenized_templates = tokenized_templates.withColumn(
        "length", F.size("template")
    ).filter(F.col("length") > 0)
    effective_ngram_size = F.least("length", F.lit(ngram_size))
    total_words, ngram_sizes = tokenized_templates.agg(
        F.zeroifnull(F.sum("length")), F.collect_set(effective_ngram_size)
    ).first()
    maybe_broadcast = (
        F.broadcast if total_words <= MAX_BROADCAST_WORDS else lambda df: df
    )

    template_ngrams = _explode_ngrams(
        tokenized_templates, F.col("template"), ngram_sizes or [1]
    ).filter(F.col("width") == effective_ngram_size)
    allowed_drift = F.least(
        F.lit(max_drift), F.floor(F.col("length") * (1 - F.col("min_score")))
    ).alias("drift")
    template_ngrams = template_ngrams.select(
        "hash", "name", allowed_drift, F.col("at").alias("template_at")
    )
    votes = _explode_ngrams(
        docs.select(text_key(), "text"), _extract_words(), ngram_sizes or [1]
    ).join(maybe_broadcast(template_ngrams), "hash")
    spans = _verify_candidates(
        _merge_diagonals(votes).join(maybe_broadcast(tokenized_templates), "name")
    )

    spans_by_text = spans.groupBy(TEXT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("licenses")
    )
    docs_with_word_counts = docs.withColumn(
        "n_words",
        F.regexp_count(text_or_empty(), F.lit(PLAIN_WORD_PATTERN)).cast("long"),
    )
    docs_with_licenses = join_text_results(
        docs_with_word_counts, materialize_as_table(spans_by_text, "license-spans")
    )
    return docs_with_licenses.withColumn("licenses", F.coalesce("licenses", F.array()))


def _extract_words() -> Column:
    return extract_matches(ascii_lower(text_or_empty()), PLAIN_WORD_PATTERN)


def _explode_ngrams(
    rows: DataFrame, words: Column, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per word n-gram, with its offset (``at``), size (``width``), ``hash`` and words (``gram``)."""
    shifted_words = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(max(ngram_sizes))
    ]
    exploded_ngram = F.posexplode(F.arrays_zip(*shifted_words)).alias("at", "run")
    ngrams = rows.withColumn("words", words).select(*rows.columns, exploded_ngram)
    word_cols = [F.col(f"run.word_{offset}") for offset in range(max(ngram_sizes))]
    hashes = [
        F.when(
            (F.col("width") == n) & word_cols[n - 1].isNotNull(),
            F.xxhash64(*word_cols[:n]),
        )
        for n in ngram_sizes
    ]
    return ngrams.withColumn(
        "width", F.explode(F.lit(sorted(ngram_sizes)))
    ).withColumns(
        {
            "hash": F.coalesce(*hashes),
            "gram": F.slice(F.array(*word_cols), 1, F.col("width")),
        }
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Group nearby diagonals and collect each group's distinct ``votes``, sorted by position in the text."""
    diagonals = votes.groupBy(
        TEXT_KEY,
        "name",
        "drift",
        (F.col("at") - F.col("template_at")).alias("diagonal"),
    ).agg(F.collect_set(F.struct("at", "gram")).alias("votes"))
    diagonal_window = Window.partitionBy(TEXT_KEY, "name").orderBy("diagonal")
    starts_new_group = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("drift")
    diagonals_with_group_ids = diagonals.withColumn(
        "apart", starts_new_group
    ).withColumn("run", F.count_if("apart").over(diagonal_window))
    merged_votes = F.sort_array(F.array_distinct(F.flatten(F.collect_list("votes"))))
    return diagonals_with_group_ids.groupBy(TEXT_KEY, "name", "run").agg(
        merged_votes.alias("votes")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidate spans whose word-level Levenshtein similarity to the template is at least ``min_score``.

    Each word is encoded as one character for the comparison. Words not covered by any vote count as mismatches.
    """
    votes = F.col("votes")
    template_length = F.col("length")
    ngram_size = F.size(votes[0]["gram"])

    def encode_word(word: Column) -> Column:
        code_point = F.array_position("template", word) + _FIRST_SYMBOL
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

    def encode_segment(vote: Column, index: Column) -> Column:
        segment_length = F.coalesce(
            F.get(votes, index + 1)["at"] - vote["at"], ngram_size
        )
        return F.rpad(
            F.array_join(F.transform(vote["gram"], encode_word), ""),
            segment_length,
            F.lit("?"),
        )

    start = votes[0]["at"]
    end = F.element_at(votes, -1)["at"] + ngram_size
    encoded_pair = [
        F.array_join(F.transform(votes, encode_segment), ""),
        F.array_join(F.transform("template", encode_word), ""),
    ]
    score = 1 - F.levenshtein(*encoded_pair) / F.greatest(template_length, end - start)
    span = F.struct(
        start.alias("first_word"),
        end.alias("end_word"),
        "label",
        "name",
        score.alias("score"),
    )
    prefiltered_candidates = candidates.filter(
        F.size(votes) * ngram_size >= F.col("min_score") * template_length
    )
    return prefiltered_candidates.select(
        TEXT_KEY, "min_score", span.alias("span")
    ).filter(F.col("span.score") >= F.col("min_score"))
