"""Find accounts that are active on nearly the same repositories."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.graph.links import ACTOR, REPO, with_degree
from forgetide.operators.ordering import with_row_number
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.session import materialize


def find_similar_actors(
    links: DataFrame, threshold: float = 0.5, min_repositories: int = 5
) -> DataFrame:
    """Return all actor pairs whose repository sets have a Jaccard ``similarity`` of at least ``threshold``.

    Uses prefix filtering: with each set sorted by ascending repository frequency, similar sets must overlap in
    their prefixes. Only the prefixes are joined, so popular repositories generate few candidates. Each candidate is
    then verified on the full sets. Unlike hashing, this has no false negatives (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    eligible = materialize(
        with_degree(materialize(links), ACTOR, "size").filter(
            F.col("size") >= min_repositories
        )
    )
    candidates = _find_candidate_pairs(
        eligible, Fraction(threshold).limit_denominator(10_000)
    )
    similarity = F.count("*") / (F.col("size") + F.col("larger_size") - F.count("*"))
    return (
        salted_join(eligible, candidates, ACTOR)
        .join(
            eligible.select(F.col(ACTOR).alias("larger"), REPO),
            ["larger", REPO],
            "left_semi",
        )
        .groupBy(ACTOR, "larger", "size", "larger_size")
        .agg(similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .select(
            F.least(ACTOR, "larger").alias("actor_a"),
            F.greatest(ACTOR, "larger").alias("actor_b"),
            "similarity",
        )
    )


def _find_candidate_pairs(links_with_size: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of an actor and one with a ``larger`` set that pass the prefix and positional filters."""

    def meets_ratio(count: Column, ratio: Fraction, total: Column) -> Column:
        return count * ratio.denominator >= total * ratio.numerator

    size, remaining = F.col("size"), F.col("left")
    overlap_ratio = threshold / (1 + threshold)
    prefixes = materialize(
        with_row_number(
            materialize(with_degree(links_with_size, REPO, "audience")),
            ["audience", REPO],
            [ACTOR],
        )
        .withColumn("left", size - F.col("position") + 1)
        .filter((F.col("audience") > 1) & meets_ratio(remaining, threshold, size))
        .select(REPO, ACTOR, "size", "left")
    )
    smaller = prefixes.filter(meets_ratio(remaining, overlap_ratio, 2 * size))
    larger = prefixes.toDF(REPO, "larger", "larger_size", "larger_left")
    return (
        HotKeys.crowded(larger, REPO)
        .join(larger, smaller)
        .filter(F.struct("size", ACTOR) < F.struct("larger_size", "larger"))
        .filter(
            meets_ratio(
                F.least("left", "larger_left"),
                overlap_ratio,
                size + F.col("larger_size"),
            )
        )
        .select(ACTOR, "larger", "larger_size")
        .distinct()
    )
