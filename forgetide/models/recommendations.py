"""Repository recommendations for actors, based on co-occurrence and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.graph.links import (
    ACTOR,
    REPO,
    build_links_with_first_seen,
    compute_degrees,
)
from forgetide.operators.ordering import top_k_per_group, with_row_number
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.session import materialize

# Shrinks estimates from repositories with few actors: 2 of 3 is weaker evidence than 200 of 300.
_SMOOTHING_ACTORS = 5
_MIN_SUPPORT = 2
_POSITIONS_PER_ROW = 10_000


def train_test_split_links(
    archive: DataFrame, held_out_days: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return training links and test links, the latter first seen in the archive's last ``held_out_days`` dates."""
    links = build_links_with_first_seen(archive)
    age_days = F.datediff(
        archive.agg(F.to_date(F.max("received_at"))).scalar(), F.to_date("first_seen")
    )
    return links.filter(age_days >= held_out_days), links.filter(
        age_days < held_out_days
    )


def recommend(
    links: DataFrame, k: int = 10, min_links: int = 3, context: int = 10
) -> DataFrame:
    """Return the top ``k`` unseen repositories per actor with at least ``min_links`` links, ranked by ``position``.

    Each actor's links form a sequence ordered by ``first_seen``, like a sentence in a skip-gram model. The confidence
    from a source repository to a candidate is the share of the source's actors who link to the candidate within
    ``context`` steps. Every link contributes to training, at a cost independent of its actor's degree.

    A candidate's score is the highest confidence from any of the actor's repositories, plus its popularity (its share
    of all actors). Popularity is therefore the fallback when there is no stronger evidence, and fills every list. The
    result is the exact top ``k`` by that score across all repositories.
    """
    links = materialize(links)
    actor_degrees = materialize(compute_degrees(links, ACTOR, "links"))
    repo_degrees = materialize(compute_degrees(links, REPO, "audience"))
    # Of the first n + k entries of any ranking, at least k are new to an actor with n links.
    eligible_actors = actor_degrees.filter(F.col("links") >= min_links).select(
        ACTOR, (F.col("links") + k).alias("depth")
    )
    existing_links = materialize(salted_join(links, eligible_actors, ACTOR))

    popularity = repo_degrees.select(
        REPO, (F.col("audience") / max(actor_degrees.count(), 1)).alias("score")
    )
    predictions = materialize(
        _score_candidates(links, repo_degrees, popularity, context)
    )
    sources = salted_join(
        existing_links.withColumnRenamed(REPO, "source"),
        compute_degrees(predictions, "source", "length"),
        "source",
    )
    candidates = (
        _select_top_candidates(
            predictions,
            sources.withColumn("depth", F.least("depth", "length")),
            "source",
        )
        .unionByName(_select_top_candidates(popularity, eligible_actors))
        .unionByName(
            existing_links.select(ACTOR, REPO, F.lit(True).alias("is_own")),
            allowMissingColumns=True,
        )
        .groupBy(ACTOR, REPO)
        .agg(F.max("score").alias("score"), F.count("is_own").alias("own"))
        .filter(F.col("own") == 0)
    )
    return top_k_per_group(candidates, [ACTOR], [F.desc("score"), REPO], k).select(
        ACTOR, "position", REPO
    )


def _score_candidates(
    links: DataFrame, repo_degrees: DataFrame, popularity: DataFrame, context: int
) -> DataFrame:
    """Score candidate repositories for each ``source``. A pair must co-occur for at least two actors."""
    history = materialize(
        with_row_number(links, ["first_seen", REPO], [ACTOR], name="step")
    )
    next_steps = F.explode(
        F.sequence(F.col("step") + 1, F.col("step") + context)
    ).alias("step")
    cooccurrences = materialize(
        history.select(ACTOR, F.col(REPO).alias("source"), next_steps)
        .join(history, [ACTOR, "step"])
        .select(F.stack(F.lit(2), "source", REPO, REPO, "source").alias("source", REPO))
        .groupBy("source", REPO)
        .count()
        .filter(F.col("count") >= _MIN_SUPPORT)
    )
    hot_keys = HotKeys.of(cooccurrences, REPO)
    pair_stats = hot_keys.under("source").join(
        hot_keys.join(cooccurrences, popularity),
        repo_degrees.toDF("source", "audience"),
    )
    score = F.col("score") + F.col("count") / (F.col("audience") + _SMOOTHING_ACTORS)
    return pair_stats.select("source", REPO, score.alias("score"))


def _select_top_candidates(
    scored: DataFrame, requests: DataFrame, *group_keys: str
) -> DataFrame:
    """For each row of ``requests``, return the top ``depth`` repositories with matching ``group_keys``."""
    ranked = with_row_number(scored, [-F.col("score"), REPO], group_keys, name="place")
    max_rank = F.col("depth")
    start_rank = F.col("first")
    rank_ranges = requests.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_POSITIONS_PER_ROW)))
    )
    requested_ranks = materialize(
        rank_ranges.repartition(ACTOR, *group_keys, "first")
    ).select(
        ACTOR,
        *group_keys,
        F.explode(
            F.sequence(
                start_rank, F.least(max_rank, start_rank + _POSITIONS_PER_ROW - 1)
            )
        ).alias("place"),
    )
    return salted_join(requested_ranks, ranked, *group_keys, "place").select(
        ACTOR, REPO, "score"
    )
