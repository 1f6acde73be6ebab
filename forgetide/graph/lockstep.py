"""Detect accounts that repeatedly watch the same repositories at the same time, which distorts the rankings.

A full self-join would be quadratic on popular repositories, where almost every watch co-occurs with another.
Instead, a small set of candidate pairs is verified against those repositories. Three pruning rules keep this exact.

* A watch with no other actor nearby in time cannot form a pair or count towards the minimum (three by default).
* If a pair co-occurs on three repositories, at least one is outside both actors' two most popular. Candidates are
  therefore generated only from each actor's remaining, less popular (*quiet*) repositories.
* A match on the least popular of the three implies two more matches. A *crowded* repository therefore only yields
  candidates that also co-occur on two more popular ones, using a composite join key over all three.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.config import duration_seconds
from forgetide.functions.text import has_text
from forgetide.functions.time import epoch_seconds
from forgetide.graph.links import ACTOR, compute_degrees
from forgetide.operators.ordering import top_k_per_group
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.schemas import WATCH
from forgetide.session import materialize

# A repository is flagged as crowded if more than this many actors watch it in any one time slot.
CROWD_ACTORS = 32
# Above these slot counts an actor has too many triples or pairs of slots, respectively, so a shorter join key is used.
BUSY_SLOTS = 16
RESTLESS_SLOTS = 512

_WATCH = ("repo_name", "slot", "first", "last")
_WATCHES = [
    tuple(f"{prefix}{name}" for name in _WATCH) for prefix in ("", "second_", "third_")
]


def find_lockstep_watchers(
    events: DataFrame, within: str = "5 minutes", min_repositories: int = 3
) -> DataFrame:
    """Return actor pairs who watched at least ``min_repositories`` common repositories at most ``within`` apart."""
    if min_repositories < 2:
        raise ValueError("moving in lockstep takes at least two repositories")
    seconds = duration_seconds(within)
    watches = _aggregate_watches_by_slot(events, seconds, min_repositories)
    is_quiet = F.col("popularity") <= F.col("actor.cutoff")
    candidates = materialize(
        _propose(watches.filter(is_quiet), watches, seconds, min_repositories)
    )

    unchecked = watches.filter(~is_quiet | F.col("crowded")).select(ACTOR, *_WATCH)
    to_check = materialize(
        HotKeys.of(candidates, ACTOR).join(
            candidates.select(ACTOR, "partner").distinct(), unchecked
        )
    )
    partners = watches.withColumnRenamed(ACTOR, "partner")
    confirmed = _join_nearby_watches(
        to_check,
        partners,
        HotKeys.of(to_check, "partner", "repo_name", "slot"),
        seconds,
    )
    return (
        candidates.unionByName(confirmed.select(*candidates.columns))
        .groupBy(
            F.least(ACTOR, "partner").alias("actor_a"),
            F.greatest(ACTOR, "partner").alias("actor_b"),
        )
        .agg(F.count_distinct("repo_name").alias("repositories"))
        .filter(F.col("repositories") >= min_repositories)
    )


def _aggregate_watches_by_slot(
    events: DataFrame, seconds: int, min_repositories: int
) -> DataFrame:
    """Return the first and last watch time per actor, repository and slot, for actors with enough repositories.

    ``actor.cutoff`` is the highest ``popularity`` among the actor's quiet repositories.
    """
    slots = materialize(
        events.filter((F.col("type") == WATCH) & has_text(ACTOR))
        .withColumn("time", epoch_seconds("created_time"))
        .groupBy(
            ACTOR, "repo_name", F.floor(F.col("time") / max(seconds, 1)).alias("slot")
        )
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    slots = materialize(_drop_isolated_watches(slots))
    popularity = F.struct(F.sum("count").alias("slots"), "repo_name")
    is_crowded = F.max("count") > CROWD_ACTORS
    repo_stats = (
        slots.groupBy("repo_name", "slot")
        .count()
        .groupBy("repo_name")
        .agg(popularity.alias("popularity"), is_crowded.alias("crowded"))
    )
    enriched_slots = materialize(salted_join(slots, repo_stats, "repo_name"))
    actor_repos = enriched_slots.select(ACTOR, "popularity").distinct()
    actor_stats = (
        top_k_per_group(actor_repos, [ACTOR], [F.desc("popularity")], min_repositories)
        .filter(F.col("position") == min_repositories)
        .join(compute_degrees(slots, ACTOR, "slots"), ACTOR)
        .select(
            ACTOR,
            F.struct(F.col("popularity").alias("cutoff"), "slots", ACTOR).alias(
                "actor"
            ),
        )
    )
    return materialize(salted_join(enriched_slots, actor_stats, ACTOR))


def _drop_isolated_watches(slots: DataFrame) -> DataFrame:
    """Keep watches where another actor watched the repository in the same or an adjacent slot."""
    slot = F.col("slot")
    shared_slots = (
        slots.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
        .groupBy("repo_name", slot)
        .agg((F.min(ACTOR) != F.max(ACTOR)).alias("shared"))
        .filter("shared")
    )
    return salted_join(slots, shared_slots, "repo_name", "slot", how="left_semi")


def _propose(
    quiet: DataFrame, watches: DataFrame, seconds: int, min_repositories: int
) -> DataFrame:
    """Generate candidate pairs from co-occurrences on quiet repositories.

    The result includes every co-occurrence on those that are not crowded, and at least one per lockstep pair.
    The actor with the lower cutoff comes first, so a repository that is quiet for it is also quiet for ``partner``.
    The lower ``depth`` of two watches determines how many repositories make up their join key.
    """
    slot_count = F.col("actor.slots")
    depth = F.when(~F.col("crowded") | (slot_count > RESTLESS_SLOTS), 1).when(
        slot_count > BUSY_SLOTS, 2
    )
    combos = quiet.withColumn(
        "depth", depth.otherwise(min(min_repositories, len(_WATCHES)))
    )
    actor = F.least("actor", "their.actor")
    partner = F.greatest("actor", "their.actor")
    pair_cols = (
        actor[ACTOR].alias(ACTOR),
        partner[ACTOR].alias("partner"),
        "repo_name",
    )

    join_keys, matches = [], []
    for length, watch_cols in enumerate(_WATCHES, 1):
        if length > 1:
            next_watches = watches.filter(slot_count <= RESTLESS_SLOTS).select(
                ACTOR, "popularity", *_WATCH
            )
            combos = materialize(
                combos.filter(F.col("depth") >= length)
                .join(next_watches.toDF(ACTOR, "next_popularity", *watch_cols), ACTOR)
                .filter(F.col("next_popularity") > F.col("popularity"))
                .drop("popularity")
                .withColumnRenamed("next_popularity", "popularity")
            )
            if combos.isEmpty():
                break
        join_keys += watch_cols[:2]
        complete = combos.filter(F.col("depth") == length)
        matches.append(
            _join_nearby_watches(
                combos, complete, HotKeys.crowded(combos, *join_keys), seconds
            ).select(*pair_cols)
        )
    return (
        reduce(DataFrame.union, matches)
        .filter(F.col(ACTOR) != F.col("partner"))
        .distinct()
    )


def _join_nearby_watches(
    watches: DataFrame, other_watches: DataFrame, hot_keys: HotKeys, seconds: int
) -> DataFrame:
    """Join to ``other_watches`` within ``seconds``, nested as ``their``. Matches are at most one slot apart."""
    nearby = other_watches.select(*hot_keys.key, F.struct("*").alias("their"))
    in_window = F.lit(True)
    for _, slot, first, last in _WATCHES:
        if slot in hot_keys.key:
            nearby = nearby.withColumn(
                slot, F.explode(F.array(F.col(slot) - 1, slot, F.col(slot) + 1))
            )
            time_gap = F.greatest(
                F.col(f"their.{first}") - F.col(last),
                F.col(first) - F.col(f"their.{last}"),
            )
            in_window &= time_gap <= seconds
    return hot_keys.join(watches, nearby).filter(in_window)
