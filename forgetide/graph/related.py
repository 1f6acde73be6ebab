"""Find each repository's most similar repositories by actor overlap.

A self-join on actor would be quadratic in the highest actor degree. Three optimizations avoid that cost while
keeping the result exact.

* A pair needs two shared actors, so each repository's highest-degree actor can be excluded from the self-join.
  A later lookup checks whether the pair also shares that actor.
* Repositories with the same hubs (actors with more than ``HUB_LINKS`` links) form an equivalence class, and hub
  joins run on classes instead of repositories. For a given hub overlap, fewer actors means higher similarity, so
  only the smallest few repositories can reach the top k through hubs alone.
* A sample of neighbours gives a lower bound on the k-th best similarity. Each class is first compared with about
  sqrt(n) of the n classes, and then a hub bitmap filter prunes the classes that cannot reach that bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.graph.links import ACTOR, REPO, with_degree
from forgetide.operators.ordering import top_k_per_group
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.session import materialize

HUB_LINKS = 256
MIN_SHARED_ACTORS = 2

_BITMAP_WORDS = 4


def find_related_repositories(links: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` matches per repository by Jaccard ``similarity`` of actor sets; ties go to the smaller id.

    ``actors`` and ``related_actors`` are the sizes of the two sets. ``links`` is read more than once.
    """
    links_with_degree = materialize(with_degree(links, ACTOR, "reach"))
    is_hub = F.col("reach") > HUB_LINKS
    repo_profiles = materialize(_build_repo_profiles(links_with_degree, is_hub))
    join_links = materialize(
        salted_join(links_with_degree.filter(F.col("reach") > 1), repo_profiles, REPO)
        .filter(F.col(ACTOR) != F.col(f"repo.widest.{ACTOR}"))
        .select(ACTOR, "repo", is_hub.alias("is_hub"))
    )
    # Non-hub actors have at most HUB_LINKS links, so the pair count is linear in the number of links.
    non_hub_links = join_links.filter(~F.col("is_hub"))
    pairs = _join_on_shared_actors(
        non_hub_links, non_hub_links, HotKeys((ACTOR,))
    ).filter(F.col("a.id") < F.col("b.id"))
    hub_links = join_links.filter("is_hub")
    pairs = (
        _total(pairs)
        if hub_links.isEmpty()
        else _add_hub_overlap(pairs, hub_links, links, k)
    )

    overlap = F.col("shared")
    both_directions = F.inline(
        F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
    )
    scored = (
        _add_top_actor_overlap(pairs, links)
        .filter(overlap >= MIN_SHARED_ACTORS)
        .select(overlap, both_directions)
        .select(
            F.col("a.id").alias(REPO),
            F.col("b.id").alias("related_repo_id"),
            overlap.alias("shared_actors"),
            (overlap / (F.col("a.actors") + F.col("b.actors") - overlap)).alias(
                "similarity"
            ),
            F.col("a.actors").alias("actors"),
            F.col("b.actors").alias("related_actors"),
        )
    )
    return top_k_per_group(scored, [REPO], [F.desc("similarity"), "related_repo_id"], k)


def _build_repo_profiles(links_with_degree: DataFrame, is_hub: Column) -> DataFrame:
    """Build a ``repo`` struct per repository with enough actors to match. ``hubs`` is its 128-bit class hash."""
    hashes = [
        F.bit_xor(F.when(is_hub, F.xxhash64(F.lit(seed), ACTOR))).alias(f"half_{seed}")
        for seed in (0, 1)
    ]
    profile = F.struct(
        F.col(REPO).alias("id"),
        F.count("*").alias("actors"),
        F.max(F.struct("reach", ACTOR)).alias("widest"),
        F.struct(*hashes).alias("hubs"),
    )
    return (
        links_with_degree.groupBy(REPO)
        .agg(profile.alias("repo"))
        .filter(F.col("repo.actors") >= MIN_SHARED_ACTORS)
    )


def _join_on_shared_actors(
    left: DataFrame, right: DataFrame, actors: HotKeys
) -> DataFrame:
    """Join two sets of links into repository pairs (``a``, ``b``), with one row per shared actor."""
    a = left.select(ACTOR, F.col("repo").alias("a"))
    b = right.select(ACTOR, F.col("repo").alias("b"))
    return actors.join(a, b).select("a", "b", F.lit(1).alias("shared"))


def _total(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _add_hub_overlap(
    pairs: DataFrame, hub_links: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Add pairs that can reach the top k through hubs alone, and count shared hubs once per class pair."""
    members = materialize(
        hub_links.select(F.col("repo.hubs").alias("hubs"), "repo").distinct()
    )
    # Keep k + 1, since a repository may itself be among the smallest.
    smallest = materialize(
        top_k_per_group(members, ["hubs"], ["repo.actors", "repo.id"], k + 1)
    )
    representatives = materialize(
        salted_join(hub_links, smallest.filter("position = 1"), "repo", how="left_semi")
    )

    class_pairs = materialize(
        _with_class_keys(
            _find_candidate_class_pairs(representatives, members, links, k)
        ).drop("a", "b")
    )
    candidates = salted_join(
        class_pairs, smallest.drop("position").toDF("hubs_b", "b"), "hubs_b"
    )
    top_candidates = top_k_per_group(
        candidates, ["hubs_a", "shared"], ["b.actors", "b.id"], k + 1
    )
    hub_pairs = (
        salted_join(
            members.toDF("hubs_a", "a"), top_candidates.select("hubs_a", "b"), "hubs_a"
        )
        .filter(F.col("a.id") != F.col("b.id"))
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            F.lit(0).alias("shared"),
        )
    )

    all_pairs = _with_class_keys(materialize(_total(pairs.unionByName(hub_pairs))))
    shared_hubs = _count_shared_hubs(all_pairs, representatives)
    return salted_join(all_pairs, shared_hubs, "hubs_a", "hubs_b", how="left").select(
        "a", "b", (F.col("shared") + F.zeroifnull("shared_hubs")).alias("shared")
    )


def _find_candidate_class_pairs(
    representatives: DataFrame, members: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Return pairs of class representatives (``a``, ``b``) with their ``shared`` hub count.

    Prunes pairs that share too few hubs to reach the top k of any repository in ``a``'s class.
    """
    classes = materialize(_build_class_profiles(representatives, members))
    class_links = salted_join(
        representatives.withColumn("hubs", F.col("repo.hubs")), classes, "hubs"
    )
    class_links = materialize(
        class_links.withColumn("repo", F.col("repo").withField("kind", F.col("kind")))
    )
    hot_keys = HotKeys.crowded(class_links, ACTOR)
    overlap = F.col("shared")

    def count_overlap(matches: DataFrame) -> DataFrame:
        return _add_top_actor_overlap(_total(matches), links).filter(
            overlap >= MIN_SHARED_ACTORS
        )

    is_sampled = (
        F.pmod(
            F.xxhash64("hubs"), F.lit(math.ceil(math.sqrt(classes.count() / (k + 1))))
        )
        == 0
    )
    sample_scores = count_overlap(
        _join_on_shared_actors(class_links, class_links.filter(is_sampled), hot_keys)
    ).select(
        F.col("a.hubs").alias("hubs"),
        (overlap / (F.col("a.kind.largest") + F.col("b.actors") - overlap)).alias(
            "floor"
        ),
    )
    lower_bounds = top_k_per_group(
        sample_scores, ["hubs"], [F.desc("floor")], k + 1
    ).filter(F.col("position") == k + 1)
    with_bounds = salted_join(class_links, lower_bounds, "hubs", how="left")
    with_bounds = with_bounds.withColumn(
        "repo", F.col("repo").withField("floor", F.zeroifnull("floor"))
    )

    # Each differing bit implies at least one hub that belongs to only one of the two classes.
    a, b = F.col("a.kind"), F.col("b.kind")
    hamming_dist = sum(
        F.bit_count(a["bitmap"][word].bitwiseXOR(b["bitmap"][word]))
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = F.least(
        (a["hubs"] + b["hubs"] - hamming_dist) / 2, a["hubs"], b["hubs"]
    )
    is_candidate = max_overlap / (
        F.col("a.actors") + F.col("b.actors") - max_overlap
    ) >= F.col("a.floor")
    return count_overlap(
        _join_on_shared_actors(with_bounds, class_links, hot_keys).filter(is_candidate)
    )


def _build_class_profiles(representatives: DataFrame, members: DataFrame) -> DataFrame:
    """Build a ``kind`` struct per class: hub count, XOR bitmap of hub hashes and maximum actor count."""
    bit = F.pmod(F.xxhash64(ACTOR), F.lit(64 * _BITMAP_WORDS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    bitmap = [
        F.bit_xor(F.when(F.floor(bit / 64) == word, bit_mask).otherwise(0))
        for word in range(_BITMAP_WORDS)
    ]
    return (
        representatives.select(
            "repo.hubs", F.explode(F.array(ACTOR, f"repo.widest.{ACTOR}")).alias(ACTOR)
        )
        .distinct()
        .groupBy("hubs")
        .agg(
            F.struct(
                F.count("*").alias("hubs"), F.array(*bitmap).alias("bitmap")
            ).alias("kind")
        )
        .join(
            members.groupBy("hubs").agg(F.max("repo.actors").alias("largest")), "hubs"
        )
        .select(
            "hubs", F.col("kind").withField("largest", F.col("largest")).alias("kind")
        )
    )


def _count_shared_hubs(pairs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Count shared hubs per class pair in ``pairs`` by looking up the smaller side's hubs in the other side."""
    class_keys = ("hubs_a", "hubs_b")
    a_is_smaller = F.min("a.actors") <= F.min("b.actors")
    sides = F.when(a_is_smaller, F.array(*class_keys)).otherwise(
        F.array(*reversed(class_keys))
    )
    class_pairs = materialize(
        pairs.groupBy(*class_keys).agg(sides[0].alias("hubs"), sides[1].alias("other"))
    )
    hubs = representatives.select("repo.hubs", ACTOR)
    matches = salted_join(class_pairs, hubs, "hubs").join(
        hubs.toDF("other", ACTOR), ["other", ACTOR], "left_semi"
    )
    return matches.groupBy(*class_keys).agg(F.count("*").alias("shared_hubs"))


def _with_class_keys(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({"hubs_a": F.col("a.hubs"), "hubs_b": F.col("b.hubs")})


def _add_top_actor_overlap(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count the excluded highest-degree actor if shared. Only the lower-ranked of a pair's two can be shared."""
    lookup_actor = F.least("a.widest", "b.widest")[ACTOR]
    # If both have the same highest-degree actor, probe the smaller repository to avoid join skew.
    probe_b = F.struct(F.col("a.widest"), -F.col("a.actors")) < F.struct(
        F.col("b.widest"), -F.col("b.actors")
    )
    return (
        pairs.withColumns(
            {
                ACTOR: lookup_actor,
                REPO: F.when(probe_b, F.col("b.id")).otherwise(F.col("a.id")),
            }
        )
        .join(
            links.select(ACTOR, REPO, F.lit(1).alias("linked")), [ACTOR, REPO], "left"
        )
        .select("a", "b", (F.col("shared") + F.zeroifnull("linked")).alias("shared"))
    )
