"""Connected components: groups of repositories that are transitively linked by shared actors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.graph.links import ACTOR, REPO
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.session import Materializer, materialize, scratch_tables

# Reusing a random order across passes lets a large group keep its low rank and absorb nearly all of its neighbours.
_PASSES_PER_ORDER = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked repository with its component's smallest id, repository count and actor count.

    Actors are eliminated first by connecting each actor's repositories to the one with the smallest id (the anchor).
    The resulting graph is contracted until no edges remain. Each new random node order removes a constant fraction
    of the nodes, even on a long path, so the number of passes is logarithmic in graph size regardless of diameter
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with scratch_tables(links.sparkSession) as materializer:
        links = materializer(links)
        anchors = links.groupBy(ACTOR).agg(F.min(REPO).alias("other"))
        edges = materializer(
            salted_join(links, anchors, ACTOR)
            .groupBy(F.col(REPO).alias("node"), "other")
            .count()
        )
        # Count each actor once, at their anchor repository.
        actor_count = F.sum(
            F.when(F.col("node") == F.col("other"), F.col("count")).otherwise(0)
        )
        labelled_nodes = materialize(
            with_component_leaders(
                edges.groupBy("node").agg(actor_count.alias("anchored")),
                edges,
                materializer,
            )
        )

    components = labelled_nodes.groupBy("leader").agg(
        F.min("node").alias("component_id"),
        F.count("*").alias("repositories"),
        F.sum("anchored").alias("actors"),
    )
    return salted_join(labelled_nodes, components, "leader").select(
        F.col("node").alias(REPO), "component_id", "repositories", "actors"
    )


def with_component_leaders(
    nodes: DataFrame, edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add a ``leader`` column that identifies the connected component of each ``node`` in ``edges`` (node, other)."""
    return reduce(
        _propagate_leaders,
        reversed(
            [
                nodes.withColumn("leader", F.col("node")),
                *_run_contraction_passes(edges, materializer),
            ]
        ),
    )


def _run_contraction_passes(
    initial_edges: DataFrame, materializer: Materializer
) -> list[DataFrame]:
    """Contract the graph and return one ``node``-to-``leader`` mapping per pass, for nodes that still have edges."""
    leader_mappings: list[DataFrame] = []
    edges = materializer(_symmetrize_edges(initial_edges))
    while not edges.isEmpty():
        leader_mappings.append(
            materializer(
                _choose_leaders(edges, seed=len(leader_mappings) // _PASSES_PER_ORDER)
            )
        )
        edges = materializer(_contract_edges(edges, leader_mappings[-1]))
    return leader_mappings


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader from itself and its neighbours, taking the lowest hash for the given ``seed``."""
    ranked_node, ranked_neighbour = (
        F.struct(
            F.xxhash64(col_name, F.lit(seed)).alias("rank"), F.col(col_name).alias("id")
        )
        for col_name in ("node", "other")
    )
    candidate = F.least(ranked_node, ranked_neighbour)
    return edges.groupBy("node").agg(
        F.min_by(candidate["id"], candidate["rank"]).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    hot_keys = HotKeys.of(edges, "node")
    with_node_leader = hot_keys.join(
        edges.filter(F.col("node") < F.col("other")), leaders
    )
    with_both_leaders = hot_keys.under("other").join(
        with_node_leader, leaders.toDF("other", "other_leader")
    )
    return _symmetrize_edges(
        with_both_leaders.select(
            F.col("leader").alias("node"), F.col("other_leader").alias("other")
        )
    )


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve each ``leader`` from an earlier pass to the final leader assigned by later passes."""
    final_leaders = later.select(
        F.col("node").alias("leader"), F.col("leader").alias("onward")
    )
    joined = salted_join(earlier, final_leaders, "leader", how="left")
    return joined.withColumn("leader", F.coalesce("onward", "leader")).drop("onward")
