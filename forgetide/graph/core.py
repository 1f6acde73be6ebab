"""The k-core of the actor-repository graph, computed by iteratively pruning low-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.graph.links import ACTOR, REPO, compute_degrees
from forgetide.operators.skew import HotKeys
from forgetide.session import Materializer, materialize, scratch_tables

_DEGREE_COLUMNS = {ACTOR: "actor_links", REPO: "repo_links"}
# Rewrite the materialized links once this fraction of them has been pruned.
_SHRINK_FRACTION = 0.125


def compute_k_core(links: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the repositories in the largest subgraph in which every node has at least ``min_degree`` links.

    ``core_actors`` is a repository's degree within the core, and ``actors`` is its degree in the full graph.

    Low-degree actors and repositories are pruned together in rounds until none remain. Each round writes only the
    removed links and checks only their endpoints for low-degree nodes. The graph itself is rewritten each time it
    loses a fixed fraction of its links, so the rewrites add up to a small multiple of its initial size.
    """
    with scratch_tables(links.sparkSession) as materializer:
        core = links = materializer(links)
        hot_keys = {
            node_col: HotKeys.of(links, node_col) for node_col in _DEGREE_COLUMNS
        }
        converged = False
        while not converged:
            core, converged = _prune_low_degree_nodes(
                core, min_degree, hot_keys, materializer
            )
        return materialize(
            compute_degrees(core, REPO, "core_actors").join(
                compute_degrees(links, REPO, "actors"), REPO
            )
        )


def _prune_low_degree_nodes(
    links: DataFrame,
    min_degree: int,
    hot_keys: dict[str, HotKeys],
    materializer: Materializer,
) -> tuple[DataFrame, bool]:
    """Prune until convergence or the rewrite threshold; return the remaining links and whether pruning converged."""
    graph = links
    for node_col, degree_col in _DEGREE_COLUMNS.items():
        graph = hot_keys[node_col].join(
            graph, compute_degrees(links, node_col, degree_col)
        )
    graph = materializer(graph)
    removed_links = graph.filter(F.least(*_DEGREE_COLUMNS.values()) < min_degree)
    previous_count = 0
    removed_count = removed_links.count()
    rewrite_threshold = graph.count() * _SHRINK_FRACTION
    while previous_count < removed_count < rewrite_threshold:
        links_to_remove = removed_links
        for node_col, degree_col in _DEGREE_COLUMNS.items():
            frontier = removed_links.groupBy(node_col).agg(
                (F.max(degree_col) - F.count("*")).alias("left")
            )
            low_degree_nodes = frontier.filter(F.col("left").between(1, min_degree - 1))
            links_to_remove = links_to_remove.unionByName(
                hot_keys[node_col].join(graph, low_degree_nodes, "left_semi")
            )
        removed_links = materializer(links_to_remove.distinct())
        previous_count = removed_count
        removed_count = removed_links.count()
    return (
        materializer(links.join(removed_links, list(_DEGREE_COLUMNS), "left_anti"))
        if removed_count
        else links
    ), previous_count == removed_count
