"""Community detection: find groups of repositories that share far more actors than their sizes would suggest.

The objective is Barber's modularity for bipartite graphs ("Modularity and community detection in bipartite
networks", 2007). Each community contributes the fraction of all links that are internal to it, minus the fraction
expected by chance: the product of its actors' and its repositories' shares of all links. The second term prevents
one popular repository from collapsing its whole connected component into a single community.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.graph.links import ACTOR, REPO, compute_degrees
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.session import Materializer, materialize, scratch_tables


def detect_repository_communities(links: DataFrame) -> DataFrame:
    """Assign each linked repository to a community.

    ``community_id`` is the community's smallest repository id and ``repositories`` is its size. ``actors`` counts
    the repository's actors, and ``inside_actors`` counts those in the same community as the repository.

    Starting from small communities, each iteration contracts them into a community graph and merges neighbours,
    then reassigns every actor, followed by every repository, to the community with the highest modularity gain.
    Iteration stops when modularity no longer increases.
    """
    with scratch_tables(links.sparkSession) as materializer:
        graph = _Graph(materializer(links), materializer)
        best = graph.start()
        while (candidate := graph.sweep(best)).modularity > best.modularity:
            best = candidate
        repositories = materialize(best.repositories)

    sizes = repositories.groupBy("community").agg(
        F.min(REPO).alias("community_id"), F.count("*").alias("repositories")
    )
    return salted_join(repositories, sizes, "community").select(
        REPO,
        "community_id",
        "repositories",
        F.col("links").alias("actors"),
        F.col("inside").alias("inside_actors"),
    )


@dataclass(frozen=True)
class _CommunityAssignment:
    """Community assignments for all nodes, with the actor ``votes`` used to assign the repositories."""

    actors: DataFrame
    repositories: DataFrame
    votes: DataFrame
    modularity: float


class _Graph:
    """Modularity optimization steps. Each node is a row with its degree (``links``) and its ``community``."""

    def __init__(self, links: DataFrame, materializer: Materializer) -> None:
        self._links = links
        self._store = materializer
        self._total = links.count()
        self._hubs = {
            node_col: HotKeys.of(links, node_col) for node_col in (ACTOR, REPO)
        }

    def start(self) -> _CommunityAssignment:
        """Build the initial assignment by labelling each actor with one of their repositories, chosen by hash."""
        initial_community = F.max_by(REPO, F.xxhash64(REPO)).alias("community")
        actors = self._store(
            self._links.groupBy(ACTOR).agg(
                F.count("*").alias("links"), initial_community
            )
        )
        return self._around(actors, compute_degrees(self._links, REPO, "links"))

    def sweep(self, previous: _CommunityAssignment) -> _CommunityAssignment:
        repositories = self.merge(previous.repositories, previous.votes)
        return self._around(
            self.move(previous.actors, ACTOR, self.votes(repositories, REPO, ACTOR)),
            repositories,
        )

    def _around(
        self, actors: DataFrame, repositories: DataFrame
    ) -> _CommunityAssignment:
        votes = self._store(self.votes(actors, ACTOR, REPO))
        repositories = self.move(repositories, REPO, votes)
        # Round so that floating-point noise from summation order does not count as an improvement.
        modularity = (
            repositories.agg(F.round(F.sum("gain") / self._total, 12)).first()[0] or 0.0
        )
        return _CommunityAssignment(actors, repositories, votes, modularity)

    def votes(self, nodes: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        """For each ``dst_col`` node, count its neighbours in ``nodes`` per community as ``inside``.

        ``share`` is the fraction of all links incident to the community's ``src_col`` nodes.
        """
        shares = nodes.groupBy("community").agg(
            (F.sum("links") / self._total).alias("share")
        )
        src_nodes = salted_join(nodes.select(src_col, "community"), shares, "community")
        return (
            self._hubs[src_col]
            .join(self._links, src_nodes)
            .groupBy(dst_col, "community")
            .agg(F.count("*").alias("inside"), F.max("share").alias("share"))
        )

    def move(self, nodes: DataFrame, node_col: str, votes: DataFrame) -> DataFrame:
        """Assign each node to its highest-gain community. Nodes on the same side of the graph move independently."""
        gain = F.col("inside") - F.col("links") * F.col("share")
        return self._store(
            self._hubs[node_col]
            .join(votes, nodes.select(node_col, "links"))
            .groupBy(node_col, "links")
            .agg(
                F.max(F.struct(gain.alias("gain"), "community", "inside")).alias("best")
            )
            .select(node_col, "links", "best.*")
        )

    def merge(self, repositories: DataFrame, votes: DataFrame) -> DataFrame:
        """Merge each community's repositories into its best neighbour if that is larger and the gain is positive."""
        community_edges = self._ties(repositories, votes)
        size = F.struct(
            F.sum("received").alias("received"),
            F.sum("sent").alias("sent"),
            "community",
        )
        sizes = community_edges.groupBy("community").agg(size.alias("own"))
        hot_keys = HotKeys.of(community_edges, "community")
        cross_edges = hot_keys.join(
            community_edges.filter(F.col("community") != F.col("other")), sizes
        )

        source, target = F.col("own"), F.col("their")
        expected = (
            source["sent"] / self._total * target["received"]
            + target["sent"] / self._total * source["received"]
        )
        gain = F.col("received") + F.col("sent") - expected
        merge_targets = (
            hot_keys.under("other")
            .join(cross_edges, sizes.toDF("other", "their"))
            .groupBy("community", source)
            .agg(F.max(F.struct(gain.alias("gain"), target)).alias("best"))
            .filter((F.col("best.gain") > 0) & (F.col("best.their") > source))
            .select("community", F.col("best.their.community").alias("target"))
        )
        joined = salted_join(repositories, merge_targets, "community", how="left")
        return self._store(
            joined.select(
                REPO, "links", F.coalesce("target", "community").alias("community")
            )
        )

    def _ties(self, repositories: DataFrame, votes: DataFrame) -> DataFrame:
        """Count links per community pair: ``received`` from the actors of ``other``, ``sent`` to its repositories."""
        zero = F.lit(0).cast("long")
        incoming = ("community", "other", "inside", zero)
        outgoing = ("other", "community", zero, "inside")
        return self._store(
            self._hubs[REPO]
            .join(
                votes.withColumnRenamed("community", "other"),
                repositories.select(REPO, "community"),
            )
            .select(
                F.stack(F.lit(2), *incoming, *outgoing).alias(
                    "community", "other", "received", "sent"
                )
            )
            .groupBy("community", "other")
            .agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"))
        )
