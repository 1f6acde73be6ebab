"""PageRank over actors and repositories."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.graph.links import ACTOR, REPO, compute_degrees
from forgetide.operators.skew import HotKeys
from forgetide.session import cached, materialize

_STEPS_PER_CHECKPOINT = 5
_LINKS_PER_PARTITION = 2_000_000


def compute_repository_pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each repository's number of ``actors`` and its PageRank ``score``. Scores sum to 1 across all nodes.

    The graph is bipartite, so the final repository scores depend only on the previous iteration's actor scores, which
    depend on the repository scores before that, and so on. Each iteration computes only the side that is needed.
    """
    links = materialize(links)
    node_count, link_count = links.select(
        F.count_distinct(ACTOR) + F.count_distinct(REPO), F.count("*")
    ).first()
    partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        link_count // _LINKS_PER_PARTITION,
    )
    src_col, dst_col = (ACTOR, REPO) if iterations % 2 else (REPO, ACTOR)
    scores = compute_degrees(links, src_col, "links").withColumn("score", F.lit(1.0))

    with _prepare_link_join(
        links, ACTOR, partitions
    ) as join_on_actor, _prepare_link_join(links, REPO, partitions) as join_on_repo:
        link_joins = {ACTOR: join_on_actor, REPO: join_on_repo}
        for remaining_iterations in reversed(range(iterations)):
            contributions = scores.select(
                src_col, (F.col("score") / F.col("links")).alias("share")
            )
            score = 1 - damping + damping * F.sum("share")
            scores = (
                link_joins[src_col](contributions)
                .groupBy(dst_col)
                .agg(F.count("*").alias("links"), score.alias("score"))
            )
            src_col, dst_col = dst_col, src_col
            if remaining_iterations % _STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    return scores.select(
        REPO,
        F.col("links").alias("actors"),
        (F.col("score") / node_count).alias("score"),
    )


@contextmanager
def _prepare_link_join(
    links: DataFrame, end: str, partitions: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame with one row per node to ``links`` on the ``end`` column.

    The links are salted, partitioned, sorted and cached once, so each call shuffles only the node rows.
    """
    hot_keys = HotKeys.of(links, end)
    partitioned_links = (
        hot_keys.spread(links)
        .repartition(partitions, *hot_keys.join_key)
        .sortWithinPartitions(*hot_keys.join_key)
    )
    with cached(partitioned_links):
        yield lambda nodes: hot_keys.join_spread(partitioned_links, nodes.hint("merge"))
