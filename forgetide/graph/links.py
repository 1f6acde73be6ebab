"""Graph construction: each link is an edge between an actor and a repository they acted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.functions.text import has_text, is_bot
from forgetide.operators.skew import salted_join

ACTOR = "actor_login"
REPO = "repo_id"


def build_actor_links(archive: DataFrame, with_bots: bool = False) -> DataFrame:
    """Return distinct (actor, repository) pairs. Declared bots over-connect the graph and are excluded by default."""
    return _filter_link_events(archive, with_bots).select(ACTOR, REPO).distinct()


def build_links_with_first_seen(archive: DataFrame) -> DataFrame:
    """Like :func:`build_actor_links`, but include each link's earliest ``received_at`` as ``first_seen``."""
    return (
        _filter_link_events(archive)
        .groupBy(ACTOR, REPO)
        .agg(F.min("received_at").alias("first_seen"))
    )


def compute_degrees(links: DataFrame, node_col: str, degree_col: str) -> DataFrame:
    """Return the degree of each node in ``node_col`` as ``degree_col``."""
    return links.groupBy(node_col).agg(F.count("*").alias(degree_col))


def with_degree(links: DataFrame, node_col: str, degree_col: str) -> DataFrame:
    """Add the degree of each link's ``node_col`` endpoint as ``degree_col``. Scans ``links`` more than once."""
    return salted_join(links, compute_degrees(links, node_col, degree_col), node_col)


def _filter_link_events(archive: DataFrame, with_bots: bool = False) -> DataFrame:
    events = archive.filter(F.col(REPO).isNotNull() & has_text(ACTOR))
    return events if with_bots else events.filter(~is_bot())
