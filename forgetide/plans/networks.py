"""Analytics queries on the bipartite actor-repository graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.graph import (
    communities,
    components,
    core,
    influence,
    lockstep,
    related,
    similar,
)
from forgetide.graph.links import build_actor_links
from forgetide.operators.events import get_valid_first_arrivals
from forgetide.plans.common_sql import VALID_FIRST_ARRIVALS_CTE, LINKS_CTE
from forgetide.schemas import WATCH
from forgetide.session import materialize
from forgetide.sources.dataset import read_table


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related repositories for each repository, by Jaccard similarity of their actors."""
    return related.find_related_repositories(
        materialize(_links(spark, data_dir))
    ).select("repo_id", "position", "related_repo_id", "shared_actors", "similarity")


RELATED_REPOSITORIES_SQL = f"""
    WITH {LINKS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS actors FROM links), pairs AS (
        SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_actors,
            count(*) / (a.actors + b.actors - count(*)) AS similarity
        FROM sized AS a JOIN sized AS b ON a.actor_login = b.actor_login AND a.repo_id <> b.repo_id
        GROUP BY a.repo_id, b.repo_id, a.actors, b.actors HAVING count(*) >= 2
    )
    SELECT repo_id,
        row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id)::INTEGER AS position,
        related_repo_id, shared_actors, similarity
    FROM pairs QUALIFY position <= 10
"""


def approx_similar_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actor pairs, including bots, whose repository sets have a Jaccard similarity of at least 0.5."""
    return similar.find_similar_actors(
        build_actor_links(read_table(spark, data_dir, "flat_events"), with_bots=True)
    )


APPROX_SIMILAR_ACTORS_SQL = """
    WITH sized AS (
        SELECT actor_login, repo_id, count(*) OVER (PARTITION BY actor_login) AS size FROM flat_events
        WHERE actor_login <> '' AND repo_id IS NOT NULL GROUP BY actor_login, repo_id QUALIFY size >= 5
    )
    SELECT a.actor_login AS actor_a, b.actor_login AS actor_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized AS a JOIN sized AS b ON a.repo_id = b.repo_id AND a.actor_login < b.actor_login
    GROUP BY actor_a, actor_b, a.size, b.size HAVING similarity >= 0.5
"""


def lockstep_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actor pairs that watched three or more of the same repositories within five minutes of each other."""
    archive = read_table(spark, data_dir, "flat_events")
    columns = ("actor_login", "repo_name", "type", "created_time")
    return lockstep.find_lockstep_watchers(
        get_valid_first_arrivals(archive, *columns, where=F.col("type") == WATCH)
    )


LOCKSTEP_WATCHERS_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}, watches AS (SELECT * FROM countable WHERE type = 'WatchEvent' AND actor_login <> '')
    SELECT a.actor_login AS actor_a, b.actor_login AS actor_b, count(DISTINCT a.repo_name) AS repositories
    FROM watches AS a JOIN watches AS b ON a.repo_name = b.repo_name AND a.actor_login < b.actor_login
    WHERE abs(date_diff('second', a.created_time, b.created_time)) <= 300
    GROUP BY ALL HAVING repositories >= 3
"""


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each repository to its connected component, where shared actors link repositories."""
    return components.connected_components(_links(spark, data_dir))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories in the k-core (k = 3), found by iteratively removing nodes with degree below k."""
    return core.compute_k_core(_links(spark, data_dir))


def repository_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the actor-repository graph."""
    return influence.compute_repository_pagerank(_links(spark, data_dir))


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories that share unusually many actors."""
    return communities.detect_repository_communities(_links(spark, data_dir))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_actor_links(read_table(spark, data_dir, "flat_events"))
