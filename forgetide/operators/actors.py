"""Actor analytics: cohort retention, contribution funnels and push concentration.

Events without a login are ignored throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgetide.functions.text import has_text
from forgetide.operators.skew import HotKeys
from forgetide.schemas import FORK, PULL_REQUEST, PUSH, WATCH
from forgetide.session import materialize

FUNNEL_TYPES = (WATCH, FORK, PULL_REQUEST)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Count the actors first seen on ``cohort_date`` who are active ``days_since`` days later.

    Events are deduplicated by actor and date first, so each window partition has at most one row per day.
    """
    active_counts = (
        events.filter(has_text("actor_login"))
        .select("actor_login", F.to_date("created_time").alias("date"))
        .distinct()
        .withColumn(
            "cohort_date", F.min("date").over(Window.partitionBy("actor_login"))
        )
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("days_since"))
        .agg(F.count("*").alias("active_actors"))
    )
    # The whole cohort is active on its first day, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_actors").over(Window.partitionBy("cohort_date"))
    return active_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col("active_actors") / F.col("cohort_size")
    )


def contribution_funnel(events: DataFrame) -> DataFrame:
    """Count each repository's actors at each successive funnel stage: watch, fork, then pull request."""
    pair_keys = ["repo_name", "actor_login"]
    funnel_events = materialize(
        events.filter(has_text("actor_login") & F.col("type").isin(*FUNNEL_TYPES))
    )

    def event_time_for(event_type: str) -> Column:
        return F.when(F.col("type") == event_type, F.col("created_time"))

    watchers = (
        funnel_events.groupBy(*pair_keys)
        .agg(
            F.min(event_time_for(WATCH)).alias("first_watch"),
            F.max(event_time_for(FORK)).alias("last_fork"),
            F.max(event_time_for(PULL_REQUEST)).alias("last_pull_request"),
        )
        .filter(F.col("first_watch").isNotNull())
        .withColumn("forked", F.col("last_fork") >= F.col("first_watch"))
    )
    # An actor completes the funnel if and only if a fork lies between the first watch and the last pull request.
    candidates = watchers.filter(
        F.col("forked") & (F.col("last_pull_request") >= F.col("first_watch"))
    )
    forks = funnel_events.filter(F.col("type") == FORK).select(
        *pair_keys, "created_time"
    )
    contributors = (
        HotKeys.of(forks, *pair_keys)
        .join(forks.distinct(), candidates)
        .filter(
            F.col("created_time").between(
                F.col("first_watch"), F.col("last_pull_request")
            )
        )
        .groupBy("repo_name")
        .agg(F.count_distinct("actor_login").alias("contributors"))
    )
    return (
        watchers.groupBy("repo_name")
        .agg(F.count("*").alias("watchers"), F.count_if("forked").alias("forkers"))
        .join(contributors, "repo_name", "left")
        .fillna(0, ["contributors"])
        .withColumnRenamed("repo_name", "repository_name")
    )


def push_concentration(events: DataFrame) -> DataFrame:
    """Return each repository's top pusher and the minimum number of actors accounting for half of its pushes.

    Actors with the same push count are interchangeable, so they are ranked as one tier. A repository
    with n pushes has fewer than sqrt(2n) tiers, regardless of how many actors it has.
    """
    tiers = (
        events.filter(has_text("actor_login") & (F.col("type") == PUSH))
        .groupBy(F.col("repo_name").alias("repository_name"), "actor_login")
        .agg(F.count("*").alias("each"))
        .groupBy("repository_name", "each")
        .agg(F.count("*").alias("actors"), F.min("actor_login").alias("first_actor"))
        .withColumn("pushes", F.col("each") * F.col("actors"))
    )
    repo_window = Window.partitionBy("repository_name").orderBy(F.desc("each"))
    total_pushes = F.sum("pushes").over(
        repo_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_pushes = F.sum("pushes").over(
        repo_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("pushes")
    actors_needed = F.greatest(
        F.ceil((total_pushes / 2 - preceding_pushes) / F.col("each")), F.lit(0)
    )
    return (
        tiers.withColumn("needed", F.least(actors_needed, F.col("actors")))
        .groupBy("repository_name")
        .agg(
            F.sum("pushes").alias("pushes"),
            F.sum("actors").alias("pushers"),
            F.max_by("first_actor", "each").alias("top_actor"),
            (F.max("each") / F.sum("pushes")).alias("top_share"),
            F.sum("needed").alias("actors_for_half"),
        )
    )
