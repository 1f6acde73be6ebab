"""Repository name history, daily profiles and owner rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.functions.text import has_text, is_bot, owner_of
from forgetide.operators.events import with_event_time
from forgetide.operators.ordering import (
    preceding_sum,
    previous_row,
    with_preceding_aggregates,
)
from forgetide.operators.skew import salted_join
from forgetide.schemas import CREATE, FORK, PUSH, WATCH
from forgetide.session import materialize

_PROFILE_TYPES = {"pushes": PUSH, "watches": WATCH, "forks": FORK, "creates": CREATE}


def build_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per consecutive run of a repository's name, by event time then arrival.

    Nearly all repositories have one name and need only an aggregation. Only events of renamed ones are sorted.
    """
    named_events = materialize(
        events.filter(F.col("repo_id").isNotNull() & has_text("repo_name"))
    )
    summary = materialize(
        named_events.groupBy("repo_id", "repo_name")
        .agg(
            F.min("created_time").alias("valid_from"), F.count("*").alias("event_count")
        )
        .groupBy("repo_id")
        .agg(
            F.min("repo_name").alias("repo_name"),
            F.min("valid_from").alias("valid_from"),
            F.sum("event_count").alias("event_count"),
            (F.count("*") > 1).alias("renamed"),
        )
    )
    renamed_df = summary.filter("renamed").select("repo_id", "event_count")
    intervals = _compute_name_intervals(
        materialize(salted_join(named_events, renamed_df, "repo_id", how="left_semi")),
        renamed_df,
    )
    unchanged_df = (
        summary.filter(~F.col("renamed"))
        .drop("renamed")
        .withColumn("version", F.lit(1))
    )
    return intervals.unionByName(unchanged_df, allowMissingColumns=True)


def _compute_name_intervals(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Build intervals by pairing adjacent boundaries: the start of each name run and the end of a repository's events."""
    order = ["created_time", "arrival_id"]
    starts = (
        with_preceding_aggregates(
            events,
            order,
            ["repo_id"],
            place=preceding_sum(F.lit(1)),
            previous=previous_row(*order, "repo_name"),
        )
        .filter(~F.col("repo_name").eqNullSafe(F.col("previous.repo_name")))
        .select("repo_id", "place", "repo_name", "created_time")
    )
    ends = totals.select("repo_id", F.col("event_count").alias("place"))
    boundaries = with_preceding_aggregates(
        materialize(starts.unionByName(ends, allowMissingColumns=True)),
        ["place"],
        ["repo_id"],
        version=preceding_sum(F.lit(1)),
        start=previous_row("place", "repo_name", "created_time"),
    )
    return boundaries.filter(F.col("version") > 0).select(
        "repo_id",
        F.col("version").cast("int"),
        "start.repo_name",
        F.col("start.created_time").alias("valid_from"),
        F.col("created_time").alias("valid_to"),
        (F.col("place") - F.col("start.place")).alias("event_count"),
    )


def resolve_current_names(archive: DataFrame) -> DataFrame:
    """Map each name in the archive to the ``current_name`` of the repository that used it most recently."""
    last_seen_df = materialize(
        with_event_time(archive)
        .filter(
            F.col("repo_id").isNotNull()
            & has_text("repo_name")
            & F.col("created_time").isNotNull()
        )
        .groupBy("repo_id", "repo_name")
        .agg(F.max(F.struct("created_time", "arrival_id")).alias("latest"))
    )
    name_to_id = last_seen_df.groupBy("repo_name").agg(
        F.max_by("repo_id", "latest").alias("repo_id")
    )
    id_to_name = last_seen_df.groupBy("repo_id").agg(
        F.max_by("repo_name", "latest").alias("current_name")
    )
    return salted_join(name_to_id, id_to_name, "repo_id").select(
        F.col("repo_name").alias("repository_name"), "current_name"
    )


def totals_by_current_name(activity: DataFrame, archive: DataFrame) -> DataFrame:
    """Aggregate stored activity by current repository name. Names missing from the archive are kept as is."""
    return (
        activity.groupBy("repository_name")
        .agg(F.sum("event_count").alias("event_count"))
        .join(resolve_current_names(archive), "repository_name", "left")
        .groupBy(F.coalesce("current_name", "repository_name").alias("current_name"))
        .agg(
            F.count("*").alias("stored_names"),
            F.sum("event_count").alias("event_count"),
        )
    )


def owner_rollup(events: DataFrame) -> DataFrame:
    """Count events, repositories and actors at each rollup ``level``: per owner and type, per owner, and overall.

    Each level is computed from the pre-aggregated distinct repositories and actors to avoid rescanning the events.
    """
    entity = F.inline(
        F.array(
            F.struct(
                F.lit(True).alias("is_repository"), F.col("repo_name").alias("name")
            ),
            F.struct(
                F.lit(False).alias("is_repository"), F.col("actor_login").alias("name")
            ),
        )
    )
    is_repository = F.col("is_repository")
    entities = materialize(
        events.select(
            owner_of("repo_name").alias("owner"),
            F.col("type").alias("event_type"),
            entity,
        )
        .filter(is_repository | has_text("name"))
        .groupBy("owner", "event_type", "is_repository", "name")
        .agg(F.count_if(is_repository).alias("event_count"))
    )

    def aggregate_level(
        level_name: str, distinct_entities: DataFrame, *group_cols: str
    ) -> DataFrame:
        return (
            distinct_entities.groupBy(*group_cols)
            .agg(
                F.zeroifnull(F.sum("event_count")).alias("event_count"),
                F.count_if(is_repository).alias("repositories"),
                F.count_if(~is_repository).alias("actors"),
            )
            .select(F.lit(level_name).alias("level"), "*")
        )

    def roll_up_entities(*group_cols: str) -> DataFrame:
        return entities.groupBy(*group_cols, "is_repository", "name").agg(
            F.sum("event_count").alias("event_count")
        )

    return (
        aggregate_level("owner_type", entities, "owner", "event_type")
        .unionByName(
            aggregate_level("owner", roll_up_entities("owner"), "owner"),
            allowMissingColumns=True,
        )
        .unionByName(
            aggregate_level("all", roll_up_entities()), allowMissingColumns=True
        )
    )


def daily_profile(events: DataFrame) -> DataFrame:
    """Count events by type, distinct actors and events from declared bots per repository and date."""
    event_type = F.col("type")
    return events.groupBy(
        F.col("repo_name").alias("repository_name"),
        F.to_date("created_time").alias("event_date"),
    ).agg(
        F.count("*").alias("event_count"),
        *[
            F.count_if(event_type == type_name).alias(col_name)
            for col_name, type_name in _PROFILE_TYPES.items()
        ],
        F.count_if(~event_type.isin(*_PROFILE_TYPES.values())).alias("other_events"),
        F.count_distinct(F.nullif("actor_login", F.lit(""))).alias("actors"),
        F.count_if(is_bot()).alias("bot_events"),
    )
