"""Queries that train machine learning models and return their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgetide.models import anomalies, bots, clusters, forecast, recommendations
from forgetide.operators.events import get_valid_first_arrivals
from forgetide.sources.dataset import read_table


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's bot score for the archive's last week, using a model trained on earlier data."""
    archive = read_table(spark, data_dir, "flat_events")
    return bots.compute_bot_scores(
        get_valid_first_arrivals(archive, "actor_login", "type", "created_time")
    )


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly counts per main event type for the last day, training on earlier days."""
    archive = read_table(spark, data_dir, "flat_events")
    return forecast.forecast_hourly_events(
        get_valid_first_arrivals(archive, "type", "created_time")
    )


def repository_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories with at least 20 events into four clusters by event type distribution."""
    archive = read_table(spark, data_dir, "flat_events")
    return clusters.cluster_repositories(
        get_valid_first_arrivals(archive, "repo_name", "type")
    )


def repository_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new repositories to each regular actor, holding out the last three days from training."""
    train_links, _test_links = recommendations.train_test_split_links(
        read_table(spark, data_dir, "flat_events")
    )
    return recommendations.recommend(train_links)


def activity_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window's deviation from the repository's baseline volume, timing and event type distribution."""
    return anomalies.compute_anomaly_scores(
        read_table(spark, data_dir, "repository_activity")
    )
