"""Clustering of repositories by event type distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.models.fitting import fit_until_converged
from forgetide.schemas import MAIN_TYPES
from forgetide.session import materialize

Point = Sequence[float]


def build_type_profiles(
    events: DataFrame, types: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Compute each repository's ``event_count`` and ``profile``: the shares of ``types``, then of all others."""
    type_filters = [F.col("type") == name for name in types] + [
        ~F.col("type").isin(*types)
    ]
    return events.groupBy(F.col("repo_name").alias("repository_name")).agg(
        F.count("*").alias("event_count"),
        F.array(
            *[F.count_if(condition) / F.count("*") for condition in type_filters]
        ).alias("profile"),
    )


def cluster_repositories(
    events: DataFrame, num_clusters: int = 4, min_events: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster repository profiles with k-means. ``distance`` is measured from a profile to its cluster's centroid.

    No cluster is empty as long as there are at least ``num_clusters`` distinct profiles.
    """
    profiles = materialize(
        build_type_profiles(events).filter(F.col("event_count") >= min_events)
    )
    if profiles.isEmpty():
        return profiles.drop("profile").withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )

    vectors = profiles.select(array_to_vector("profile").alias("features"))
    model = fit_until_converged(KMeans(k=num_clusters, seed=seed, tol=1e-3), vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    centroids = _compute_centroids(profiles, centres)
    while len(centroids) < num_clusters:
        centres = [centres[cluster_id] for cluster_id in centroids]
        farthest = profiles.agg(
            F.max(F.struct(F.array_min(_euclidean_distances(centres)), "profile"))
        ).first()[0]
        if farthest[0] == 0:
            centroids = _compute_centroids(profiles, centres)
            break
        centres.append(farthest.profile)
        centroids = _compute_centroids(profiles, centres)

    distances = _euclidean_distances(
        [centroids.get(cluster_id, centre) for cluster_id, centre in enumerate(centres)]
    )
    return profiles.withColumn("cluster_id", _nearest_centroid(centres)).select(
        "repository_name",
        "event_count",
        "cluster_id",
        F.get(distances, "cluster_id").alias("distance"),
    )


def _euclidean_distances(points: Sequence[Point]) -> Column:
    """Return an array of Euclidean distances from ``profile`` to each point."""
    squared_distances = (
        " + ".join(f"pow(profile[{i}] - {x!r}D, 2)" for i, x in enumerate(point))
        for point in points
    )
    return F.array(*[F.sqrt(F.expr(sql_expr)) for sql_expr in squared_distances])


def _nearest_centroid(centres: Sequence[Point]) -> Column:
    distances = _euclidean_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_centroids(
    profiles: DataFrame, centres: Sequence[Point]
) -> dict[int, Point]:
    """Return the mean profile of each non-empty cluster, keyed by cluster id."""
    mean_profile = F.array(
        *[F.avg(F.get("profile", i)) for i in range(len(centres[0]))]
    )
    return dict(
        sorted(profiles.groupBy(_nearest_centroid(centres)).agg(mean_profile).collect())
    )
