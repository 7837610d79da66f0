"""Behavioural segmentation of shoppers using k-means on view, cart and purchase activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    log1p,
    struct,
)

from shopreach.analytics.shopping import action_counts
from shopreach.frames import run_concurrently, create_local_frame
from shopreach.schemas import INT, DOUBLE, make_schema

COUNT_COLUMNS = ("views", "carts", "purchases", "active_days")
CENTROID_SCHEMA = make_schema(segment=INT, **dict.fromkeys(COUNT_COLUMNS, DOUBLE))

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 40
POINTS_PER_TASK = 250_000


def build_activity_profiles(actions: DataFrame) -> DataFrame:
    """Count each user's views, carts, purchases and active days."""
    active_days = count_distinct(col("event_time").cast("date")).alias("active_days")
    return (
        actions.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(*action_counts(), active_days)
    )


def _log_scaled_features() -> list[Column]:
    return [log1p(column) for column in COUNT_COLUMNS]


def fit_centroids(profiles: DataFrame, num_segments: int = 6) -> DataFrame:
    """Fit segment centroids in ``log(1 + count)`` space, numbered from least to most active.

    Users with identical counts become one weighted point. Points are partitioned and sorted by value, because random
    initialisation depends on the data layout and the same users must always produce the same segments.
    """
    profile_counts = profiles.groupBy(*COUNT_COLUMNS).agg(count("*").alias("users"))
    point_count = profile_counts.count()
    if not point_count:
        return create_local_frame(profiles.sparkSession, [], CENTROID_SCHEMA)
    points = (
        profile_counts.repartition(point_count // POINTS_PER_TASK + 2, *COUNT_COLUMNS)
        .sortWithinPartitions(*COUNT_COLUMNS)
        .select(
            array_to_vector(array(_log_scaled_features())).alias("features"), "users"
        )
        .persist()
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="users",
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
        ).fit(points)
        # Round for determinism: the last digits depend on task completion order.
        centroids = sorted(
            (centroid.round(9).tolist() for centroid in model.clusterCenters()),
            key=lambda c: (sum(c), c),
        )
        return float(f"{model.summary.trainingCost:.9g}"), centroids

    try:
        _, best_centroids = min(
            run_concurrently(
                profiles.sparkSession, range(NUM_INITIALIZATIONS), fit_kmeans
            ).values()
        )
    finally:
        points.unpersist()
    return create_local_frame(
        profiles.sparkSession,
        [(segment, *centroid) for segment, centroid in enumerate(best_centroids)],
        CENTROID_SCHEMA,
    )


def assign(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each profile the ``segment`` of its nearest centroid. Profiles need not come from the training data."""

    def distance_to_centroid(centroid: Row) -> Column:
        squared_diffs = (
            (value - centroid[column]) ** 2
            for column, value in zip(COUNT_COLUMNS, _log_scaled_features())
        )
        return struct(
            sum(squared_diffs, lit(0.0)).alias("distance"),
            lit(centroid.segment).alias("segment"),
        )

    distances = array(*map(distance_to_centroid, centroids.collect())).cast(
        "array<struct<distance:double,segment:int>>"
    )
    return profiles.withColumn("segment", array_min(distances)["segment"])
