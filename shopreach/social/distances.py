"""Shortest-path distances using a multi-source breadth-first search that shuffles only the frontier."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shopreach.social.network import FriendGraph
from shopreach.sources.scratch import ScratchFolder, materialize


def find_nearest_source(graph: FriendGraph, sources: DataFrame) -> DataFrame:
    """Find each user's nearest user in ``sources`` and the distance in ``hops``, breaking ties by smallest id.

    Both are null if no source is reachable. Each BFS level is written once. Because the graph is undirected, a
    level's neighbours are in the previous, current or next level, so older levels are never rescanned. The
    adjacency lists are not reshuffled. The number of iterations is determined by the maximum distance.
    """
    blocks = graph.friend_blocks.persist()
    degrees = graph.friend_counts.repartition("user_id").persist()
    try:
        with ScratchFolder(graph.spark) as scratch:
            candidates = sources.select(
                "user_id", col("user_id").alias("nearest_user_id")
            )
            read_parquet, recent_levels = (
                graph.spark.read.schema(candidates.schema).parquet,
                [],
            )
            for hops in count():
                # Mark visited users with a null nearest_user_id, which excludes them from the next frontier.
                for level in recent_levels:
                    candidates = candidates.unionByName(
                        level.select("user_id"), allowMissingColumns=True
                    )
                nearest_source = when(
                    F.count("nearest_user_id") == F.count("*"), F.min("nearest_user_id")
                )
                path = scratch.path(f"hops={hops}")
                candidates.groupBy("user_id").agg(
                    nearest_source.alias("nearest_user_id")
                ).dropna().write.parquet(path)
                recent_levels = [*recent_levels[-1:], read_parquet(path)]
                if recent_levels[-1].isEmpty():
                    break
                candidates = graph.pass_to_friends(
                    degrees.join(recent_levels[-1], "user_id"), "nearest_user_id"
                )
            distances = read_parquet(scratch.folder).select(
                "user_id", col("hops").cast("int"), "nearest_user_id"
            )
            return materialize(graph.users.join(distances, "user_id", "left"))
    finally:
        blocks.unpersist()
        degrees.unpersist()
