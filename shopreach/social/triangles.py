"""Per-user triangle counting, with edges oriented from lower to higher degree (Suri and Vassilvitskii, 2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    struct,
    try_divide,
)

from shopreach.operators.components import join_endpoint_values
from shopreach.social.network import FriendGraph
from shopreach.sources.scratch import materialize


def count_triangles(graph: FriendGraph) -> DataFrame:
    """Compute each user's triangle count and local ``clustering`` coefficient (fraction of connected friend pairs).

    A user's adjacency list includes only neighbours of equal or higher degree. This bounds its length by the square
    root of twice the number of friendships, and leaves it nearly empty for the highest-degree users. Each triangle
    is found exactly once, by intersecting the adjacency lists at the endpoints of one of its edges.
    """
    edges_with_degrees = join_endpoint_values(graph.edges, graph.friend_counts)
    src, dst = (
        struct(col(f"{endpoint}_value").alias("friends"), col(endpoint).alias("id"))
        for endpoint in ("src", "dst")
    )
    oriented_edges = materialize(
        edges_with_degrees.filter(src < dst).select("src", "dst")
    )
    adjacency_lists = oriented_edges.groupBy("src").agg(collect_list("dst"))
    triangle_counts = (
        join_endpoint_values(oriented_edges, adjacency_lists)
        .select(
            "src",
            "dst",
            explode(array_intersect("src_value", "dst_value")).alias("apex"),
        )
        .select(explode(array("src", "dst", "apex")).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("triangles"))
    )
    friend_pair_count = col("friend_count") / 2 * (col("friend_count") - 1)
    return (
        graph.friend_counts.join(triangle_counts, "user_id", "left")
        .withColumn("clustering", try_divide("triangles", friend_pair_count))
        .fillna(0, ["triangles", "clustering"])
    )
