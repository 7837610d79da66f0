"""PageRank on the friendship graph, with a guaranteed per-user error bound."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from shopreach.social.network import FriendGraph
from shopreach.sources.scratch import ScratchFolder


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev acceleration weight for each iteration (Golub and Varga, 1961).

    The transition matrix of an undirected graph has real eigenvalues, so these weights achieve a convergence
    factor of 0.56 per iteration at the default damping, compared with 0.85 for plain power iteration.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def influence(
    graph: FriendGraph, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each user's PageRank, scaled to a mean of 1, with a relative error of at most ``tolerance``.

    Iteration stops when no absolute residual exceeds ``tolerance`` times the teleport term, ``1 - damping``.
    Residuals propagate in the same way as that term, so ``tolerance`` also bounds each rank's relative error.
    """
    users_with_friends = graph.friend_counts.filter(col("friend_count") > 0)
    scratch = ScratchFolder(graph.spark)
    graph.friend_blocks.persist()
    try:
        ranks = scratch.save(
            users_with_friends.withColumns({"rank": lit(1.0), "previous": lit(1.0)})
        )
        for weight in _chebyshev_weights(damping):
            contribs = graph.pass_to_friends(
                ranks.withColumn("share", col("rank") / col("friend_count")), "share"
            )
            unaccelerated_ranks = contribs.groupBy("user_id").agg(
                (1 - damping + damping * F.sum("share")).alias("due")
            )
            updated_ranks = ranks.join(unaccelerated_ranks, "user_id").select(
                "user_id",
                "friend_count",
                (col("previous") + weight * (col("due") - col("previous"))).alias(
                    "rank"
                ),
                col("rank").alias("previous"),
                (col("due") - col("rank")).alias("residual"),
            )
            ranks = scratch.replace(ranks, updated_ranks)
            if ranks.filter(F.abs("residual") > tolerance * (1 - damping)).isEmpty():
                break
    finally:
        graph.friend_blocks.unpersist()

    # Dangling nodes (users without friends) distribute their rank uniformly, which scales all ranks by a constant.
    dangling_fraction = (
        graph.friend_counts.agg(avg((col("friend_count") == 0).cast("int"))).first()[0]
        or 0
    )
    unscaled_rank = coalesce(col("previous") + col("residual"), lit(1 - damping))
    return graph.friend_counts.join(
        ranks.drop("friend_count"), "user_id", "left"
    ).select(
        "user_id",
        "friend_count",
        (unscaled_rank / (1 - damping * dangling_fraction)).alias("influence"),
    )
