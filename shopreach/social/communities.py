"""Community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, xxhash64

from shopreach.functions.measures import total
from shopreach.operators.components import join_endpoint_values
from shopreach.operators.joins import with_shuffle_hint, skew_join
from shopreach.social.network import FriendGraph, label_groups
from shopreach.sources.scratch import ScratchFolder

# Relative modularity gain that must be exceeded to run another sweep within a level, or another level.
MIN_SWEEP_GAIN = Fraction(1, 12)
MIN_LEVEL_GAIN = Fraction(1, 25)


@dataclass(frozen=True)
class _Clustering:
    """A clustering result: node ``degree`` and ``group``, weighted edges between communities, and exact modularity."""

    nodes: DataFrame
    links: DataFrame
    modularity: Fraction

    def clearly_beats(self, baseline: Fraction, min_gain: Fraction) -> bool:
        """Return whether the improvement over ``baseline`` exceeds ``min_gain`` times this modularity.

        If this modularity is negative, any improvement counts.
        """
        return self.modularity - baseline > min_gain * max(self.modularity, 0)


def _modularity(edges: DataFrame, total_weight: int) -> Fraction:
    """Compute the modularity of a weighted graph, treating each node as its own community."""
    self_loop_weight = total(when(col("src") == col("dst"), col("weight")))
    nodes = edges.groupBy("src").agg(
        self_loop_weight.alias("inner"),
        F.sum("weight").cast("decimal(18,0)").alias("degree"),
    )
    internal_weight, squared_degree_sum = nodes.agg(
        F.sum("inner"), F.sum(col("degree") * col("degree"))
    ).first()
    return Fraction(internal_weight, total_weight) - Fraction(
        int(squared_degree_sum), total_weight**2
    )


def _propose_moves(edges: DataFrame, nodes: DataFrame, total_weight: int) -> DataFrame:
    """Find each node's best ``target`` among its current and neighbouring communities.

    ``benefit`` is the gain from the move, assuming no other node moves.
    """
    labelled_edges = skew_join(
        edges,
        with_shuffle_hint(nodes.select("node", "group").toDF("dst", "group")),
        ["dst"],
    )
    candidates = (
        labelled_edges.select(col("src").alias("node"), "degree", "group", "weight")
        .unionByName(nodes.withColumn("own", lit(True)), allowMissingColumns=True)
        .groupBy("node", "degree", "group")
        .agg(total("weight").alias("weight"), (F.count("own") > 0).alias("own"))
    )
    volumes = nodes.groupBy("group").agg(F.sum("degree").alias("volume"))
    is_current, degree = col("own"), col("degree")
    gain = col("weight") - degree * (
        (col("volume") - when(is_current, degree).otherwise(0)) / total_weight
    )
    return (
        skew_join(candidates, with_shuffle_hint(volumes), ["group"])
        .groupBy("node", "degree")
        .agg(
            max_by("group", is_current).alias("group"),
            max_by("group", struct(gain, is_current, "group")).alias("target"),
            (F.max(gain) - max_by(gain, is_current)).alias("benefit"),
        )
    )


def _apply_moves(moves: DataFrame, total_weight: int, iteration: int) -> DataFrame:
    """Apply the proposed moves that do not conflict when made in parallel.

    Communities are ordered by hash, and the allowed move direction alternates each iteration so that two
    communities never swap members. The gain from joining a community falls as it grows, so each one accepts its
    highest-gain candidate plus a hash-based sample of the rest, sized so that the moves still gain in combination.
    Otherwise all nodes would collapse into the community of a high-degree node.
    """
    is_ascending = xxhash64("target", lit(iteration // 2)) > xxhash64(
        "group", lit(iteration // 2)
    )
    is_eligible = (col("benefit") > 0) & (is_ascending == bool(iteration % 2))
    target_stats = (
        moves.filter(is_eligible)
        .groupBy("target")
        .agg(
            F.sum("degree").alias("crowd"),
            max_by("node", struct("benefit", "node")).alias("keenest"),
        )
    )
    penalty = col("degree") * ((col("crowd") - col("degree")) / total_weight)
    uniform_hash = F.abs(xxhash64(lit(iteration), "node") / 2.0**63)
    is_accepted = is_eligible & (
        (col("benefit") > uniform_hash * penalty) | (col("node") == col("keenest"))
    )
    new_group = when(is_accepted, col("target")).otherwise(col("group"))
    return skew_join(moves, with_shuffle_hint(target_stats), ["target"], "left").select(
        "node", "degree", new_group.alias("group")
    )


def _optimize_modularity(
    edges: DataFrame,
    total_weight: int,
    baseline: Fraction,
    iterations: Iterator[int],
    scratch: ScratchFolder,
) -> _Clustering | None:
    """Run local-move sweeps and return the best clustering, or ``None`` if none improves on singleton communities."""
    degrees = edges.groupBy("src").agg(F.sum("weight").alias("degree"))
    non_loop_edges = scratch.save(
        skew_join(
            edges.filter(col("src") != col("dst")), with_shuffle_hint(degrees), ["src"]
        )
    )
    nodes = degrees.select(
        col("src").alias("node"), "degree", col("src").alias("group")
    )
    best = None
    while True:
        for iteration in islice(iterations, 2):
            nodes = scratch.save(
                _apply_moves(
                    _propose_moves(non_loop_edges, nodes, total_weight),
                    total_weight,
                    iteration,
                )
            )
        grouped = join_endpoint_values(
            edges, with_shuffle_hint(nodes.select("node", "group"))
        ).groupBy("src_value", "dst_value")
        contracted_edges = scratch.save(
            grouped.agg(F.sum("weight")).toDF("src", "dst", "weight")
        )
        clustering = _Clustering(
            nodes, contracted_edges, _modularity(contracted_edges, total_weight)
        )
        if clustering.modularity > baseline:
            best = clustering
        if not clustering.clearly_beats(baseline, MIN_SWEEP_GAIN):
            return best
        baseline = clustering.modularity


def _louvain_levels(edges: DataFrame, scratch: ScratchFolder) -> Iterator[_Clustering]:
    """Yield successively coarser clusterings, each using the previous level's communities as its nodes."""
    total_weight = edges.count()
    if not total_weight:
        return
    weighted_edges = edges.withColumn("weight", lit(1).cast("bigint"))
    iterations = count()
    baseline = _modularity(weighted_edges, total_weight)
    while clustering := _optimize_modularity(
        weighted_edges, total_weight, baseline, iterations, scratch
    ):
        yield clustering
        if not clustering.clearly_beats(baseline, MIN_LEVEL_GAIN):
            return
        weighted_edges = clustering.links
        baseline = clustering.modularity


def detect_communities(graph: FriendGraph) -> DataFrame:
    """Label each user with their community's id (its smallest user id) and size.

    Communities grow only along edges, so none spans two connected components. The result is deterministic: move
    order, sampling and tie-breaking are derived from ids, and all sums are over integers.
    """
    with ScratchFolder(graph.spark) as scratch:
        merges = [
            with_shuffle_hint(level.nodes.select("node", "group"))
            for level in _louvain_levels(graph.edges, scratch)
        ]
        return label_groups(with_shuffle_hint(graph.friend_counts), merges, "community")
