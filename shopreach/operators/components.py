"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by, when, xxhash64

from shopreach.operators.joins import skew_join
from shopreach.sources.scratch import ScratchFolder


def join_endpoint_values(edges: DataFrame, vertex_values: DataFrame) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` to edges by joining each endpoint to (vertex, value) rows."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, vertex_values.toDF(endpoint, f"{endpoint}_value"), [endpoint]
        )
    return edges


def contract_components(edges: DataFrame, scratch: ScratchFolder) -> list[DataFrame]:
    """Return the merge mappings that contract each connected component to a single vertex.

    ``edges`` must have ``src`` and ``dst`` columns and contain each edge in both directions.

    Each iteration maps every vertex to the vertex with the lowest hash among itself and its neighbours, then
    contracts the graph. This removes a constant fraction of the vertices in expectation, so even a long chain takes
    a logarithmic number of iterations on progressively less data. The components do not depend on the hashes.
    """
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        src_hash, dst_hash = (
            xxhash64(endpoint, lit(len(merges))) for endpoint in ("src", "dst")
        )
        min_endpoint = when(src_hash < dst_hash, col("src")).otherwise(col("dst"))
        mapping = (
            edges.groupBy("src")
            .agg(min_by(min_endpoint, least(src_hash, dst_hash)))
            .toDF("node", "group")
        )
        merges.append(scratch.save(mapping))
        contracted = (
            join_endpoint_values(edges, merges[-1])
            .select("src_value", "dst_value")
            .toDF("src", "dst")
        )
        edges = scratch.save(contracted.filter(col("src") != col("dst")).distinct())
    return merges


def follow_merges(rows: DataFrame, merges: Sequence[DataFrame]) -> DataFrame:
    """Resolve each row's ``group`` to its final group after all merges.

    Each DataFrame in ``merges`` maps a ``node`` to its ``group``, and its groups are the nodes of the next mapping.
    They are composed in reverse, starting from the smallest, so that only one join is as large as the graph.
    """
    *earlier_mappings, resolved = [rows, *merges]
    for mapping in reversed(earlier_mappings):
        joined = skew_join(
            mapping,
            resolved.select("node", "group").toDF("group", "_final"),
            ["group"],
            "left",
        )
        resolved = joined.withColumn("group", coalesce("_final", "group")).drop(
            "_final"
        )
    return resolved
