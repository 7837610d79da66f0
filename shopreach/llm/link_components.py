"""Connected components of the near-duplicate graph, computed by sharded graph contraction.

The graph has many small stars and chains, which take many iterations to contract by merging neighbours. Instead, edges
are hash-partitioned into shards of bounded size, each shard computes its local components, and every vertex takes its
lowest-ranked representative across all shards. Each iteration makes at least as much progress as a neighbour merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, pmod, xxhash64

from shopreach.operators.components import join_endpoint_values
from shopreach.sources.scratch import ScratchFolder

EDGES_PER_SHARD = 500_000


def find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex id in each vertex's connected component."""
    roots = np.arange(num_vertices)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        src, dst = roots[src], roots[dst]
    return roots


def _find_shard_representatives(links: pa.Table) -> pa.Table:
    """Map each ``node`` to a ``group``: the node with the lowest ``rank`` in its shard-local component."""
    nodes = (
        pa.chunked_array([*links["src"].chunks, *links["dst"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    codes = nodes.indices.to_numpy()
    ranks = np.empty(len(nodes.dictionary), np.int64)
    ranks[codes] = np.concatenate([links["src_rank"], links["dst_rank"]])
    order = np.argsort(ranks)
    roots = order[
        find_component_roots(len(order), *np.split(np.argsort(order)[codes], 2))
    ]
    return pa.table(
        {
            "node": nodes.dictionary.take(order),
            "group": nodes.dictionary.take(roots),
            "rank": ranks[roots],
        }
    )


def contract_in_shards(
    links: DataFrame, scratch: ScratchFolder, links_per_shard: int = EDGES_PER_SHARD
) -> list[DataFrame]:
    """Contract each component to a single vertex and return the node-to-group mapping from each iteration.

    ``links`` must have binary ``src`` and ``dst`` columns and no self-loops.
    """
    mappings: list[DataFrame] = []
    while num_edges := links.count():
        ranked = links.withColumns(
            {
                f"{side}_rank": xxhash64(side, lit(len(mappings)))
                for side in ("src", "dst")
            }
        )
        sharded = ranked.withColumn(
            "shard", pmod(xxhash64("src", "dst"), lit(num_edges // links_per_shard + 1))
        )
        roots = sharded.groupBy("shard").applyInArrow(
            _find_shard_representatives, "node binary, group binary, rank long"
        )
        mappings.append(
            scratch.save(
                roots.groupBy("node").agg(min_by("group", "rank").alias("group"))
            )
        )
        contracted = (
            join_endpoint_values(links, mappings[-1])
            .select("src_value", "dst_value")
            .toDF("src", "dst")
        )
        links = scratch.save(contracted.filter(col("src") != col("dst")).distinct())
    return mappings
