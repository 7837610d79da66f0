"""Compute corpus-wide frequencies for the hashed keys of each row.

Exploding to one row per key, aggregating and joining back would shuffle many times the corpus size. Instead, rows are
hash-partitioned into shards of bounded size. Each shard pre-aggregates its keys and sends them as packed arrays to
buckets of bounded size; each bucket sums the counts and responds in request order. A key takes four bytes in a request,
responses omit the keys, and even a hot key contributes at most one entry per shard.

Keys are counted by hash *cell*: the bucket number plus 32 more bits of the key. About one key in four thousand collides
with another in its cell, so frequencies can be overestimated but never underestimated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shopreach.llm.arrays import lengths_to_offsets, find_run_offsets

SHARD_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 20

_LOW_BITS_MASK = 0xFFFFFFFF

Context = TypeVar("Context")


def choose_partition_count(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return a partition count that bounds the partition size and is at least the default parallelism."""
    return max(
        int(total_size // partition_size) + 1, spark.sparkContext.defaultParallelism
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _count_distinct_cells(
    cells: np.ndarray, marks: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct cells with the count and minimum mark of each."""
    if marks is None:
        cells, marks = np.sort(cells), np.zeros(len(cells), np.uint32)
    else:
        order = np.argsort(cells)
        cells, marks = cells[order], marks[order]
    offsets = find_run_offsets(cells)
    return (
        cells[offsets[:-1]],
        np.diff(offsets),
        np.minimum.reduceat(marks, offsets[:-1]),
    )


class ShardedKeyAggregation(ABC, Generic[Context]):
    """Base class for key aggregations. Must not depend on row order within a shard, which can change on task retry."""

    answer_type: type

    @abstractmethod
    def keys(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray | None, Context]:
        """Return a shard's 64-bit keys, their marks, and the context :meth:`finish` needs to map them back to rows.

        Marks are optional 32-bit values, one per key, that are reduced to their minimum for each cell.
        """

    @abstractmethod
    def answer(self, counts: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Compute the value returned to the shards for each cell from its corpus-wide count and minimum mark."""

    @abstractmethod
    def finish(
        self, rows: pa.Table, context: Context, cells: np.ndarray, answers: np.ndarray
    ) -> pa.Table:
        """Build a shard's output from the cell and the :meth:`answer` value of each of its keys."""

    def run(
        self,
        df: DataFrame,
        shard_key: Column,
        total_bytes: int,
        keys_per_byte: float,
        schema: str,
    ) -> DataFrame:
        """Run the aggregation on all shards. Rows are partitioned by ``shard_key``; both passes reuse that shuffle."""
        num_shards = choose_partition_count(df.sparkSession, total_bytes, SHARD_BYTES)
        num_buckets = choose_partition_count(
            df.sparkSession, total_bytes * keys_per_byte, KEYS_PER_BUCKET
        )

        def compute_cells(
            shard: pa.Table,
        ) -> tuple[np.ndarray, np.ndarray | None, Context]:
            keys, marks, context = self.keys(shard)
            return (
                (keys >> 32) * num_buckets >> 32 << 32 | keys & _LOW_BITS_MASK,
                marks,
                context,
            )

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            cells, counts, marks = _count_distinct_cells(*compute_cells(shard)[:2])
            bucket_ids = (cells >> 32).astype(np.int64)
            offsets = find_run_offsets(bucket_ids)
            packed = [
                _pack(values.astype(np.uint32), offsets)
                for values in (cells, counts, marks)
            ]
            routing_columns = [
                pa.repeat(shard["shard"][0], len(offsets) - 1),
                bucket_ids[offsets[:-1]],
            ]
            return pa.table(
                [*routing_columns, *packed],
                ["shard", "bucket", "cells", "counts", "marks"],
            )

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            cells, counts, marks = (
                _unpack(requests[name], np.uint32)
                for name in ("cells", "counts", "marks")
            )
            sorted_entries = np.sort(
                cells.astype(np.uint64) << 32 | np.arange(len(cells), dtype=np.uint64)
            )
            order = (sorted_entries & _LOW_BITS_MASK).view(np.int64)
            runs = find_run_offsets(sorted_entries >> 32)
            totals = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64)
            answers = np.empty(len(cells), self.answer_type)
            answers[order] = np.repeat(
                self.answer(totals, np.minimum.reduceat(marks[order], runs[:-1])),
                np.diff(runs),
            )
            offsets = lengths_to_offsets(
                pc.binary_length(requests["cells"]).to_numpy() // 4
            )
            return requests.select(["shard", "bucket"]).append_column(
                "answers", _pack(answers, offsets)
            )

        def finalize_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            cells, _, context = compute_cells(shard)
            answers = _unpack(responses.sort_by("bucket")["answers"], self.answer_type)
            return self.finish(
                shard, context, cells, answers[np.unique(cells, return_inverse=True)[1]]
            )

        shards = df.withColumn(
            "shard", pmod(xxhash64(shard_key), lit(num_shards))
        ).groupBy("shard")
        requests = shards.applyInArrow(
            aggregate_shard,
            "shard long, bucket long, cells binary, counts binary, marks binary",
        )
        responses = requests.groupBy("bucket").applyInArrow(
            aggregate_bucket, "shard long, bucket long, answers binary"
        )
        return shards.cogroup(responses.groupBy("shard")).applyInArrow(
            finalize_shard, schema
        )
