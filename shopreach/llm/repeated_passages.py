"""Exact substring deduplication: remove every repeated passage from a corpus using sharded suffix arrays.

A *window* is any ``length`` consecutive bytes of a text. A suffix array finds duplicate windows within one shard, so
the goal is to co-locate identical windows without replicating the corpus many times:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings. Identical windows have the same
   anchor, and adjacent windows usually share one.
2. A sharded aggregation counts the anchors. A window whose anchor occurs once is unique and is skipped. The rest go
   to their anchor's bucket (``home``), derived from one text containing it, so a duplicated passage stays contiguous.
3. A hot anchor would skew its bucket. Its pieces are capped at two copies each and repartitioned
   by progressively longer anchors, falling back to the whole window.

Hashes are used only for partitioning. Duplicate windows are always identified by comparing bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from shopreach.frames import union_all
from shopreach.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    to_list_array,
    merge_spans,
    lengths_to_segment_ids,
    ranges,
    find_run_offsets,
    splitmix64,
)
from shopreach.llm.census import ShardedKeyAggregation, choose_partition_count
from shopreach.llm.columns import document_key, fingerprint, text_or_empty, total_bytes
from shopreach.llm.suffix_arrays import permuted_lcp_array, suffix_array
from shopreach.llm.words import batch_texts
from shopreach.operators.joins import skew_join
from shopreach.sources.scratch import ScratchFolder, materialize

PASSAGE_BYTES = 200
SUFFIX_ARRAY_BYTES = 1 << 20
WINDOWS_PER_BLOCK = 1 << 13
OCCURRENCES_PER_BUCKET = 64

# Sentinel aggregation results for unique and hot anchors. Bucket ids start at _FIRST_HOME.
_UNIQUE, _CROWDED, _FIRST_HOME = 0, 1, 2

_POSITION_BITS = 22
_BYTE_HASHES = splitmix64(np.arange(1, 257))
_PIECE_SCHEMA = "key binary, offset long, data binary, home long"
_SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


class _AnchorSegments(NamedTuple):
    """Runs of windows sharing an anchor occurrence, identified by row index and start offsets ``[first, end)``."""

    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class _AnchorPartitioner(ShardedKeyAggregation[_AnchorSegments]):
    """Splits text blocks into bucketed pieces that may repeat. Each window has ``choices`` candidate anchors."""

    answer_type = np.uint32

    def __init__(self, length: int, choices: int, crowded_above: int) -> None:
        self.length = length
        self.choices = choices
        self.crowded_above = crowded_above

    def _segments(self, blocks: list[bytes], row_offset: int) -> _AnchorSegments:
        data = np.frombuffer(b"".join(blocks), np.uint8)
        hashes = RollingHash(_BYTE_HASHES.take(data)).windows(
            self.length - self.choices + 1
        )
        packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, self.choices)
        offsets = lengths_to_offsets([len(block) for block in blocks])
        window_ends = offsets[1:] - self.length + 1
        bounds = np.sort(
            np.concatenate([find_run_offsets(minimizers), offsets[:-1], window_ends])
        )
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_valid = (bounds[:-1] < bounds[1:]) & (
            bounds[:-1] < window_ends[np.minimum(rows, len(blocks) - 1)]
        )
        rows = rows[is_valid]
        starts = bounds[:-1][is_valid]
        ends = bounds[1:][is_valid]
        anchors = splitmix64(hashes[minimizers[starts] & (1 << _POSITION_BITS) - 1])
        return _AnchorSegments(
            rows + row_offset, starts - offsets[rows], ends - offsets[rows], anchors
        )

    def keys(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, _AnchorSegments]:
        segment_batches, row_offset = [], 0
        for blocks in batch_texts(rows["data"]):
            segment_batches.append(self._segments(blocks, row_offset))
            row_offset += len(blocks)
        segments = _AnchorSegments(*map(np.concatenate, zip(*segment_batches)))
        return (
            segments.anchors,
            rows["home"].to_numpy().astype(np.uint32)[segments.rows],
            segments,
        )

    def answer(self, counts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return np.where(
            counts == 1,
            _UNIQUE,
            np.where(counts > self.crowded_above, _CROWDED, buckets),
        )

    def finish(
        self,
        rows: pa.Table,
        segments: _AnchorSegments,
        anchor_ids: np.ndarray,
        buckets: np.ndarray,
    ) -> pa.Table:
        # Split hot pieces at anchor boundaries and keep them short, so different texts produce identical pieces.
        bounds = find_run_offsets(
            segments.rows, buckets, np.where(buckets == _CROWDED, anchor_ids, 0)
        )
        is_shared = buckets[bounds[:-1]] != _UNIQUE
        first_segments, last_segments = (
            bounds[:-1][is_shared],
            bounds[1:][is_shared] - 1,
        )
        max_windows = np.where(
            buckets[first_segments] == _CROWDED, self.choices, WINDOWS_PER_BLOCK
        )
        counts = -(
            (segments.firsts[first_segments] - segments.ends[last_segments])
            // max_windows
        )
        first_segments, last_segments, max_windows = (
            np.repeat(values, counts)
            for values in (first_segments, last_segments, max_windows)
        )
        starts = segments.firsts[first_segments] + ranges(0, counts) * max_windows
        ends = (
            np.minimum(starts + max_windows, segments.ends[last_segments])
            + self.length
            - 1
        )
        row_indices = segments.rows[first_segments]
        blocks = rows["data"].to_pylist()
        data = (
            blocks[row][start:end] for row, start, end in zip(row_indices, starts, ends)
        )
        return pa.table(
            {
                "key": rows["key"].take(row_indices),
                "offset": rows["offset"].to_numpy()[row_indices] + starts,
                "data": pa.array(data, pa.binary()),
                "home": buckets[first_segments].astype(np.int64),
            }
        )

    def pieces(self, texts: DataFrame) -> DataFrame:
        """Bucket the windows of rows with ``key`` and ``data``. Long texts are split into overlapping blocks."""
        last_window = octet_length("data").cast("long") - self.length
        offsets = explode(sequence(lit(0), last_window, lit(WINDOWS_PER_BLOCK)))
        block = substring(
            "data", col("offset").cast("int") + 1, WINDOWS_PER_BLOCK + self.length - 1
        )
        bucket = pmod(xxhash64("key", "offset"), lit(2**32 - _FIRST_HOME)) + _FIRST_HOME
        blocks = (
            texts.filter(last_window >= 0)
            .withColumn("offset", offsets)
            .withColumns({"data": block, "home": bucket})
        )
        return self.run(
            blocks,
            col("home"),
            total_bytes(texts, "data"),
            3 / self.length,
            _PIECE_SCHEMA,
        )


def _find_repeats_in_shard(pieces: pa.Table, length: int) -> pa.Table:
    """Return the spans covered by duplicate windows in a shard, with offsets relative to the source texts."""
    piece_data = pieces["data"].to_pylist()
    data = b"".join(piece_data)
    sizes = np.array([len(piece) for piece in piece_data])
    offsets = lengths_to_offsets(sizes)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[ranges(offsets[:-1], sizes - length + 1)] = True

    # Suffixes with a common prefix are adjacent. Ignore windows that cross a piece boundary.
    suffixes = suffix_array(data)
    group_ids = np.cumsum((permuted_lcp_array(data, suffixes) < length)[suffixes])
    is_valid = is_window_start[suffixes]
    windows = suffixes[is_valid]
    group_ids = group_ids[is_valid]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[windows[np.bincount(group_ids)[group_ids] > 1]] = True

    starts = np.flatnonzero(is_duplicate)
    piece_indices = lengths_to_segment_ids(sizes)[starts]
    bounds = find_run_offsets(piece_indices, starts - np.arange(len(starts)))
    piece_indices = piece_indices[bounds[:-1]]
    shift = pieces["offset"].to_numpy()[piece_indices] - offsets[piece_indices]
    spans = (
        pieces.select(["level", "key"])
        .take(piece_indices)
        .append_column("start", [starts[bounds[:-1]] + shift])
    )
    return spans.append_column("end", [starts[bounds[1:] - 1] + length + shift])


def _anchor_candidate_counts(length: int) -> list[int]:
    """Return the number of candidate anchors per window at each level, ending with one (the whole window)."""
    choices = [max(length * 3 // 4, 1)]
    while choices[-1] > 1:
        choices.append(max(choices[-1] // 5, 1))
    return choices


def _cap_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return the pieces as texts, keeping at most two copies of each, which is enough to detect duplicates."""
    piece_counts = pieces.groupBy("data").agg(
        least(count("*"), lit(2)).cast("int").alias("copies")
    )
    return piece_counts.select(
        fingerprint("data").alias("key"),
        explode(array_repeat("data", "copies")).alias("data"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, crowded_above: int, scratch: ScratchFolder
) -> DataFrame:
    """Return (``key``, ``start``, ``end``) spans that together cover all duplicate windows in the texts."""
    bucketed_by_level, hot_by_level = [], []
    for level, choices in enumerate(_anchor_candidate_counts(length)):
        pieces = scratch.save(
            _AnchorPartitioner(length, choices, crowded_above).pieces(texts)
        )
        bucketed_by_level.append(
            pieces.filter(col("home") != _CROWDED).withColumn("level", lit(level))
        )
        hot_pieces = pieces.filter(col("home") == _CROWDED)
        if hot_pieces.isEmpty():
            break
        hot_by_level.append(hot_pieces)
        texts = _cap_duplicate_pieces(hot_pieces)
    else:
        single_window_columns = {
            "offset": lit(0).cast("long"),
            "home": xxhash64("key"),
            "level": lit(len(bucketed_by_level)),
        }
        bucketed_by_level.append(texts.withColumns(single_window_columns))

    pieces = union_all(bucketed_by_level)
    num_shards = choose_partition_count(
        texts.sparkSession, total_bytes(pieces, "data"), SUFFIX_ARRAY_BYTES
    )
    shard_spans = scratch.save(
        pieces.withColumn("home", pmod(xxhash64("home"), lit(num_shards)))
        .groupBy("home")
        .applyInArrow(
            lambda shard: _find_repeats_in_shard(shard, length),
            "level int, key binary, start long, end long",
        )
    )

    # Map duplicate spans in each hot piece back to every source location of that piece.
    spans = shard_spans.filter(col("level") == len(hot_by_level)).drop("level")
    for level in reversed(range(len(hot_by_level))):
        locations = hot_by_level[level].select(
            "key", "offset", fingerprint("data").alias("piece")
        )
        piece_spans = skew_join(
            locations, spans.distinct().withColumnRenamed("key", "piece"), ["piece"]
        )
        source_spans = piece_spans.select(
            "key",
            *((col(name) + col("offset")).alias(name) for name in ("start", "end")),
        )
        spans = (
            shard_spans.filter(col("level") == level)
            .drop("level")
            .unionByName(source_spans)
        )
    return spans


def _remove_spans(data: Column, spans: Column) -> Column:
    @arrow_udf(f"spans {_SPAN_ARRAY_TYPE}, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        bounds = lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
        all_starts, all_ends = (
            field.to_numpy() for field in span_lists.flatten().flatten()
        )
        runs = [
            merge_spans(all_starts[low:high], all_ends[low:high])
            for low, high in zip(bounds, bounds[1:])
        ]

        def get_remaining_bytes(
            text: bytes, starts: np.ndarray, ends: np.ndarray
        ) -> bytes:
            return b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )

        cleaned_texts = pa.array(
            (get_remaining_bytes(text.as_py(), *run) for text, run in zip(texts, runs)),
            pa.binary(),
        )
        merged = pa.StructArray.from_arrays(
            [np.concatenate(field) for field in zip(*runs)], ["start", "end"]
        )
        return pa.StructArray.from_arrays(
            [to_list_array(merged, [len(run[0]) for run in runs]), cleaned_texts],
            ["spans", "kept"],
        )

    return remove_spans_udf(data, spans)


def remove_repeated_passages(
    documents: DataFrame,
    length: int = PASSAGE_BYTES,
    crowded_above: int = OCCURRENCES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as end-exclusive byte
    offsets) and ``kept`` (the remaining bytes, which may split a multi-byte character). All occurrences are removed,
    including overlapping ones and those within a single document. Matches never cross document boundaries.

    Null text is treated as empty, texts under ``length`` bytes are unchanged, and long texts are searched in full.
    Duplicate rows count as separate occurrences and are preserved, as are null ids. Empty input returns no rows, and
    other columns are ignored. ``crowded_above`` is the hot-anchor threshold and only affects shard balance.
    """
    if not 1 <= length <= SUFFIX_ARRAY_BYTES:
        raise ValueError(f"a passage has from 1 to {SUFFIX_ARRAY_BYTES} bytes")
    texts = documents.select(
        "doc_id",
        document_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        spans = _find_repeated_spans(
            texts.drop("doc_id"), length, crowded_above, scratch
        )
        spans_by_key = materialize(
            spans.groupBy("key").agg(collect_set(struct("start", "end")).alias("found"))
        )
    deduplicated = skew_join(texts, spans_by_key, ["key"], "left").withColumn(
        "removal", _remove_spans(col("data"), col("found"))
    )
    return deduplicated.select(
        "doc_id", octet_length("data").cast("long").alias("n_bytes"), "removal.*"
    )
