"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
Benchmark items are split into n-grams of ``window`` words; a shorter item with at least one word is a single n-gram.
The n-gram hashes are broadcast, documents are scanned without a shuffle, and each hash match is verified word by word.

Each broadcast holds at most ``block_bytes`` of benchmark text, or a single oversized item. Larger benchmarks need
one scan per block, which does not affect the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, arrow_udf, col, sort_array, struct

from shopreach.llm.arrays import RollingHash, to_list_array, merge_spans
from shopreach.llm.columns import ROW_OVERHEAD_BYTES, text_or_empty
from shopreach.llm.words import SPLIT_AT_PUNCTUATION, TokenizedTexts, batch_texts
from shopreach.sources.scratch import ScratchFolder

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_SLOTS_PER_WINDOW = 16


class _NgramIndex(NamedTuple):
    """Benchmark n-grams sorted by hash, each with its item index and byte offsets into ``text``."""

    hashes: np.ndarray
    occupied: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: bytes
    item_ids: list[str | None]
    widths: list[int]

    @classmethod
    def of(cls, block: list[Row], window: int) -> _NgramIndex:
        words = TokenizedTexts(
            [bytes(item.text) for item in block], SPLIT_AT_PUNCTUATION
        )
        items, starts, ends = words.shingles(window)
        hashes = RollingHash(words.hashes()).spans(starts, ends)
        order = np.argsort(hashes)
        occupied = np.zeros(1 << (_SLOTS_PER_WINDOW * len(hashes)).bit_length(), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        locations = (
            values[order].astype(np.int32)
            for values in (items, words.starts[starts], words.ends[ends - 1])
        )
        widths = np.unique(ends - starts).tolist()
        return cls(
            hashes[order],
            occupied,
            *locations,
            words.data,
            [item.item_id for item in block],
            widths,
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index and the range of matching n-grams for each."""
        candidates = np.flatnonzero(
            self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
        )
        low, high = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        return candidates[low < high], low[low < high], high[low < high]

    def verify(self, passage: bytes, low: int, high: int) -> set[str | None]:
        """Return the item ids of the n-grams in ``[low, high)`` that match the passage word for word."""
        words = passage.split()
        matches = (
            i
            for i in range(low, high)
            if self.text[self.starts[i] : self.ends[i]].split() == words
        )
        return {self.item_ids[self.items[i]] for i in matches}


def _match_ngrams(texts: list[bytes], index: _NgramIndex) -> pa.StructArray:
    words = TokenizedTexts(texts, SPLIT_AT_PUNCTUATION)
    rolling_hash = RollingHash(words.hashes())
    hit_mask = np.zeros(len(words.starts), bool)
    items_by_doc: dict[int, set] = defaultdict(set)
    match_cache: dict[bytes, set] = {}
    for width in index.widths:
        positions, lows, highs = index.probe(rolling_hash.windows(width))
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        starts = words.starts[positions]
        ends = words.ends[positions + width - 1]
        candidates = np.column_stack(
            [doc_indices, positions, starts, ends, lows, highs]
        )
        for doc, pos, start, end, low, high in candidates[
            positions + width <= words.bounds[doc_indices + 1]
        ].tolist():
            passage = words.data[start:end]
            if passage not in match_cache:
                match_cache[passage] = index.verify(passage, low, high)
            if match_cache[passage]:
                hit_mask[pos : pos + width] = True
                items_by_doc[doc] |= match_cache[passage]
    hit_positions = np.flatnonzero(hit_mask)
    counts = np.diff(np.searchsorted(hit_positions, words.bounds))
    hit_words = to_list_array(
        (hit_positions - np.repeat(words.bounds[:-1], counts)).astype(np.int32), counts
    )
    item_ids = pa.array(
        [list(items_by_doc[doc] - {None}) for doc in range(len(texts))],
        pa.list_(pa.string()),
    )
    return pa.StructArray.from_arrays(
        [words.counts, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
    )


def _findings(text: Column, broadcast: Broadcast) -> Column:
    @arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _match_ngrams(batch, _NgramIndex(*broadcast.value))
                for batch in batch_texts(texts)
            ]
        )

    return benchmark_hits(text)


def _build_ngram_indexes(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_NgramIndex]:
    """Yield one n-gram index per block of benchmark items. Always yields at least one index."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    block, size = [], 0
    for item in items.distinct().toLocalIterator():
        if block and size + len(item.text) > block_bytes:
            yield _NgramIndex.of(block, window)
            block, size = [], 0
        block.append(item)
        size += len(item.text) + ROW_OVERHEAD_BYTES
    yield _NgramIndex.of(block, window)


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input ``row`` with ``n_words``, matched word indices (``hit_words``) and matching ``item_ids``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    text = text_or_empty("row.text")
    broadcasts = (
        spark.sparkContext.broadcast(tuple(index))
        for index in _build_ngram_indexes(benchmark, window, block_bytes)
    )
    broadcast = next(broadcasts)
    rows = documents.select(struct("*").alias("row"))
    scanned = rows.withColumn("found", _findings(text, broadcast)).select(
        "row", "found.*"
    )
    scratch, checkpoint = ScratchFolder(spark), None
    for next_broadcast in broadcasts:
        checkpoint = (
            scratch.save(scanned)
            if checkpoint is None
            else scratch.replace(checkpoint, scanned)
        )
        broadcast.destroy()
        broadcast = next_broadcast
        merged_columns = [
            array_union(name, f"found.{name}").alias(name)
            for name in ("hit_words", "item_ids")
        ]
        scanned = checkpoint.withColumn("found", _findings(text, broadcast)).select(
            "row", "n_words", *merged_columns
        )
    return scanned


def _remove_matched_words(text: str | None, hit_words: list[int]) -> dict:
    if not hit_words:
        return {"spans": [], "clean_text": text}
    data = text.encode()
    words = TokenizedTexts([data], SPLIT_AT_PUNCTUATION)
    starts, ends = merge_spans(np.array(hit_words), np.array(hit_words) + 1)
    byte_offsets = (
        np.column_stack([words.starts[starts], words.ends[ends - 1]]).ravel()
        - words.offsets[0]
    ).tolist()
    segments = [
        data[start:end].decode()
        for start, end in zip([0, *byte_offsets], [*byte_offsets, len(data)])
    ]
    spans = (
        np.cumsum([len(segment) for segment in segments[:-1]]).reshape(-1, 2).tolist()
    )
    return {
        "spans": [{"start": start, "end": end} for start, end in spans],
        "clean_text": "".join(segments[::2]),
    }


def _removal_column(text: Column, hit_words: Column) -> Column:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"spans": pa.list_(span_type), "clean_text": pa.string()})

    @arrow_udf("spans array<struct<start: long, end: long>>, clean_text string")
    def without_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_matched_words, texts.to_pylist(), hits.to_pylist()), result_type
        )

    return without_hits(text, hit_words)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per input row describing its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a matching n-gram),
    ``item_ids`` (distinct, sorted strings), ``spans`` (runs of matched words as code point offsets, end exclusive)
    and ``clean_text`` (the text with those spans removed). The last two are computed only if selected.

    Null and empty texts have no words and are returned unchanged; long texts are not truncated. Duplicate rows and
    rows with null ids are preserved. Benchmark items with a null id still match but are omitted from ``item_ids``.
    An empty benchmark matches nothing, and empty input produces empty output. Other columns are ignored.
    """
    scanned = _scan_documents(
        documents.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return scanned.withColumn(
        "removal", _removal_column(col("row.text").cast("string"), col("hit_words"))
    ).select(
        "row.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        sort_array("item_ids").alias("item_ids"),
        "removal.*",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match. Keeps all columns and does not shuffle the rows."""
    return (
        _scan_documents(documents, benchmark, window, block_bytes)
        .filter(F.size("hit_words") == 0)
        .select("row.*")
    )
