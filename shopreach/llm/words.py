"""Splitting a task's texts into hashed words, many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopreach.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_run_offsets,
    splitmix64,
)

BATCH_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns every separator into a space."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


SPLIT_AT_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
SPLIT_AT_PUNCTUATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def batch_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Whole texts as UTF-8 (null: empty), in at least one list. Short lists bound the memory of the work on them."""
    texts = texts.cast(pa.large_binary())
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = find_run_offsets(starts // BATCH_BYTES).tolist() if len(texts) else [0, 0]
    for first, end in zip(cuts, cuts[1:]):
        yield [text or b"" for text in texts[first:end].to_pylist()]


class TokenizedTexts:
    """The words of some texts, numbered through all of them.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[offsets[t]]`` and has ``counts[t]``
    words, from number ``bounds[t]`` on.
    """

    def __init__(self, texts: Sequence[bytes], folding: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(folding)
        inside = np.frombuffer(self.data, np.uint8) != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def array(self) -> pa.Array:
        """The words themselves."""
        buffers = map(
            pa.py_buffer,
            [
                lengths_to_offsets(self.ends - self.starts),
                self.data.translate(None, b" "),
            ],
        )
        return pa.Array.from_buffers(
            pa.large_string(), len(self.starts), [None, *buffers]
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, which is read eight bytes at a time."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hashed(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            octet = octets[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64(splitmix64(octet) + remaining.astype(np.uint64))

        lengths = self.ends - self.starts
        hashes = hashed(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * ranges(1, further)
        np.add.at(
            hashes, word, hashed(self.starts[word] + skipped, lengths[word] - skipped)
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first word and end word of each run of ``width`` words. A shorter text with words is one run."""
        runs = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        texts = lengths_to_segment_ids(runs)
        firsts = ranges(self.bounds[:-1], runs)
        return texts, firsts, firsts + np.minimum(self.counts, width)[texts]
