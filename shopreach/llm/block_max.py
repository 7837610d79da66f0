"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shopreach.llm.arrays import lengths_to_segment_ids, ranges, find_run_offsets

VECTORS_PER_BLOCK = 64

# Round dot products to this many decimals, so floating-point summation order cannot break a tie.
_DECIMALS = 9


class SparseVector(NamedTuple):
    """Distinct term IDs and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index that splits posting lists at shared block boundaries and stores each segment's maximum weight.

    The maxima bound a query's dot product with any vector in a block. Blocks are scanned by descending upper bound
    until no remaining bound reaches the current k-th best score. Requires at least one vector.
    """

    def __init__(
        self,
        vectors: Sequence[SparseVector],
        term_count: int,
        block_size: int = VECTORS_PER_BLOCK,
    ) -> None:
        terms, weights = map(np.concatenate, zip(*vectors))
        order = np.argsort(terms, kind="stable")
        self._holders = lengths_to_segment_ids(
            np.array([len(vector.terms) for vector in vectors])
        )[order]
        self._weights = weights[order]
        self._cut_bounds = find_run_offsets(terms[order], self._holders // block_size)
        segment_starts = self._cut_bounds[:-1]
        self._cut_blocks = self._holders[segment_starts] // block_size
        self._cut_maxima = np.maximum.reduceat(self._weights, segment_starts)
        self._term_bounds = np.searchsorted(
            terms[order][segment_starts], np.arange(term_count + 1)
        )

    def _products(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._cut_bounds[segments + 1] - self._cut_bounds[segments]
        postings = ranges(self._cut_bounds[segments], lengths)
        scores = np.bincount(
            self._holders[postings],
            self._weights[postings] * np.repeat(query_weights, lengths),
        )
        vector_ids = np.flatnonzero(scores)
        return vector_ids, scores[vector_ids].round(_DECIMALS)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by positive dot product, including ties at rank ``k``."""
        lengths = self._term_bounds[query.terms + 1] - self._term_bounds[query.terms]
        segments = ranges(self._term_bounds[query.terms], lengths)
        query_weights = np.repeat(query.weights, lengths)
        blocks = self._cut_blocks[segments]
        upper_bounds = (
            np.bincount(blocks, query_weights * self._cut_maxima[segments])
            + 10.0**-_DECIMALS
        )
        pending_blocks = np.argsort(-upper_bounds)
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        threshold = 0.0
        batch_size = 2
        while len(
            pending_blocks := pending_blocks[upper_bounds[pending_blocks] >= threshold]
        ):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            vector_ids, scores = self._products(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, vector_ids)
            top_scores = np.append(top_scores, scores)
            if len(top_ids) >= k:
                threshold = np.partition(top_scores, -k)[-k]
                top_ids = top_ids[top_scores >= threshold]
                top_scores = top_scores[top_scores >= threshold]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
        order = np.lexsort([top_ids, -top_scores])
        return top_ids[order], top_scores[order]
