"""Suffix array and longest common prefix (LCP) array construction for a single shard.

Suffixes are ordered by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and the LCP array is derived from its
irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

from __future__ import annotations

import numpy as np

from shopreach.llm.arrays import lengths_to_offsets, ranges, find_run_offsets

_COMPARISONS_PER_STEP = 1 << 16


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The next differing symbol determines a run's type."""
    bounds = find_run_offsets(text)
    symbols = text[bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(bounds))


def _induction_pass(
    sa: np.ndarray,
    is_empty: np.ndarray,
    predecessor_buckets: np.ndarray,
    heads: np.ndarray,
) -> None:
    """Scan ``sa`` once, inserting each suffix's predecessor at the head of its bucket.

    ``predecessor_buckets`` is negative where the predecessor should be skipped. All entries before the first empty slot
    are final, so they are processed in one vectorized step.
    """
    flags = bytearray(is_empty.tobytes())
    is_empty = np.frombuffer(flags, np.uint8)
    start = 0
    while (stop := flags.find(1, start)) >= 0:
        suffixes = sa[start:stop]
        buckets = predecessor_buckets.take(suffixes)
        active_indices = (buckets >= 0).nonzero()[0]
        sort_keys = buckets.take(active_indices).astype(np.int64) << 32 | active_indices
        sort_keys.sort()
        buckets = sort_keys >> 32
        bounds = find_run_offsets(buckets)
        unique_buckets = buckets.take(bounds[:-1])
        counts = bounds[1:] - bounds[:-1]
        slots = np.arange(len(sort_keys)) + (
            heads.take(unique_buckets) - bounds[:-1]
        ).repeat(counts)
        sa[slots] = suffixes.take(sort_keys & 0xFFFFFFFF) - 1
        is_empty[slots] = 0
        heads[unique_buckets] += counts
        start = stop


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from the leftmost S-type (LMS) suffixes, which must be sorted at least by first symbol."""
    type_counts = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
    bounds = lengths_to_offsets(type_counts)[::2]
    last_bucket = len(bounds) - 2
    is_s_slot = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)
    lms_counts = np.bincount(text[lms_positions], minlength=last_bucket + 1)

    # Unused slots hold suffix 0, which has no predecessor to insert.
    sa = np.zeros(len(text), np.int64)
    sa[ranges(bounds[1:] - lms_counts, lms_counts)] = lms_positions
    predecessor_buckets = np.full(len(text), -1, np.int32)
    predecessor_buckets[1:] = (text[:-1] + 1) * ~is_s_type[:-1] - 1
    _induction_pass(sa, ~is_s_slot, predecessor_buckets, bounds[:-1].copy())

    # The S-type pass mirrors the L-type pass. The sentinel suffix is already in place.
    sa = sa[::-1].copy()
    is_s_slot[0] = False
    predecessor_buckets[1:] = (last_bucket - text[:-1] + 1) * is_s_type[:-1] - 1
    _induction_pass(sa, is_s_slot[::-1], predecessor_buckets, len(text) - bounds[:0:-1])
    return sa[::-1]


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign integer names to the LMS substrings in ``lms_order``, giving equal substrings the same name."""
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[lms_order]
    differs = lengths[1:] != lengths[:-1]
    same_length_pairs = np.flatnonzero(~differs)
    pairs = np.repeat(same_length_pairs, lengths[same_length_pairs])
    positions = ranges(starts[same_length_pairs], lengths[same_length_pairs])
    differs[pairs[text[positions] != text[positions + np.diff(starts)[pairs]]]] = True
    names = np.empty(len(lms_positions), np.int32)
    names[lms_order] = lengths_to_offsets(differs)
    return names


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must have at least two symbols and end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[
        _induced_sort(text, is_s_type, lms_positions[np.argsort(text[lms_positions])])
    ]
    lms_order = lms_order[lms_order >= 0]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text)[1:] if data else np.zeros(0, np.int64)


def _match_lengths(data: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes. The lookahead grows as fewer pairs remain active."""
    text = np.append(np.frombuffer(data, np.uint8), np.int16(-1))
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    while len(pairs):
        offsets = np.arange(max(_COMPARISONS_PER_STEP // len(pairs), 1))
        is_equal = text.take(left[:, None] + offsets, mode="clip") == text.take(
            right[:, None] + offsets, mode="clip"
        )
        num_matched = (
            is_equal[:, 0]
            if len(offsets) == 1
            else np.where(is_equal.all(axis=1), len(offsets), is_equal.argmin(axis=1))
        )
        lengths[pairs] += num_matched
        active = np.flatnonzero(num_matched == len(offsets))
        pairs = pairs[active]
        left = left[active] + len(offsets)
        right = right[active] + len(offsets)
    return lengths


def permuted_lcp_array(data: bytes, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and the previous entry in the suffix array ``sa``.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the previous
    position. Only irreducible values are computed by direct comparison.
    """
    text = np.frombuffer(data, np.uint8)
    positions = np.arange(len(data))
    previous = np.full(len(data), len(data))
    previous[sa[1:]] = sa[:-1]
    is_reducible = np.zeros(len(data), bool)
    is_reducible[1:] = (np.diff(previous) == 1) & (text[:-1] == text[previous[1:] - 1])
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions
