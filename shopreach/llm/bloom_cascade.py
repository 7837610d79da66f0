"""Exact set membership from a cascade of Bloom filters (Larisch et al., 2017), as a column expression.

The first filter encodes the members. The second encodes the first's false positives, the third encodes the second's
false positives, and so on until none remain. For any key in the universe that the cascade was built over, the first
filter to reject it determines its membership. This takes a few bytes per member, and lookups need no join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from shopreach.llm.columns import nested_literal
from shopreach.sources.scratch import ScratchFolder

# These settings give a false positive rate of about 1% per level.
BITS_PER_KEY = 10
_NUM_HASHES = 5


class _BloomFilter(NamedTuple):
    """A single Bloom filter in the cascade. Each level uses different hash seeds."""

    number: int
    word_count: int

    def places(self, key: Column) -> list[Column]:
        seeds = range(self.number * _NUM_HASHES, (self.number + 1) * _NUM_HASHES)
        return [
            pmod(xxhash64(lit(seed), key), lit(64 * self.word_count)) for seed in seeds
        ]

    def fill(self, keys: DataFrame) -> Column:
        bit_index = col("place")
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        bit_indices = keys.select(
            explode(array(*self.places(col("key")))).alias("place")
        )
        words = dict(
            bit_indices.groupBy(shiftright(bit_index, 6))
            .agg(bit_or(bit_mask))
            .collect()
        )
        return nested_literal(
            [words.get(index, 0) for index in range(self.word_count)], "array<long>"
        )

    def rejects(self, bitset: Column, key: Column) -> Column:
        rejected = lit(False)
        for bit_index in self.places(key):
            rejected |= (
                bit_get(
                    bitset[shiftright(bit_index, 6).cast("int")],
                    (bit_index % 64).cast("int"),
                )
                == 0
            )
        return rejected


class BloomCascade:
    """Membership test for ``members`` within a ``universe``. Both need a non-null ``key`` column; duplicates are fine.

    The universe is scanned once, and only keys that pass the first filter are shuffled. With a large universe, false
    positives can outnumber the members, so member filters are stacked until they no longer do. No filter therefore
    uses more than ``bits_per_key`` bits per member.
    """

    def __init__(
        self, members: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY
    ) -> None:
        self._filters: list[tuple[_BloomFilter, Column, bool]] = []
        with ScratchFolder(members.sparkSession) as scratch:
            member_keys = scratch.save(members.select("key").distinct())
            unresolved = {True: member_keys, False: universe.select("key")}
            counts = {True: member_keys.count(), False: float("inf")}
            while all(counts.values()):
                encodes_members = counts[True] <= counts[False]
                level = _BloomFilter(
                    len(self._filters), counts[encodes_members] * bits_per_key // 64 + 1
                )
                bitset = level.fill(unresolved[encodes_members])
                positives = unresolved[not encodes_members].filter(
                    ~level.rejects(bitset, col("key"))
                )
                if not self._filters:
                    positives = positives.distinct().join(
                        member_keys.withColumn("listed", lit(True)), "key", "left"
                    )
                    positives = positives.filter(isnull("listed")).select("key")
                unresolved[not encodes_members] = scratch.save(positives)
                counts[not encodes_members] = unresolved[not encodes_members].count()
                self._filters.append((level, bitset, encodes_members))
        self._otherwise = counts[True] > 0

    @property
    def levels(self) -> list[tuple[bool, int]]:
        """For each filter, whether it encodes members, and its size in bytes."""
        return [
            (encodes_members, 8 * level.word_count)
            for level, _, encodes_members in self._filters
        ]

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. The result is exact only for members and keys in the universe."""
        level_results = (
            when(level.rejects(bitset, key), not encodes_members)
            for level, bitset, encodes_members in self._filters
        )
        return coalesce(*level_results, lit(self._otherwise))
