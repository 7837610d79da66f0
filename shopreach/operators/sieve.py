"""Bitmap pre-filtering to avoid shuffling the rows of a large table that a join or aggregation would not change.

Duplicate keys, orphan rows and erased users are a small fraction of a log, but still too many to broadcast. A bitmap
of their hashes has a bounded size. Like a Bloom filter, it allows false positives but no false negatives, so matching
rows still go through the exact join or aggregation. A saturated bitmap increases shuffling but never affects results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shopreach.frames import union_all
from shopreach.sources.scratch import ScratchFolder

# Maximum number of 64-bit words in a bitmap. Only non-zero words are stored and broadcast.
WORDS = 1 << 20

Key = Sequence[Column | str]


def key_hashes(rows: DataFrame, key: Key) -> DataFrame:
    """Return the ``hash`` of each row's key. Keys are cast to strings, so integer width does not affect the hash."""
    return rows.select(_hash_key(key).alias("hash"))


def duplicate_hashes(rows: DataFrame, key: Key) -> DataFrame:
    """Return the hashes that occur more than once, which cover all duplicate keys."""
    return (
        key_hashes(rows, key)
        .groupBy("hash")
        .count()
        .filter(col("count") > 1)
        .select("hash")
    )


def unmatched_hashes(
    rows: DataFrame, column: str, reference_df: DataFrame
) -> DataFrame:
    """Return the hashes of non-null ``column`` values that are missing from the single-column ``reference_df``."""
    distinct_values = rows.select(column).dropna().distinct()
    return key_hashes(
        distinct_values.join(reference_df.toDF(column), column, "left_anti"), [column]
    )


def _hash_key(key: Key) -> Column:
    return xxhash64(
        *((col(part) if isinstance(part, str) else part).cast("string") for part in key)
    )


def _word(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 6) % WORDS


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )


class BitmapFilter:
    """A bitmap filter built eagerly from DataFrames of key hashes. Valid for the lifetime of ``scratch``."""

    def __init__(self, scratch: ScratchFolder, *hashes: DataFrame) -> None:
        key_hash = col("hash")
        words = (
            union_all(hashes)
            .groupBy(_word(key_hash).alias("_word"))
            .agg(bit_or(_bit_mask(key_hash)).alias("_bits"))
        )
        self._words = scratch.save(words)
        self._is_empty = self._words.isEmpty()

    def split(
        self, rows: DataFrame, *keys: Key, also: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into matched and unmatched DataFrames, each of which rescans the input.

        A row matches if the bit for any of its keys is set or the condition ``also`` is true.
        """
        flagged_df = rows.withColumn(
            "_caught", lit(False) if also is None else coalesce(also, lit(False))
        )
        for key_hash in () if self._is_empty else map(_hash_key, keys):
            is_set = coalesce("_bits", lit(0)).bitwiseAND(_bit_mask(key_hash)) != 0
            joined = flagged_df.withColumn("_word", _word(key_hash)).join(
                broadcast(self._words), "_word", "left"
            )
            flagged_df = joined.select(
                *rows.columns, (col("_caught") | is_set).alias("_caught")
            )
        return flagged_df.filter("_caught").drop("_caught"), flagged_df.filter(
            "NOT _caught"
        ).drop("_caught")

    def catch(self, rows: DataFrame, *keys: Key) -> DataFrame:
        """Return only the matched rows from :meth:`split`."""
        return self.split(rows, *keys)[0]


def find_duplicate_candidates(
    rows: DataFrame, key: Key, scratch: ScratchFolder
) -> DataFrame:
    """Return all rows with a duplicate key, plus possible false positives. Only hashes are shuffled."""
    return BitmapFilter(scratch, duplicate_hashes(rows, key)).catch(rows, key)
