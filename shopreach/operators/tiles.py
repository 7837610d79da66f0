"""Salted many-to-many joins.

Adaptive query execution detects skew from input size. A many-to-many key's input is small relative to its output,
so it would stay in one task. Here both sides are salted, and each pair of salts is joined as a tile of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shopreach.operators.joins import skew_join
from shopreach.session import shuffle_partitions
from shopreach.sources.scratch import materialize

TILE_SIZE = 1_000


def _hash_salt(num_salts: Column, *hash_cols: str) -> Column:
    return pmod(xxhash64(*hash_cols), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), num_salts - 1))


def _join_tiles(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join on the keys and both salts, using a fixed partition count to stop Spark from coalescing the tiles."""
    tile_keys = [*on, "_row", "_column"]
    num_partitions = shuffle_partitions(left.sparkSession)
    return (
        left.repartition(num_partitions, *tile_keys)
        .join(right.repartition(num_partitions, *tile_keys), tile_keys)
        .drop("_row", "_column")
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Perform an inner join, salting and replicating only keys with more than ``tile_side`` rows on either side."""
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    salt_counts = tagged_keys.groupBy(*on).agg(
        ceil(count_if("_left") / tile_side).alias("_rows"),
        ceil(count_if(~col("_left")) / tile_side).alias("_columns"),
    )
    hot_keys = materialize(salt_counts.filter(greatest("_rows", "_columns") > 1))
    num_left_salts, num_right_salts = (
        greatest(count_col, lit(1)) for count_col in ("_rows", "_columns")
    )
    salted_left = skew_join(left, hot_keys, on, "left").select(
        *left.columns,
        _hash_salt(num_left_salts, *left.columns).alias("_row"),
        _explode_salts(num_right_salts).alias("_column"),
    )
    salted_right = skew_join(right, hot_keys, on, "left").select(
        *right.columns,
        _explode_salts(num_left_salts).alias("_row"),
        _hash_salt(num_right_salts, *right.columns).alias("_column"),
    )
    return _join_tiles(salted_left, salted_right, on)


def tiled_self_join(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    fields: Sequence[str],
    num_salts: Column,
) -> DataFrame:
    """Return all row pairs within a key as structs ``a`` and ``b`` of ``fields``, smaller ``member_col`` first.

    Each key's members are hashed into ``num_salts`` buckets. The output is quadratic, so use this only when the
    pairs are the required result or the input has already been reduced by a filter.
    """
    salt = _hash_salt(num_salts, member_col)
    all_salts = _explode_salts(num_salts)
    payload = struct(*fields)
    left = df.select(
        *keys, salt.alias("_row"), all_salts.alias("_column"), payload.alias("a")
    )
    right = df.select(
        *keys, all_salts.alias("_row"), salt.alias("_column"), payload.alias("b")
    )
    return (
        _join_tiles(left, right, keys)
        .filter(col("a")[member_col] < col("b")[member_col])
        .select("a", "b")
    )
