"""Joins on keys that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    when,
)

_KEY_HASH = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. Grouping by the key immediately before or after the join silently
    disables this optimization. Adding a hash of the key to the join keys forces a dedicated shuffle.
    Spark still broadcasts a side that is small enough.

    In outer, semi and anti joins only the left side can be split, so pass the skewed side as ``left``.
    """
    for key in on:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"the join key {key} must have the same type on both sides")
    hashed_left, hashed_right = (
        side.withColumn(_KEY_HASH, F.hash(*on)) for side in (left, right)
    )
    return hashed_left.join(hashed_right, [*on, _KEY_HASH], how).drop(_KEY_HASH)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. In a loop, a broadcast join would collect a table to the driver on every iteration."""
    return df.hint("merge")


def filter_known_keys(
    df: DataFrame, column: str, reference_df: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose ``column`` value exists in ``reference_df[key]``. Duplicate keys do not cause fan-out."""
    return skew_join(
        df, reference_df.select(col(key).alias(column)), [column], "left_semi"
    ).select(df.columns)


def nest_children(
    parents: DataFrame, children: DataFrame, key: str, element: Column, output_col: str
) -> DataFrame:
    """Add a sorted array of child elements to each parent as ``output_col``, empty if it has no children.

    Each array is held in a single row, so use this only for outputs that require a nested schema. Analyses
    should join the child rows directly.
    """
    arrays = (
        children.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(sort_array(collect_list(element)).alias(output_col))
    )
    return parents.join(arrays, key, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def to_bidirectional_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Convert each pair to ``(src, dst)`` edges in both directions. Self-loops are emitted once."""
    forward = struct(col(src_col).alias("src"), col(dst_col).alias("dst"))
    backward = struct(col(dst_col).alias("src"), col(src_col).alias("dst"))
    edges = when(col(src_col) == col(dst_col), array(forward)).otherwise(
        array(forward, backward)
    )
    return pairs.select(inline(edges))
