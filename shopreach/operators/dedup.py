"""Deduplicate rows by key.

These operators use aggregations rather than window functions: each task partially aggregates its rows
before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from shopreach.functions.measures import count_non_null
from shopreach.schemas import ROW_ORDER
from shopreach.session import shuffle_partitions

COPIES_PER_BLOCK = 100_000


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    agg_exprs = [
        agg_fn(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = ROW_ORDER
) -> DataFrame:
    """Return the row with the smallest non-null ``order`` per key. If there is none, non-key columns are null."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = ROW_ORDER
) -> DataFrame:
    """Return the row with the largest non-null ``order`` per key."""
    return _select_row_per_key(df, keys, order, max_by)


def most_complete_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row with the most non-null ``columns`` per key, taking the first on ties. Rows are never merged."""
    return first_per_key(
        df, keys, struct(-count_non_null(map(col, columns)), ROW_ORDER)
    )


def distinct_versions(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the ``ROW_ORDER`` of each first occurrence. Nulls compare equal."""
    return df.groupBy(df.drop(ROW_ORDER).columns).agg(F.min(ROW_ORDER).alias(ROW_ORDER))


def replicate_rows(
    df: DataFrame,
    num_copies: Column,
    output_col: str,
    block_size: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Replicate each row ``num_copies`` times (at least once), numbering the copies from 1 in ``output_col``.

    Copies beyond the first block are repartitioned by block, so very large counts do not overload a single task.
    """
    counted_df = df.withColumn("_copies", num_copies.cast("bigint"))
    first_blocks = counted_df.withColumn("_from", lit(1).cast("bigint"))
    remaining_blocks = (
        counted_df.filter(col("_copies") > block_size)
        .withColumn(
            "_from", explode(sequence(lit(block_size + 1), "_copies", lit(block_size)))
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_from")
    )
    copy_numbers = sequence("_from", least("_copies", col("_from") + block_size - 1))
    return first_blocks.unionByName(remaining_blocks).select(
        *df.columns, explode(copy_numbers).alias(output_col)
    )


def number_duplicates(
    df: DataFrame, output_col: str, block_size: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Number identical rows from 1 in ``output_col`` by counting and then replicating each distinct row."""
    counted_df = df.groupBy(df.columns).agg(count("*").alias("_count"))
    return replicate_rows(counted_df, col("_count"), output_col, block_size).drop(
        "_count"
    )
