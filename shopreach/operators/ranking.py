"""Top-k selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, sort_array, struct

POSITION = "list_position"


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``list_position``.

    Spark optimizes this pattern into a window group limit before and after the shuffle (for ``k`` up to
    1,000 by default), so each task shuffles at most ``k`` rows per group regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(POSITION, position).filter(col(POSITION) <= k)


def top_k_array(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return one row per group, collecting the ``fields`` of its top ``k`` rows in the ordered array ``output_col``."""
    entries = sort_array(collect_list(struct(POSITION, struct(*fields).alias("entry"))))
    return (
        top_k(df, keys, order, k)
        .groupBy(*keys)
        .agg(entries.getField("entry").alias(output_col))
    )
