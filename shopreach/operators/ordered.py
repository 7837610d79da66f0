"""Running aggregates and row numbers that avoid moving an entire key or table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    col,
    greatest,
    least,
    lit,
)

from shopreach.session import shuffle_partitions

ROWS_PER_SLICE = 250_000

_RANGE_BUCKET = "_slice"
_POSITION = "_place"
_SAMPLES_PER_BUCKET = 200


def _with_range_buckets(
    rows: DataFrame, order: str, num_buckets: int, row_count: int
) -> DataFrame:
    """Assign rows to range buckets using approximate quantiles of ``order``.

    The boundaries affect only load balancing, not the result, so a bounded sample is enough to estimate them.
    """
    numeric_df = rows.withColumn(_POSITION, col(order).cast("double"))
    sample_df = numeric_df.select(_POSITION).sample(
        min(1.0, _SAMPLES_PER_BUCKET * num_buckets / max(row_count, 1)), seed=0
    )
    quantiles = sample_df.approxQuantile(
        _POSITION, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [float("-inf"), *(sorted(set(quantiles)) or [0.0]), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=_POSITION, outputCol=_RANGE_BUCKET
    ).transform(numeric_df)
    return bucketed_df.withColumn(_RANGE_BUCKET, col(_RANGE_BUCKET).cast("int")).drop(
        _POSITION
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_fn: Callable[[str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running aggregate, including the current row, for each named expression in ``values``.

    ``agg_fn`` must be ``F.sum``, ``F.min`` or ``F.max``. ``order`` must be numeric, non-null and unique within a key.

    Rows are split by ``order`` into one range bucket per shuffle partition. Without keys, more buckets are used
    if needed to keep each small enough to sort in memory. Each bucket of a key is scanned independently, seeded
    with one extra row holding the aggregate of the preceding buckets.
    No window therefore exceeds one bucket, regardless of key skew. ``rows`` is evaluated eagerly and read several
    times, so materialize it first if it is expensive to compute.
    """
    row_count = rows.count()
    num_buckets = max(
        shuffle_partitions(rows.sparkSession),
        2,
        0 if keys else -(-row_count // ROWS_PER_SLICE),
    )
    bucketed_df = _with_range_buckets(rows, order, num_buckets, row_count).withColumns(
        dict(values)
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed_df.groupBy(*keys, _RANGE_BUCKET)
        .agg(*(agg_fn(name).alias(name) for name in values))
        .withColumns({name: agg_fn(name).over(preceding_window) for name in values})
        .dropna("all", subset=list(values))
    )
    seeded_df = bucketed_df.unionByName(seed_rows, allowMissingColumns=True)
    if not keys:
        seeded_df = seeded_df.repartitionById(num_buckets, _RANGE_BUCKET)

    running_window = (
        Window.partitionBy(*keys, _RANGE_BUCKET)
        .orderBy(asc_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregated_df = seeded_df.withColumns(
        {name: agg_fn(name).over(running_window) for name in values}
    )
    return aggregated_df.filter(col(order).isNotNull()).drop(_RANGE_BUCKET)


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add a single running aggregate column. See :func:`with_running_aggregates`."""
    return with_running_aggregates(rows, keys, order, agg_fn, {name: value})


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``. Without keys, output partitions also follow that order."""
    return with_running_aggregate(rows, keys, order, F.sum, lit(1).cast("bigint"), name)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(max(divisor, 1)))


def split_evenly(
    rows: DataFrame, order: str, parts: int, part: str, position: str
) -> DataFrame:
    """Split the ordered rows into consecutive parts whose sizes differ by at most one, larger parts first.

    Adds the 1-based columns ``part`` and ``position`` (within the part).
    """
    base_size, remainder = divmod(rows.count(), parts)
    row_index = col(position) - 1
    part_index = greatest(
        _integer_divide(row_index, base_size + 1),
        _integer_divide(row_index - remainder, base_size),
    )
    part_offset = part_index * base_size + least(part_index, lit(remainder))
    return with_row_number(rows, [], order, position).withColumns(
        {part: (part_index + 1).cast("int"), position: col(position) - part_offset}
    )


def split_into_chunks(
    rows: DataFrame, order: str, parts: int, part: str, position: str
) -> DataFrame:
    """Like :func:`split_evenly`, but with a chunk size of ``ceil(rows / parts)``; the last may be smaller or empty."""
    chunk_size = -(-rows.count() // parts)
    chunk_index = _integer_divide(col(position) - 1, chunk_size)
    return with_row_number(rows, [], order, position).withColumns(
        {
            part: (chunk_index + 1).cast("int"),
            position: col(position) - chunk_index * chunk_size,
        }
    )
