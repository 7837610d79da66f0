"""Temporal joins and windows, built on equi-joins and bucketed scans to avoid quadratic fan-out on hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from shopreach.functions.measures import false_if_null
from shopreach.functions.times import epoch_micros, span_micros, time_bucket
from shopreach.operators.joins import skew_join
from shopreach.operators.ordered import with_running_aggregate, with_running_aggregates
from shopreach.operators.tiles import salted_join
from shopreach.sources.scratch import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest right row with the same key that is at most ``tolerance`` earlier.

    With ``forward``, match the earliest right row at most ``tolerance`` later. Both bounds are inclusive.
    Timestamp ties are broken by the remaining right columns in ascending order.
    """
    right_cols = [right_time, *right.drop(*on, right_time).columns]
    direction = -1 if forward else 1
    left_events = left.withColumn("_instant", epoch_micros(col(left_time)) * direction)
    right_events = right.select(
        *on,
        (epoch_micros(col(right_time)) * direction).alias("_instant"),
        struct(*right_cols).alias("_mark"),
    )
    timeline = materialize(
        left_events.select(*on, "_instant")
        .unionByName(right_events, allowMissingColumns=True)
        .dropna(subset=[*on, "_instant"])
        .groupBy(*on, "_instant")
        .agg(
            F.min("_mark").alias("_mark"),
            bool_or(col("_mark").isNull()).alias("_asked"),
        )
    )
    nearest = col("_nearest")
    within_tolerance = col("_instant") - epoch_micros(
        nearest[right_time]
    ) * direction <= span_micros(tolerance)
    matches = (
        with_running_aggregate(
            timeline,
            on,
            "_instant",
            F.min if forward else F.max,
            col("_mark"),
            "_nearest",
        )
        .filter(col("_asked") & within_tolerance)
        .select(*on, "_instant", "_nearest.*")
    )
    return skew_join(left_events, matches, [*on, "_instant"], "left").select(
        *left.columns, *right_cols
    )


def forward_range_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    lookahead: timedelta,
) -> DataFrame:
    """Join rows with the same key where ``right_time`` is in ``[left_time, left_time + lookahead]``.

    Time buckets are as long as the window, so a match falls in the left row's bucket or the next one.
    """
    left_ts = col(left_time)
    right_ts = col(right_time)
    left_bucket = time_bucket(left_ts, lookahead)
    exploded_left = left.withColumn(
        "_cell", explode(array(left_bucket, left_bucket + span_micros(lookahead)))
    )
    joined = salted_join(
        exploded_left,
        right.withColumn("_cell", time_bucket(right_ts, lookahead)),
        [*on, "_cell"],
    )
    return joined.filter(right_ts.between(left_ts, left_ts + lit(lookahead))).drop(
        "_cell"
    )


def forward_range_anti_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    lookahead: timedelta,
) -> DataFrame:
    """Return the left rows that have no right row with the same key in ``[left_time, left_time + lookahead]``.

    Time buckets are as long as the window, so only two right timestamps matter: the last in the left row's
    bucket and the first in the next. The right side is pre-aggregated to those before the join.
    """
    right_ts = col(right_time)
    left_ts = col(left_time)
    exploded_right = right.withColumn(
        "_back", explode(array(lit(0), lit(span_micros(lookahead))))
    )
    bounds = exploded_right.groupBy(
        *on, (time_bucket(right_ts, lookahead) - col("_back")).alias("_cell")
    ).agg(
        F.max(when(col("_back") == 0, right_ts)).alias("_last_here"),
        F.min(when(col("_back") > 0, right_ts)).alias("_first_next"),
    )
    has_match = (col("_last_here") >= left_ts) | (
        col("_first_next") <= left_ts + lit(lookahead)
    )
    joined = skew_join(
        left.withColumn("_cell", time_bucket(left_ts, lookahead)),
        bounds,
        [*on, "_cell"],
        "left",
    )
    return joined.filter(~false_if_null(has_match)).select(left.columns)


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the per-key sum of ``value_col`` over ``[time_col - lookback, time_col)``.

    ``df`` must have one row per key and timestamp. Each value is added to a running sum at its timestamp and
    subtracted just after the lookback expires, so the window never has to be held in memory.
    """
    materialized_df = materialize(df)
    # Additions use even ticks and expirations use odd ticks, so the two never tie.
    tick = epoch_micros(col(time_col)) * 2
    additions = materialized_df.withColumn("_tick", tick)
    expiry_tick = tick + span_micros(lookback) * 2 + 1
    expirations = materialized_df.select(
        *keys, expiry_tick.alias("_tick"), (-col(value_col)).alias(value_col)
    )
    totals = with_running_aggregate(
        additions.unionByName(expirations, allowMissingColumns=True),
        keys,
        "_tick",
        F.sum,
        col(value_col),
        output_col,
    )
    return totals.filter(col(time_col).isNotNull()).select(
        *df.columns, (col(output_col) - col(value_col)).alias(output_col)
    )


def asof_cumulative_sums(
    df: DataFrame, deltas: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Add per-key cumulative sums of the value columns in ``deltas``, up to and including each row's ``time_col``.

    Times must be integers. Sums are null before the first delta, and rows with a null key or time are dropped.
    """
    join_keys = [*on, time_col]
    value_cols = deltas.drop(*join_keys).columns
    combined_df = deltas.unionByName(
        df.select(join_keys), allowMissingColumns=True
    ).dropna(subset=join_keys)
    timeline = materialize(
        combined_df.groupBy(join_keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
    )
    return skew_join(
        df,
        with_running_aggregates(
            timeline, on, time_col, F.sum, {name: col(name) for name in value_cols}
        ),
        join_keys,
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are less than ``gap`` apart, summing ``sum_cols``.

    Intervals that start in the same time bucket of length ``gap`` always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, so its size is bounded by the time range even
    for hot keys.
    """
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = intervals.groupBy(*keys, time_bucket(col(start), gap).alias("_cell")).agg(
        *agg_exprs
    )

    bucket_window = Window.partitionBy(*keys).orderBy("_cell")
    prev_max_end = F.max(end).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = buckets.withColumn(
        "_opens", col(start) >= prev_max_end + lit(gap)
    ).withColumn(
        "_span",
        count_if("_opens").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return numbered_df.groupBy(*keys, "_span").agg(*agg_exprs).drop("_span")
