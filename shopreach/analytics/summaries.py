"""Campaign conversion rollups and summary statistics for arbitrary measurement tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from shopreach.frames import union_all
from shopreach.functions.measures import percentage, total

SUMMARIES = (
    "purchase_ratio",
    "reach_by_campaign_type",
    "campaigns_by_channel",
    "reach_by_channel",
)


def summarize_campaigns(conversion: DataFrame) -> DataFrame:
    """Compute the four :data:`SUMMARIES` of a conversion result as labelled amounts with percentage shares.

    Totals are summed across campaigns, so a user is counted once for each campaign that reached them.
    """

    def aggregate_by(dimension: str, measure: Column) -> DataFrame:
        return (
            conversion.filter(isnotnull(dimension))
            .groupBy(col(dimension).alias("label"))
            .agg(measure.alias("amount"))
        )

    reach = total("users_received")
    buyers = total("users_purchased")
    outcomes = conversion.agg(
        buyers.alias("Purchased"), (reach - buyers).alias("Not Purchased")
    )
    summary_dfs = [
        outcomes.unpivot([], outcomes.columns, "label", "amount"),
        aggregate_by("campaign_type", reach),
        aggregate_by("channel", count("*")),
        aggregate_by("channel", reach),
    ]
    combined = union_all(
        df.select(lit(name).alias("summary"), "*")
        for name, df in zip(SUMMARIES, summary_dfs)
    )
    summary_total = F.sum("amount").over(Window.partitionBy("summary"))
    return combined.withColumn(
        "share_pct", percentage(col("amount"), summary_total, places=1, half_even=True)
    )


def summarize_metrics(
    measurements: DataFrame, group_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute count, mean and sample standard deviation per group and metric, ignoring nulls, NaN and infinities."""

    def build_stats_struct(metric: str) -> Column:
        value = col(metric).cast("double")
        finite_value = when(F.abs(value) < float("inf"), value)
        return struct(
            lit(metric).alias("metric"),
            count(finite_value).alias("value_count"),
            avg(finite_value).alias("mean"),
            stddev_samp(finite_value).alias("std_dev"),
        )

    group_stats = measurements.groupBy(*group_columns).agg(
        array(*map(build_stats_struct, metrics)).alias("_statistics")
    )
    return group_stats.select(*group_columns, inline("_statistics"))


def pivot_means(
    summary: DataFrame, group_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot the means from :func:`summarize_metrics` to one row per group and one column per metric."""
    return (
        summary.groupBy(*group_columns)
        .pivot("metric", list(metrics))
        .agg(F.max("mean"))
    )
