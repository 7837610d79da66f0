"""Approximate metrics from mergeable, bounded-size sketches, for queries whose exact results need every user id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
)

from shopreach.functions.identifiers import extract_user_id
from shopreach.functions.times import seconds_between
from shopreach.operators.joins import skew_join
from shopreach.operators.tiles import tiled_self_join
from shopreach.schemas import CAMPAIGN
from shopreach.sources.scratch import materialize

# 2**14 HyperLogLog registers or retained theta sketch hashes give a standard error below 1%.
SKETCH_BITS = 14
TOPICS_PER_TILE = 32

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
RESPONSE_TIME_COLUMNS = {
    "open": "opened_first_time_at",
    "click": "clicked_first_time_at",
    "purchase": "purchased_at",
}


def build_daily_reach_sketches(messages: DataFrame) -> DataFrame:
    """Return the message row count and a HyperLogLog sketch of users per campaign key and day."""
    sends = messages.select(
        CAMPAIGN,
        col("sent_at").cast("date").alias("day"),
        extract_user_id().alias("user_id"),
    ).dropna()
    return sends.groupBy(CAMPAIGN, "day").agg(
        count("*").alias("message_rows"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per campaign by day, by month and overall, using only the daily sketches."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(
            [CAMPAIGN, "message_rows", "users"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy(CAMPAIGN, "grain", "period_start")
        .agg(
            F.sum("message_rows").alias("message_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_topic_overlap(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for every pair of topics.

    Messages are aggregated into one theta sketch per campaign and then per topic, avoiding a self-join
    on user. Each output row costs one comparison of two sketches.
    """
    recipients = messages.select(CAMPAIGN, extract_user_id().alias("user_id")).dropna()
    topic_sketches = materialize(
        recipients.groupBy(CAMPAIGN)
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        .join(campaigns.filter(isnotnull("topic")), CAMPAIGN)
        .groupBy("topic")
        .agg(theta_union_agg("users", SKETCH_BITS).alias("users"))
    )
    num_tiles = lit(topic_sketches.count() // TOPICS_PER_TILE + 1)
    union_size = theta_sketch_estimate(theta_union("a.users", "b.users", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return tiled_self_join(
        topic_sketches, [], "topic", ["topic", "users"], num_tiles
    ).select(
        col("a.topic").alias("topic_a"),
        col("b.topic").alias("topic_b"),
        least(intersection_size, union_size).alias("approx_shared"),
        union_size.alias("approx_union"),
    )


def estimate_response_delays(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate per-channel percentiles of the delay in seconds from send to first open, click and purchase."""
    delay_columns = [
        seconds_between(col("sent_at"), col(column)).alias(stage)
        for stage, column in RESPONSE_TIME_COLUMNS.items()
    ]
    delays = messages.select(CAMPAIGN, *delay_columns).unpivot(
        CAMPAIGN, list(RESPONSE_TIME_COLUMNS), "stage", "delay"
    )
    percentiles = percentile_approx(
        "delay", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        skew_join(
            delays.filter(col("delay") >= 0),
            campaigns.select(CAMPAIGN, "channel"),
            [CAMPAIGN],
        )
        .groupBy("channel", "stage")
        .agg(
            count("*").alias("delay_count"),
            F.max("delay").alias("max_seconds"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
