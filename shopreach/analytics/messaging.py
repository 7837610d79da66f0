"""Messaging analytics: deliverability, engagement, fatigue and opt-out compliance.

All functions expect ``messages`` to have one row per message and ``campaigns`` one row per key. Where possible,
messages are pre-aggregated by campaign before the join to campaigns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnotnull,
    least,
    lit,
    try_divide,
    weekday,
    when,
)

from shopreach.functions.identifiers import extract_user_id
from shopreach.functions.measures import false_if_null, total
from shopreach.functions.times import hour_start, month_start
from shopreach.operators.joins import skew_join
from shopreach.operators.temporal import trailing_sum
from shopreach.schemas import BULK, CAMPAIGN, SUBJECT_FLAGS
from shopreach.sources.scratch import ScratchFolder, materialize

# Timestamp column for each lifecycle stage. A non-null value means the message reached that stage.
STAGE_TIME_COLUMNS = {
    "opened": "opened_first_time_at",
    "clicked": "clicked_first_time_at",
    "purchased": "purchased_at",
    "unsubscribed": "unsubscribed_at",
    "complained": "complained_at",
    "hard_bounced": "hard_bounced_at",
    "soft_bounced": "soft_bounced_at",
    "blocked": "blocked_at",
}

# Events that opt a client out of a channel. If timestamps tie, the first listed is reported as the reason.
OPT_OUT_TIME_COLUMNS = ("unsubscribed_at", "complained_at", "hard_bounced_at")


def _stage_counts(*stages: str) -> list[Column]:
    return [count(STAGE_TIME_COLUMNS[stage]).alias(stage) for stage in stages]


def _is_delivery_failure() -> Column:
    return coalesce("hard_bounced_at", "soft_bounced_at", "blocked_at").isNotNull()


def compute_funnel(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each campaign's funnel stage counts and its open, click and purchase rates per delivered message."""
    counts = messages.groupBy(CAMPAIGN).agg(
        count("*").alias("messages"),
        count_if(~_is_delivery_failure()).alias("delivered"),
        *_stage_counts("opened", "clicked", "purchased", "unsubscribed", "complained"),
    )
    rates = {
        "open_rate": "opened",
        "click_rate": "clicked",
        "purchase_rate": "purchased",
    }
    return (
        campaigns.select(CAMPAIGN, "channel")
        .join(counts, CAMPAIGN, "left")
        .fillna(0)
        .withColumns(
            {rate: try_divide(stage, "delivered") for rate, stage in rates.items()}
        )
    )


def compute_deliverability(
    messages: DataFrame, campaigns: DataFrame, user_devices: DataFrame
) -> DataFrame:
    """Aggregate email campaign bounces, blocks and complaints by mailbox provider and month."""
    emails = skew_join(
        messages.filter(isnotnull("sent_at")),
        campaigns.filter(col("channel") == "email"),
        [CAMPAIGN],
        "left_semi",
    )
    return (
        skew_join(
            emails,
            user_devices.select("client_id", "email_provider"),
            ["client_id"],
            "left",
        )
        .groupBy("email_provider", month_start(col("sent_at")).alias("sent_month"))
        .agg(
            count("*").alias("messages"),
            *_stage_counts("hard_bounced", "soft_bounced", "blocked", "complained"),
            (count_if(_is_delivery_failure()) / count("*")).alias("failure_rate"),
        )
    )


def compute_subject_lift(
    messages: DataFrame, campaigns: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Compute lift per channel and subject-line feature: the open rate with it divided by the open rate without it."""
    per_campaign = messages.groupBy(CAMPAIGN).agg(
        count("*").alias("messages"), *_stage_counts("opened")
    )
    features = (
        per_campaign.join(campaigns.select(CAMPAIGN, "channel"), CAMPAIGN)
        .join(subjects, CAMPAIGN, "left")
        .unpivot(["channel", "messages", "opened"], SUBJECT_FLAGS, "feature", "flag")
    )
    has_feature = false_if_null("flag")
    sums = [
        total(when(condition, col(count_col))).alias(f"{count_col}_{suffix}")
        for suffix, condition in (("with", has_feature), ("without", ~has_feature))
        for count_col in ("messages", "opened")
    ]
    rate_with, rate_without = (
        try_divide(f"opened_{suffix}", f"messages_{suffix}")
        for suffix in ("with", "without")
    )
    lift = try_divide(rate_with, rate_without)
    return (
        features.groupBy("channel", "feature").agg(*sums).withColumn("open_lift", lift)
    )


def compute_send_time_response(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate opens, clicks and purchases by channel, send ``weekday`` (1 is Monday) and send ``hour``."""
    stages = ("opened", "clicked", "purchased")
    send_time_counts = (
        messages.filter(isnotnull("sent_at"))
        .groupBy(
            CAMPAIGN,
            (weekday("sent_at") + 1).alias("weekday"),
            hour("sent_at").alias("hour"),
        )
        .agg(count("*").alias("messages"), *_stage_counts(*stages))
    )
    return (
        send_time_counts.join(campaigns, CAMPAIGN)
        .groupBy("channel", "weekday", "hour")
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in ("messages", *stages))
        )
        .withColumn("open_rate", col("opened") / col("messages"))
    )


def audit_bulk_campaigns(
    messages: DataFrame, campaign_vertices: DataFrame
) -> DataFrame:
    """Compare each bulk campaign's actual sends with its planned size, send window and hourly limit."""
    bulk_campaigns = campaign_vertices.filter(col("campaign_type") == BULK)
    sent_at = col("sent_at")
    hourly_counts = (
        skew_join(
            messages,
            bulk_campaigns.select(CAMPAIGN, "started_at", "finished_at"),
            [CAMPAIGN],
        )
        .groupBy(CAMPAIGN, hour_start(sent_at))
        .agg(
            count("*").alias("messages"),
            count(sent_at).alias("timed"),
            count_if(
                (sent_at < col("started_at")) | (sent_at > col("finished_at"))
            ).alias("outside"),
        )
    )
    is_over_limit = (col("timed") > 0) & (col("timed") > col("hour_limit"))
    return (
        bulk_campaigns.join(hourly_counts, CAMPAIGN, "left")
        .groupBy(CAMPAIGN, "total_count", "hour_limit")
        .agg(
            total("messages").alias("messages"),
            total("outside").alias("outside_window"),
            coalesce(F.max("timed"), lit(0)).alias("peak_hour_messages"),
            when(isnotnull("hour_limit"), count_if(is_over_limit)).alias(
                "hours_over_limit"
            ),
        )
        .drop("hour_limit")
    )


def compute_fatigue(
    messages: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate responses by how many messages the user was sent, across devices, in the preceding ``lookback``."""
    stages = ("opened", "purchased", "unsubscribed")
    user_send_counts = (
        messages.groupBy(extract_user_id().alias("user_id"), "sent_at")
        .agg(count("*").alias("messages"), *_stage_counts(*stages))
        .dropna(subset=["user_id", "sent_at"])
    )
    return (
        trailing_sum(
            user_send_counts,
            ["user_id"],
            "sent_at",
            "messages",
            lookback,
            "prior_messages",
        )
        .groupBy("prior_messages")
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("user_id").alias("users"),
            *(F.sum(stage).alias(stage) for stage in stages),
        )
    )


def find_opt_out_violations(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return messages sent after the client unsubscribed, complained or hard-bounced on the same channel."""
    channels = campaigns.filter(isnotnull("channel")).select(CAMPAIGN, "channel")
    message_cols = ["message_id", "client_id", "channel", CAMPAIGN, "sent_at"]
    messages_with_channel = skew_join(
        messages.filter(isnotnull("client_id")), channels, [CAMPAIGN]
    )
    opted_out_at = least(*OPT_OUT_TIME_COLUMNS)
    reason = coalesce(
        *(when(col(name) == opted_out_at, name) for name in OPT_OUT_TIME_COLUMNS)
    )
    with ScratchFolder(messages.sparkSession) as scratch:
        sends = scratch.save(
            messages_with_channel.select(*message_cols, *OPT_OUT_TIME_COLUMNS)
        )
        opt_outs = (
            sends.filter(opted_out_at.isNotNull())
            .groupBy("client_id", "channel")
            .agg(*(F.min(name).alias(name) for name in OPT_OUT_TIME_COLUMNS))
            .select(
                "client_id",
                "channel",
                opted_out_at.alias("opted_out_at"),
                reason.alias("reason"),
            )
        )
        violations = skew_join(sends, opt_outs, ["client_id", "channel"]).filter(
            col("sent_at") > col("opted_out_at")
        )
        return materialize(violations.select(*message_cols, "opted_out_at", "reason"))
