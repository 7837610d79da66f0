"""Significance testing for A/B-tested campaign variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from shopreach.functions.identifiers import extract_user_id
from shopreach.functions.measures import false_if_null
from shopreach.functions.parsing import parse_columns
from shopreach.operators.dedup import first_per_key
from shopreach.operators.joins import filter_known_keys
from shopreach.operators.ranking import POSITION, top_k
from shopreach.schemas import CAMPAIGN, ROW_ORDER, TEXT

METRICS = ("opened_first_time_at", "clicked_first_time_at", "purchased_at")
CRITICAL_Z = 1.96
MIN_USERS = 30


def _aggregate_variants(
    messages: DataFrame, ab_campaigns: DataFrame, message_variants: DataFrame
) -> DataFrame:
    """Count users and per-metric responders by campaign and variant, excluding users exposed to multiple variants."""
    parsed_variants = message_variants.select(
        *parse_columns(message_id=TEXT, variant=TEXT), ROW_ORDER
    )
    assignments = first_per_key(parsed_variants, ["message_id"]).dropna()
    user_outcomes = (
        filter_known_keys(
            messages.join(assignments, "message_id"), CAMPAIGN, ab_campaigns, CAMPAIGN
        )
        .groupBy(CAMPAIGN, extract_user_id().alias("user_id"))
        .agg(
            when(F.min("variant") == F.max("variant"), F.min("variant")).alias(
                "variant"
            ),
            *(bool_or(isnotnull(metric)).alias(metric) for metric in METRICS),
        )
    )
    responder_counts = (count_if(metric).alias(metric) for metric in METRICS)
    return (
        user_outcomes.dropna()
        .groupBy(CAMPAIGN, "variant")
        .agg(count("*").alias("users"), *responder_counts)
    )


def compare_variants(
    messages: DataFrame, campaigns: DataFrame, message_variants: DataFrame
) -> DataFrame:
    """Run a two-proportion z-test on the top two variants for each ``ab_test`` campaign and metric.

    ``messages`` and ``campaigns`` must have one row per key. Rates are per user, not per message, and users exposed
    to multiple variants are excluded. Ties on rate go to the variant that sorts first.
    """
    ab_campaigns = campaigns.filter("ab_test").select(CAMPAIGN)
    variants = _aggregate_variants(messages, ab_campaigns, message_variants)
    rates = variants.unpivot(
        [CAMPAIGN, "variant", "users"], METRICS, "metric", "responders"
    ).withColumn("rate", col("responders") / col("users"))
    top_variants = (
        top_k(rates, [CAMPAIGN, "metric"], [desc("rate"), "variant"], 2)
        .groupBy(CAMPAIGN, "metric")
        .agg(
            *(
                F.max(when(col(POSITION) == position, col(name))).alias(
                    f"{prefix}_{name}"
                )
                for position, prefix in enumerate(("best", "second"), start=1)
                for name in ("variant", "users", "rate")
            ),
            (F.sum("responders") / F.sum("users")).alias("pooled"),
        )
    )
    variance = (
        col("pooled")
        * (1 - col("pooled"))
        * (1 / col("best_users") + 1 / col("second_users"))
    )
    has_min_sample_size = least("best_users", "second_users") >= MIN_USERS
    return (
        ab_campaigns.join(
            variants.groupBy(CAMPAIGN).agg(count("*").alias("variants")),
            CAMPAIGN,
            "left",
        )
        .fillna(0, ["variants"])
        .withColumn("metric", explode(lit(list(METRICS))))
        .join(top_variants, [CAMPAIGN, "metric"], "left")
        .withColumn(
            "z_score", try_divide(col("best_rate") - col("second_rate"), sqrt(variance))
        )
        .withColumn(
            "significant",
            false_if_null((col("z_score") > CRITICAL_Z) & has_min_sample_size),
        )
        .drop("pooled")
    )
