"""Customer analytics: cohort retention and RFM scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    unix_date,
    when,
)

from shopreach.functions.identifiers import extract_user_id
from shopreach.functions.measures import sum_prices
from shopreach.functions.times import month_index, month_start
from shopreach.operators.ordered import with_running_aggregate
from shopreach.schemas import MONEY_TOTAL, PURCHASE
from shopreach.sources.scratch import materialize


def get_first_purchase_dates(client_first_purchases: DataFrame) -> DataFrame:
    """Per user who has bought, the earliest ``first_purchase_date`` over all their devices."""
    per_user = client_first_purchases.groupBy(extract_user_id().alias("user_id"))
    return per_user.agg(
        F.min("first_purchase_date").alias("first_purchase_date")
    ).dropna()


def compute_cohort_retention(
    actions: DataFrame, client_first_purchases: DataFrame
) -> DataFrame:
    """Compute monthly buyers, revenue and retention for each first-purchase cohort, from its cohort month onward."""
    user_cohorts = get_first_purchase_dates(client_first_purchases).select(
        "user_id", month_start(col("first_purchase_date")).alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    user_months = (
        actions.filter(col("event_type") == PURCHASE)
        .groupBy("user_id", month_index(col("event_time")).alias("month"))
        .agg(F.sum("price").alias("spend"))
        .join(user_cohorts, "user_id")
        .withColumn("months_since", col("month") - month_index(col("cohort_month")))
        .filter(col("months_since") >= 0)
    )
    month_zero_rows = cohort_sizes.select("cohort_month", lit(0).alias("months_since"))
    return (
        user_months.unionByName(month_zero_rows, allowMissingColumns=True)
        .groupBy("cohort_month", "months_since")
        .agg(count("user_id").alias("buyers"), sum_prices("spend").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_users", "buyers", "revenue")
        .withColumn("retention", col("buyers") / col("cohort_users"))
    )


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column], buyer_count: int, num_buckets: int
) -> dict[str, list]:
    """Return, per metric, the minimum value that reaches at least each score above 1, based on exact ranks."""
    histogram = materialize(
        buyers.select(
            *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    count_below = col("no_better") - col("count")
    thresholds = [
        F.min(when(count_below * num_buckets >= bucket * buyer_count, col("merit")))
        for bucket in range(1, num_buckets)
    ]
    cumulative_counts = with_running_aggregate(
        histogram, ["score"], "merit", F.sum, col("count"), "no_better"
    )
    return dict(
        cumulative_counts.groupBy("score")
        .agg(array_compact(array(*thresholds)))
        .collect()
    )


def compute_rfm_scores(actions: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer on recency, frequency and spend by the fraction of buyers who rank strictly lower.

    Only the few thresholds between scores are computed, which avoids sorting or joining buyers by metric value.
    """
    buyers = materialize(
        actions.filter(
            (col("event_type") == PURCHASE)
            & isnotnull("user_id")
            & isnotnull("event_time")
        )
        .groupBy("user_id")
        .agg(
            F.max("event_time").cast("date").alias("last_day"),
            count_distinct("event_time").alias("order_count"),
            sum_prices("price").alias("spend"),
        )
    )
    buyer_count, latest_day = buyers.agg(
        count("*"), F.max(unix_date("last_day"))
    ).first()
    recency = lit(latest_day).cast("int") - unix_date("last_day")
    metrics = {
        "recency_score": -recency,
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    thresholds = _compute_score_thresholds(buyers, metrics, buyer_count, num_buckets)
    scores = {
        name: sum(
            (
                (metric >= threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            lit(1),
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores).select(
        "user_id", recency.alias("recency_days"), "order_count", "spend", *scores
    )
