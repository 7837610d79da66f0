"""Purchase propensity model for messages, using only features available at send time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    regexp_extract,
    when,
)

from shopreach.analytics.messaging import STAGE_TIME_COLUMNS
from shopreach.functions.identifiers import extract_user_id
from shopreach.functions.measures import false_if_null
from shopreach.functions.times import month_index
from shopreach.operators.joins import skew_join
from shopreach.schemas import CAMPAIGN, SUBJECT_FLAGS
from shopreach.sources.scratch import ScratchFolder

RESPONSES = ("opened", "clicked", "purchased")
HISTORY_KEYS = ("user_id", CAMPAIGN)
FEATURES = (
    "message_type",
    "channel",
    "is_customer",
    *SUBJECT_FLAGS,
    *(f"{key}_{response}" for key in HISTORY_KEYS for response in RESPONSES),
)

# Pseudo-count added to both observed and expected responses to smooth the history features.
PRIOR_RESPONSES = 2.0
NUM_HASHED_FEATURES = 4096
REGULARISATION = 0.003


def _compute_history_features(
    sends: DataFrame, key: str, base_rates: Mapping[str, float]
) -> DataFrame:
    """Compute the log ratio of observed to expected responses in earlier periods, per ``key`` and period."""
    history_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period_counts = sends.groupBy(key, "period").agg(
        count("*").alias("sent"),
        *(count_if(response).alias(response) for response in RESPONSES),
    )

    def log_lift(response: str) -> Column:
        observed, sent = (
            coalesce(F.sum(name).over(history_window), lit(0))
            for name in (response, "sent")
        )
        return log(
            (observed + PRIOR_RESPONSES)
            / (sent * base_rates[response] + PRIOR_RESPONSES)
        )

    return period_counts.select(
        key,
        "period",
        *(log_lift(response).alias(f"{key}_{response}") for response in RESPONSES),
    )


def build_examples(
    messages: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    cutoff: date,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Build one row of :data:`FEATURES` per sent message, with a ``purchased`` label and an ``is_training`` flag.

    Each month before the cutoff is a period, and everything from the cutoff on is one final period. History features
    use earlier periods only, so they leak neither a message's own outcome nor any outcome from the holdout period.
    """
    sent_at = col("sent_at")
    is_training = sent_at.cast("date") < cutoff
    scratch = scratch or ScratchFolder(messages.sparkSession)
    sends = scratch.save(
        messages.filter(sent_at.isNotNull()).select(
            "message_id",
            CAMPAIGN,
            "sent_at",
            extract_user_id().alias("user_id"),
            is_training.alias("is_training"),
            when(is_training, month_index(sent_at))
            .otherwise(month_index(lit(cutoff)) + 1)
            .alias("period"),
            *(
                isnotnull(STAGE_TIME_COLUMNS[response]).alias(response)
                for response in RESPONSES
            ),
        )
    )
    rates = sends.filter("is_training").agg(
        *(avg(col(name).cast("int")).alias(name) for name in RESPONSES)
    )
    base_rates = rates.fillna(0).first().asDict()

    joined = skew_join(
        skew_join(sends, campaigns, [CAMPAIGN], "left"), customers, ["user_id"], "left"
    )
    for key in HISTORY_KEYS:
        joined = skew_join(
            joined,
            _compute_history_features(sends, key, base_rates),
            [key, "period"],
            "left",
        )
    first_purchase = col("first_purchase_date")
    flags = {
        "is_customer": (first_purchase < sent_at)
        & (first_purchase.cast("date") < cutoff),
        **{name: col(name) for name in SUBJECT_FLAGS},
    }
    examples = joined.withColumns(
        {
            "message_type": regexp_extract(CAMPAIGN, r"(?s)\A(.*)_", 1),
            **{
                name: false_if_null(flag).cast("double") for name, flag in flags.items()
            },
        }
    )
    return scratch.replace(
        sends, examples.select("message_id", "is_training", "purchased", *FEATURES)
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features.

    Adds one pseudo-observation of weight 0.5 per class (the Jeffreys prior), so fitting works even without purchases.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("purchased")
    )
    weighted = train_df.withColumn("weight", lit(1.0)).unionByName(
        prior.withColumn("weight", lit(0.5)), allowMissingColumns=True
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            regParam=REGULARISATION,
            weightCol="weight",
            probabilityCol="chances",
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(
        weighted.withColumn("label", col("purchased").cast("double"))
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted purchase ``probability`` to rows from :func:`build_examples`."""
    return model.transform(df).select(
        *df.columns, vector_to_array("chances")[1].alias("probability")
    )


def predict_type_rate_baseline(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Predict ``probability`` as the training purchase rate per message type, or the overall rate for unseen types."""
    rate = avg(col("purchased").cast("int")).alias("probability")
    overall_rate = train_df.agg(rate).first().probability or 0.0
    rates_by_type = train_df.groupBy("message_type").agg(rate)
    return skew_join(df, rates_by_type, ["message_type"], "left").fillna(
        overall_rate, ["probability"]
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the purchase predictions, or None unless both classes are present."""
    if predictions.select("purchased").distinct().count() < 2:
        return None
    labelled = predictions.select(
        "probability", col("purchased").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
