"""Model queries over a directory of raw exports. Fitted models are saved, then reloaded for prediction.

Without an ``output_dir``, models and reports go to a temporary directory that lasts as long as the application.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shopreach.analytics.customers import get_first_purchase_dates
from shopreach.analytics.favourites import filter_interactions
from shopreach.analytics.queries import HOLDOUT_START
from shopreach.frames import create_local_frame
from shopreach.functions.parsing import read_time
from shopreach.learning import propensity, recommender, segments
from shopreach.learning.uplift import estimate_uplift
from shopreach.models import relational
from shopreach.models.shop import Shop
from shopreach.schemas import DOUBLE, TEXT, make_schema
from shopreach.sources.csv_files import write_csv
from shopreach.sources.filesystem import join_path
from shopreach.sources.publishing import new_version, publish_parquet
from shopreach.sources.scratch import ScratchFolder, materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _write_evaluation_report(evaluation: DataFrame, path: str) -> None:
    """Log the evaluation metrics and write them as CSV, with one row each for the model and its baseline."""
    rows = evaluation.collect()
    for row in rows:
        log.info("held-out result: %s", row.asDict())
    write_csv(
        create_local_frame(evaluation.sparkSession, rows, evaluation.schema), path
    )


def learned_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Recommend five unseen products per user active before the cutoff. Later events are only used for hit rates."""
    events = Shop(spark, data_dir).raw["raw_events"].filter(isnotnull("product_id"))
    event_date = read_time("event_time").cast("date")
    train_df, holdout_df = (
        filter_interactions(events).filter(condition)
        for condition in (event_date < cutoff, event_date >= cutoff)
    )

    with new_version(spark, resolve_output_folder(spark, output_dir)) as version_dir:
        recommender.fit(train_df, relational.categories(train_df)).save(
            join_path(version_dir, "model")
        )
        model = recommender.CategoryAffinityModel.load(
            spark, join_path(version_dir, "model")
        )
        recommendations = {
            "taste": materialize(model.recommend()),
            "popularity": model.popularity_only().recommend(),
        }
        _write_evaluation_report(
            recommender.compute_hit_rates(recommendations, model.seen, holdout_df),
            join_path(version_dir, "evaluation"),
        )
    return recommendations["taste"]


def message_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Train on messages sent before the cutoff and predict the purchase probability of those sent on or after it."""
    shop = Shop(spark, data_dir)
    campaigns = shop.campaigns.join(
        relational.get_first_versions(shop.tables["subject_attributes"]),
        "campaign_type_id",
    )
    with ScratchFolder(spark) as scratch, new_version(
        spark, resolve_output_folder(spark, output_dir)
    ) as version_dir:
        examples = propensity.build_examples(
            shop.messages,
            campaigns,
            get_first_purchase_dates(shop.first_purchases),
            cutoff,
            scratch,
        )
        train_df = examples.filter("is_training")
        holdout_df = examples.filter(~col("is_training"))
        propensity.fit(train_df).save(join_path(version_dir, "model"))
        predictions = propensity.score(
            PipelineModel.load(join_path(version_dir, "model")), holdout_df
        )
        auc_scores = [
            ("logistic_regression", propensity.area_under_roc(predictions)),
            (
                "rate_by_message_type",
                propensity.area_under_roc(
                    propensity.predict_type_rate_baseline(train_df, holdout_df)
                ),
            ),
        ]
        _write_evaluation_report(
            create_local_frame(
                spark, auc_scores, make_schema(model=TEXT, area_under_roc=DOUBLE)
            ),
            join_path(version_dir, "evaluation"),
        )
        return materialize(predictions.select("message_id", "purchased", "probability"))


def shopper_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each shopper's activity profile, assigned to one of six behavioural segments."""
    profiles = materialize(
        segments.build_activity_profiles(Shop(spark, data_dir).actions)
    )
    centroids = publish_parquet(
        segments.fit_centroids(profiles), resolve_output_folder(spark, output_dir)
    )
    return segments.assign(profiles, centroids)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental purchases against a control group of similar non-recipients."""
    shop = Shop(spark, data_dir)
    users = shop.tables["users"].join(
        get_first_purchase_dates(shop.first_purchases), "user_id", "left"
    )
    return estimate_uplift(shop.tables["messages"], shop.actions, shop.campaigns, users)
