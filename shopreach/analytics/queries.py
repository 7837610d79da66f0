"""Entry points for running analytics queries on a directory of raw exports."""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from shopreach.analytics import (
    attribution,
    customers,
    favourites,
    messaging,
    shopping,
    sketches,
    summaries,
)
from shopreach.analytics.experiments import compare_variants
from shopreach.frames import Frames
from shopreach.models import relational
from shopreach.models.documents import event_documents, user_client_documents
from shopreach.models.graph import build_delivery_graph
from shopreach.models.shop import Shop
from shopreach.operators.ranking import POSITION
from shopreach.schemas import TRIGGER
from shopreach.sources.filesystem import join_path
from shopreach.sources.json_files import read_json, write_json
from shopreach.sources.publishing import new_version, publish_parquet
from shopreach.sources.scratch import ScratchFolder, resolve_output_folder

# First day of the holdout period, which backtests and models use for evaluation rather than training.
HOLDOUT_START = date(2024, 6, 1)

# File name, grouping column and metric columns of the order-line table used by the metric queries.
ORDER_LINES_FILE = "lineitem.parquet"
ORDER_LINE_GROUPS = ("l_returnflag",)
ORDER_LINE_METRICS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def _select_favourites_documents(shop: Shop) -> Frames:
    """Select only the document collections and fields needed to compute favourites."""
    return {
        "events": event_documents(shop.actions),
        "products": shop.documents["products"],
        "users": user_client_documents(shop.device_owners),
    }


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products each client's user viewed or purchased most, with one row per product category."""
    shop = Shop(spark, data_dir)
    table_overrides = {"events": shop.actions, "user_devices": shop.device_owners}
    return favourites.favourites_from_tables(ChainMap(table_overrides, shop.tables))


def top_products_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listings of each client's user, using the document model."""
    return favourites.favourites_from_documents(
        _select_favourites_documents(Shop(spark, data_dir))
    )


def compare_top_product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the favourite listings that differ between the relational and document models."""
    shop = Shop(spark, data_dir)
    return favourites.find_favourite_differences(
        shop.tables, _select_favourites_documents(shop)
    )


def recommendation_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per client with its top three listings, then read them back as flattened rows."""
    documents = favourites.build_recommendation_documents(
        _select_favourites_documents(Shop(spark, data_dir))
    )
    with new_version(spark, resolve_output_folder(spark, output_dir)) as path:
        write_json(documents, path)
    exploded = read_json(spark, [path], documents.schema).select(
        "client_id", posexplode("top_recommendations").alias("index", "listing")
    )
    return exploded.select("client_id", (col("index") + 1).alias(POSITION), "listing.*")


def top_products_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well past favourites predict later purchases, compared with a popularity baseline."""
    return favourites.backtest(Shop(spark, data_dir).actions, HOLDOUT_START)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each order-line metric by return flag."""
    order_lines = spark.read.parquet(join_path(data_dir, ORDER_LINES_FILE))
    return summaries.summarize_metrics(
        order_lines, ORDER_LINE_GROUPS, ORDER_LINE_METRICS
    )


def metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the means from :func:`metric_summary` into a matrix of return flags by metrics."""
    return summaries.pivot_means(
        metric_summary(spark, data_dir), ORDER_LINE_GROUPS, ORDER_LINE_METRICS
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's messages at every funnel stage, from send to purchase and opt-out."""
    shop = Shop(spark, data_dir)
    return messaging.compute_funnel(shop.messages, shop.campaigns)


def deliverability_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate email campaign bounces, blocks and complaints by mailbox provider and month."""
    shop = Shop(spark, data_dir)
    devices = relational.extract_device_attributes(shop.raw["raw_messages"])
    return messaging.compute_deliverability(shop.messages, shop.campaigns, devices)


def subject_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open rates with and without each subject-line feature, per channel."""
    shop = Shop(spark, data_dir)
    subjects = relational.get_first_versions(shop.tables["subject_attributes"])
    return messaging.compute_subject_lift(shop.messages, shop.campaigns, subjects)


def response_by_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message engagement by channel, send weekday and send hour."""
    shop = Shop(spark, data_dir)
    return messaging.compute_send_time_response(shop.messages, shop.campaigns)


def bulk_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit bulk campaigns against their planned size, send window and hourly limit."""
    shop = Shop(spark, data_dir)
    return messaging.audit_bulk_campaigns(shop.messages, shop.graph["Campaign"])


def message_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate responses by how many messages the user was sent in the preceding week."""
    return messaging.compute_fatigue(Shop(spark, data_dir).messages)


def sends_after_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages sent after the client opted out of the channel."""
    shop = Shop(spark, data_dir)
    return messaging.find_opt_out_violations(shop.messages, shop.campaigns)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the message its buyer last clicked in the preceding seven days."""
    shop = Shop(spark, data_dir)
    return attribution.attribute_last_click(shop.actions, shop.messages)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by campaign using last-click attribution."""
    return attribution.aggregate_campaign_revenue(purchase_attribution(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's linear multi-touch and last-click credit over a seven-day attribution window."""
    shop = Shop(spark, data_dir)
    return attribution.attribute_multi_touch(shop.actions, shop.messages)


def ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether one variant of each A/B-tested campaign has a significantly higher open, click or purchase rate."""
    shop = Shop(spark, data_dir)
    return compare_variants(
        shop.messages, shop.graph["Campaign"], shop.raw["message_variants"]
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products left in the cart for 24 hours, with the send time of any follow-up trigger message."""
    shop = Shop(spark, data_dir)
    trigger_messages = relational.messages(
        shop.raw["raw_messages"].filter(col("message_type") == TRIGGER)
    )
    return attribution.find_abandoned_cart_items(shop.actions, trigger_messages)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each browsing session's progress through the view, cart and purchase funnel."""
    return shopping.summarize_sessions(Shop(spark, data_dir).actions)


def category_revenue_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly purchases, buyers and revenue at every level of the category tree."""
    shop = Shop(spark, data_dir)
    return shopping.rollup_category_revenue(shop.actions, shop.tables["categories"])


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history, with the effective date range of each price."""
    return shopping.build_price_history(Shop(spark, data_dir).actions)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs purchased in the same session more than once, with their lift."""
    return shopping.find_basket_pairs(Shop(spark, data_dir).actions)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with high user overlap."""
    return shopping.find_similar_products(Shop(spark, data_dir).actions)


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of first-time buyers."""
    shop = Shop(spark, data_dir)
    return customers.compute_cohort_retention(shop.actions, shop.first_purchases)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend (RFM)."""
    return customers.compute_rfm_scores(Shop(spark, data_dir).actions)


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one sketch per campaign and day, then estimate daily, monthly and overall reach from those sketches."""
    daily_sketches = sketches.build_daily_reach_sketches(
        Shop(spark, data_dir).tables["messages"]
    )
    return sketches.estimate_reach_by_period(
        publish_parquet(daily_sketches, resolve_output_folder(spark, output_dir))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of campaign topics."""
    shop = Shop(spark, data_dir)
    return sketches.estimate_topic_overlap(shop.tables["messages"], shop.campaigns)


def approx_response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from send to open, click and purchase, per channel."""
    shop = Shop(spark, data_dir)
    return sketches.estimate_response_delays(shop.messages, shop.campaigns)
