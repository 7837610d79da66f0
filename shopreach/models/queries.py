"""Queries that read a directory of raw exports and return tables, documents, vertices and edges as flat DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode_outer,
    to_json,
)

from shopreach.frames import union_all
from shopreach.models.relational import union_event_feeds
from shopreach.models.shop import Shop
from shopreach.operators.joins import nest_children
from shopreach.schemas import ROW_ORDER
from shopreach.sources.exports import read_exports


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users associated with the clients in messages and first purchases."""
    return Shop(spark, data_dir).tables["users"]


def build_user_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete record for each messaged device, with its user and first purchase date."""
    return Shop(spark, data_dir).tables["user_devices"]


def build_user_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported friendships as distinct ordered pairs."""
    return Shop(spark, data_dir).tables["user_friends"]


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category in the event log with a single category code."""
    return Shop(spark, data_dir).tables["categories"]


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (product, category) pair in the event log with a single brand."""
    return Shop(spark, data_dir).tables["products"]


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's event log with typed timestamps and prices."""
    return Shop(spark, data_dir).tables["events"].drop(ROW_ORDER)


def build_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each campaign, keyed by type and id."""
    return Shop(spark, data_dir).tables["campaigns"].drop(ROW_ORDER)


def build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message log with campaign keys and typed lifecycle timestamps."""
    return Shop(spark, data_dir).tables["messages"].drop(ROW_ORDER)


def build_bulk_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed delivery settings of bulk campaigns."""
    return Shop(spark, data_dir).tables["bulk_attributes"].drop(ROW_ORDER)


def build_subject_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed subject-line attributes of all campaigns."""
    return Shop(spark, data_dir).tables["subject_attributes"].drop(ROW_ORDER)


def unify_event_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the user-keyed and device-keyed feeds into one events table."""
    return union_event_feeds(
        read_exports(spark, data_dir, ["raw_events", "raw_device_events"])
    )


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode user documents into one row per device. Users with no devices get a single row at position 0."""
    documents = Shop(spark, data_dir).documents["users"]
    exploded = documents.select(
        "user_id",
        _comma_separated("friends"),
        posexplode_outer("devices").alias("index", "device"),
    )
    position = coalesce(col("index") + 1, lit(0)).alias("device_position")
    return exploded.select("user_id", position, "friends", "device.*")


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product listings with their category code inlined."""
    return Shop(spark, data_dir).documents["products"]


def event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event documents with the wrapped ``event_time`` serialized as JSON."""
    return (
        Shop(spark, data_dir)
        .documents["events"]
        .withColumn("event_time", to_json("event_time"))
    )


def campaign_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign documents with each sub-document flattened into a ``has_*`` presence flag and its fields."""
    documents = Shop(spark, data_dir).documents["campaigns"]
    for column in ("bulk_attributes", "subject_attributes"):
        documents = documents.select(
            "*", isnotnull(column).alias(f"has_{column}"), f"{column}.*"
        ).drop(column)
    return documents


def device_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per messaged client, with its user id."""
    return Shop(spark, data_dir).graph["Device"]


def category_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per category id, with its category code."""
    return Shop(spark, data_dir).graph["Category"]


def message_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per message id, with the lifecycle timestamps from its first row."""
    return Shop(spark, data_dir).graph["Message"]


def product_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per product, with a comma-separated list of its category ids."""
    graph = Shop(spark, data_dir).graph
    edges = graph["BELONGS_TO"].withColumnRenamed("src", "product_id")
    with_categories = nest_children(
        graph["Product"], edges, "product_id", col("dst"), "belongs_to"
    )
    return with_categories.select(
        *graph["Product"].columns, _comma_separated("belongs_to")
    )


def campaign_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per campaign, with its bulk and subject properties."""
    return Shop(spark, data_dir).graph["Campaign"]


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bidirectional friendship edges between known users."""
    return Shop(spark, data_dir).graph["FRIEND_WITH"]


def has_device_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from each user to the devices on which they were messaged."""
    return Shop(spark, data_dir).graph["HAS_DEVICE"]


def belongs_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from each product to its categories."""
    return Shop(spark, data_dir).graph["BELONGS_TO"]


def sent_message_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from each known campaign to its messages."""
    return Shop(spark, data_dir).graph["SENT_MESSAGE"]


def received_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges to each message from its recipient devices, plus shortcut edges from those devices' users."""
    graph = Shop(spark, data_dir).graph
    edge_sets = {"Device": "DEVICE_RECEIVED", "User": "USER_RECEIVED"}
    return union_all(
        graph[name].select(lit(label).alias("src_label"), "*")
        for label, name in edge_sets.items()
    )


def performed_event_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user-to-product edge per shop event by a known user."""
    return Shop(spark, data_dir).graph["PERFORMED_EVENT"].drop(ROW_ORDER)


def _comma_separated(ids: str) -> Column:
    return array_join(col(ids).cast("array<string>"), ",").alias(ids)
