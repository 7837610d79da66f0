"""Denormalize the cleaned tables into five nested collections, for consumers that fetch a whole user or campaign."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnotnull, sort_array, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from shopreach.frames import Frames, LazyFrames
from shopreach.functions.times import WRAPPED_TIME, format_iso_timestamp, wrap_time
from shopreach.models.relational import get_latest_attributes
from shopreach.operators.joins import to_bidirectional_edges, nest_children, skew_join
from shopreach.schemas import (
    BIGINT,
    BULK_FIELDS,
    INT,
    MESSAGE_TIMESTAMP_COLUMNS,
    DOUBLE,
    ROW_ORDER,
    SUBJECT_FIELDS,
    TEXT,
    TIMESTAMP,
    make_schema,
)


def _schema_with_string_timestamps(fields: Mapping[str, DataType]) -> StructType:
    return make_schema(
        **{
            name: TEXT if data_type == TIMESTAMP else data_type
            for name, data_type in fields.items()
        }
    )


DEVICE_SCHEMA = make_schema(
    client_id=BIGINT,
    device_id=BIGINT,
    first_purchase_date=TEXT,
    platform=TEXT,
    email_provider=TEXT,
    stream=TEXT,
)
COLLECTION_SCHEMAS = {
    "users": make_schema(
        user_id=BIGINT, friends=ArrayType(BIGINT), devices=ArrayType(DEVICE_SCHEMA)
    ),
    "products": make_schema(
        _id=TEXT, product_id=BIGINT, brand=TEXT, category_id=BIGINT, category_code=TEXT
    ),
    "events": make_schema(
        event_time=WRAPPED_TIME,
        event_type=TEXT,
        product_id=BIGINT,
        user_id=BIGINT,
        user_session=TEXT,
        price=DOUBLE,
    ),
    "campaigns": make_schema(
        _id=TEXT,
        campaign_id=BIGINT,
        campaign_type=TEXT,
        channel=TEXT,
        topic=TEXT,
        position=INT,
        bulk_attributes=_schema_with_string_timestamps(BULK_FIELDS),
        subject_attributes=make_schema(**SUBJECT_FIELDS),
    ),
    "messages": make_schema(
        _id=TEXT,
        campaign_id=TEXT,
        client_id=BIGINT,
        sent_at=WRAPPED_TIME,
        **dict.fromkeys(MESSAGE_TIMESTAMP_COLUMNS[1:], TEXT),
    ),
}

# Fill values for null fields in device sub-documents.
DEVICE_DEFAULTS = {"device_id": -1, "stream": ""}


def user_documents(
    users: DataFrame, user_friends: DataFrame, user_devices: DataFrame
) -> DataFrame:
    """Build one document per known user, with sorted ``friends`` (known or not) and ``devices`` sorted by client id."""
    friends = to_bidirectional_edges(
        user_friends, "user_id_1", "user_id_2"
    ).withColumnRenamed("src", "user_id")
    devices = user_devices.fillna(DEVICE_DEFAULTS).withColumn(
        "first_purchase_date", format_iso_timestamp("first_purchase_date")
    )
    users_with_friends = nest_children(users, friends, "user_id", col("dst"), "friends")
    return nest_children(
        users_with_friends,
        devices,
        "user_id",
        struct(*DEVICE_SCHEMA.fieldNames()),
        "devices",
    )


def user_client_documents(user_devices: DataFrame) -> DataFrame:
    """Build user documents containing only ``user_id`` and ``devices.client_id``.

    Spark prunes nested fields when it reads stored documents, but not while it is still building them.
    """
    with_user = user_devices.filter(isnotnull("user_id"))
    return with_user.groupBy("user_id").agg(
        sort_array(collect_list(struct("client_id"))).alias("devices")
    )


def product_documents(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build one document per product listing, with its category code inlined."""
    enriched_products = skew_join(products, categories, ["category_id"], "left")
    return enriched_products.withColumnRenamed("id", "_id").select(
        COLLECTION_SCHEMAS["products"].fieldNames()
    )


def event_documents(events: DataFrame) -> DataFrame:
    """Build one document per event. The ``_id`` is assigned when events are loaded into a document store."""
    converted = events.withColumns(
        {"event_time": wrap_time("event_time"), "price": col("price").cast(DOUBLE)}
    )
    return converted.select(COLLECTION_SCHEMAS["events"].fieldNames())


def _build_subdocuments(
    attributes: DataFrame, fields: Mapping[str, DataType], output_column: str
) -> DataFrame:
    """Build attribute structs before the join, so an unmatched campaign gets a null rather than a struct of nulls."""
    columns = [
        (
            format_iso_timestamp(field).alias(field)
            if fields[field] == TIMESTAMP
            else field
        )
        for field in fields
    ]
    return get_latest_attributes(attributes).select(
        "campaign_type_id", struct(*columns).alias(output_column)
    )


def campaign_documents(
    campaigns: DataFrame, bulk_attributes: DataFrame, subject_attributes: DataFrame
) -> DataFrame:
    """Build one document per campaign version, embedding the latest bulk and subject attributes."""
    for subdocuments in (
        _build_subdocuments(bulk_attributes, BULK_FIELDS, "bulk_attributes"),
        _build_subdocuments(subject_attributes, SUBJECT_FIELDS, "subject_attributes"),
    ):
        campaigns = skew_join(campaigns, subdocuments, ["campaign_type_id"], "left")
    return campaigns.withColumnRenamed("campaign_type_id", "_id").select(
        COLLECTION_SCHEMAS["campaigns"].fieldNames()
    )


def message_documents(messages: DataFrame) -> DataFrame:
    """Build one document per message row, with ``campaign_id`` referencing the campaign document's ``_id``.

    The row order column is retained so that the collection can be exported in consecutive chunks.
    """
    return messages.select(
        col("message_id").alias("_id"),
        col("campaign_type_id").alias("campaign_id"),
        "client_id",
        wrap_time("sent_at").alias("sent_at"),
        *(
            format_iso_timestamp(name).alias(name)
            for name in MESSAGE_TIMESTAMP_COLUMNS[1:]
        ),
        ROW_ORDER,
    )


def build_collections(tables: Frames) -> Frames:
    """Return the five collections as lazy views of the cleaned tables."""
    return LazyFrames(
        users=lambda: user_documents(
            tables["users"], tables["user_friends"], tables["user_devices"]
        ),
        products=lambda: product_documents(tables["products"], tables["categories"]),
        events=lambda: event_documents(tables["events"]),
        campaigns=lambda: campaign_documents(
            tables["campaigns"], tables["bulk_attributes"], tables["subject_attributes"]
        ),
        messages=lambda: message_documents(tables["messages"]),
    )
