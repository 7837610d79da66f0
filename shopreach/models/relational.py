"""Clean and normalize the raw exports into ten relational tables.

Cleaning casts values and removes redundancy. It does not reject records: duplicate keys and orphan rows are
kept for the quality checks to report and the warehouse load to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, col, isnotnull, lit, when

from shopreach.frames import Frames, LazyFrames, union_all
from shopreach.functions.identifiers import (
    extract_device_id,
    extract_user_id,
    composite_key,
)
from shopreach.functions.measures import false_if_null
from shopreach.functions.parsing import empty_to_null, parse_columns, read_time
from shopreach.operators.dedup import (
    distinct_versions,
    first_per_key,
    last_per_key,
    most_complete_per_key,
)
from shopreach.schemas import (
    BULK,
    BULK_FIELDS,
    DEVICE_ATTRIBUTES,
    BOOLEAN,
    INT,
    LIFECYCLE_FIELDS,
    PRICE,
    ROW_ORDER,
    SUBJECT_FIELDS,
    TABLES,
    TEXT,
    TIMESTAMP,
)


def _campaign_key(
    campaign_type: str = "campaign_type", campaign_id: str = "id"
) -> Column:
    return composite_key(empty_to_null(campaign_type), campaign_id).alias(
        "campaign_type_id"
    )


def users(raw_messages: DataFrame, raw_first_purchase: DataFrame) -> DataFrame:
    """Return the distinct users whose clients have a message or a purchase. Events and friendships are not used."""
    clients = raw_messages.select("client_id").union(
        raw_first_purchase.select("client_id")
    )
    return clients.select(extract_user_id().alias("user_id")).dropna().distinct()


def first_purchases(raw_first_purchase: DataFrame) -> DataFrame:
    """The earliest readable ``first_purchase_date`` of each client."""
    earliest_date = F.min(read_time("first_purchase_date")).alias("first_purchase_date")
    return (
        raw_first_purchase.filter(col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(earliest_date)
    )


def device_owners(raw_messages: DataFrame) -> DataFrame:
    """Map each messaged client to its user. Most queries need only this part of the device table."""
    clients = raw_messages.select("client_id").filter(isnotnull("client_id")).distinct()
    return clients.withColumn("user_id", extract_user_id())


def extract_device_attributes(raw_messages: DataFrame) -> DataFrame:
    """Return each client's device attributes from the message where they are most complete. Supports streaming."""
    attribute_cols = parse_columns(**dict.fromkeys(DEVICE_ATTRIBUTES, TEXT))
    devices = raw_messages.filter(col("client_id").isNotNull()).select(
        "client_id", *attribute_cols, ROW_ORDER
    )
    if not devices.isStreaming:
        devices = distinct_versions(devices)
    return most_complete_per_key(devices, ["client_id"], DEVICE_ATTRIBUTES).drop(
        ROW_ORDER
    )


def user_devices(
    device_attributes: DataFrame, client_first_purchases: DataFrame
) -> DataFrame:
    """Enrich device attributes with the user id, device id and device-level first purchase date."""
    return (
        device_attributes.join(client_first_purchases, "client_id", "left")
        .withColumns({"user_id": extract_user_id(), "device_id": extract_device_id()})
        .select(TABLES["user_devices"].columns)
    )


def user_friends(raw_friends: DataFrame) -> DataFrame:
    """Deduplicate friendships, ordering each pair with the smaller id first and nulls last."""
    pair = array_sort(array(*raw_friends.columns[:2]))
    return raw_friends.select(
        pair[0].alias("user_id_1"), pair[1].alias("user_id_2")
    ).distinct()


def categories(raw_events: DataFrame) -> DataFrame:
    """Return each category in the event log with its minimum category code."""
    # Spark uses sort-based aggregation for strings, so reduce the log to its few distinct pairs first.
    category_codes = raw_events.select(
        "category_id", *parse_columns(category_code=TEXT)
    ).distinct()
    return first_per_key(category_codes, ["category_id"], "category_code")


def products(raw_events: DataFrame) -> DataFrame:
    """Return one listing per product and category in the event log, with its first non-null brand."""
    brands = distinct_versions(
        raw_events.select(
            "product_id", "category_id", *parse_columns(brand=TEXT), ROW_ORDER
        )
    )
    listings = first_per_key(
        brands, ["product_id", "category_id"], when(isnotnull("brand"), col(ROW_ORDER))
    )
    return listings.withColumn("id", composite_key("product_id", "category_id")).select(
        TABLES["products"].columns
    )


def parse_event_feed(feed: DataFrame) -> DataFrame:
    """Parse an event feed into typed columns, deriving ``user_id`` from the client if the column is missing.

    Analyses read this form. It keeps the category, and leaves ``event_type`` unchanged so that filters
    on it are pushed down to the scan.
    """
    user_id = (
        col("user_id")
        if "user_id" in feed.columns
        else extract_user_id().alias("user_id")
    )
    parsed_cols = parse_columns(event_time=TIMESTAMP, user_session=TEXT, price=PRICE)
    return feed.select(
        ROW_ORDER, "event_type", "product_id", "category_id", user_id, *parsed_cols
    )


def events(feed: DataFrame) -> DataFrame:
    """Build the events table with one row per feed row, including duplicates."""
    parsed_events = parse_event_feed(feed).withColumn(
        "event_type", empty_to_null("event_type")
    )
    return parsed_events.select(*TABLES["events"].columns, ROW_ORDER)


def union_event_feeds(feeds: Frames) -> DataFrame:
    """Union the events of several feeds, tagging each row with its source name in ``feed``."""
    return union_all(
        events(feed).select(
            lit(name).alias("feed"), ROW_ORDER, *TABLES["events"].columns
        )
        for name, feed in feeds.items()
    )


def campaigns(raw_campaigns: DataFrame) -> DataFrame:
    """Return all distinct versions of each campaign."""
    parsed_cols = parse_columns(
        campaign_type=TEXT, channel=TEXT, topic=TEXT, position=INT
    )
    return distinct_versions(
        raw_campaigns.select(
            _campaign_key(), col("id").alias("campaign_id"), *parsed_cols, ROW_ORDER
        )
    )


def messages(raw_messages: DataFrame) -> DataFrame:
    """Return one row per exported message state, with its campaign key and lifecycle timestamps."""
    return raw_messages.select(
        *parse_columns(message_id=TEXT),
        "client_id",
        _campaign_key("message_type", "campaign_id"),
        *parse_columns(**LIFECYCLE_FIELDS),
        ROW_ORDER,
    )


def bulk_attributes(raw_campaigns: DataFrame) -> DataFrame:
    """Return all distinct versions of the delivery settings for bulk campaigns."""
    bulk_campaigns = raw_campaigns.filter(col("campaign_type") == BULK)
    return distinct_versions(
        bulk_campaigns.select(_campaign_key(), *parse_columns(**BULK_FIELDS), ROW_ORDER)
    )


def subject_attributes(raw_campaigns: DataFrame) -> DataFrame:
    """Return all distinct versions of the subject-line attributes for campaigns of any type."""
    return distinct_versions(
        raw_campaigns.select(
            _campaign_key(), *parse_columns(**SUBJECT_FIELDS), ROW_ORDER
        )
    )


def clean_tables(raw: Frames) -> Frames:
    """Return the ten cleaned tables as lazy views over the raw exports."""
    return LazyFrames(
        users=lambda: users(raw["raw_messages"], raw["raw_first_purchase"]),
        user_devices=lambda: user_devices(
            extract_device_attributes(raw["raw_messages"]),
            first_purchases(raw["raw_first_purchase"]),
        ),
        user_friends=lambda: user_friends(raw["raw_friends"]),
        categories=lambda: categories(raw["raw_events"]),
        products=lambda: products(raw["raw_events"]),
        events=lambda: events(raw["raw_events"]),
        campaigns=lambda: campaigns(raw["raw_campaigns"]),
        messages=lambda: messages(raw["raw_messages"]),
        bulk_attributes=lambda: bulk_attributes(raw["raw_campaigns"]),
        subject_attributes=lambda: subject_attributes(raw["raw_campaigns"]),
    )


def first_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by message id, keeping the first exported state."""
    return first_per_key(
        messages_df.filter(isnotnull("message_id")), ["message_id"]
    ).drop(ROW_ORDER)


def get_first_versions(versions_df: DataFrame) -> DataFrame:
    """Return the first exported version for each campaign key in a campaign or attribute table."""
    return first_per_key(
        versions_df.filter(isnotnull("campaign_type_id")), ["campaign_type_id"]
    ).drop(ROW_ORDER)


def get_latest_attributes(attributes: DataFrame) -> DataFrame:
    """Return the last exported attributes for each campaign key, with null flags set to false."""
    flags = {
        field.name: false_if_null(field.name)
        for field in attributes.schema
        if field.dataType == BOOLEAN
    }
    keyed_df = attributes.filter(isnotnull("campaign_type_id"))
    return (
        last_per_key(keyed_df, ["campaign_type_id"]).drop(ROW_ORDER).withColumns(flags)
    )
