"""Model the cleaned tables as a property graph: one DataFrame per vertex set and per ``(src, dst, ...)`` edge set.

An edge is kept only if both endpoints exist. Cleaning derives most vertices from the same rows as the edges, so
referential integrity is checked only for endpoints that can be missing. This avoids a self-join shuffle on message id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from shopreach.frames import Frames, LazyFrames
from shopreach.functions.identifiers import extract_user_id
from shopreach.models.relational import (
    get_latest_attributes,
    first_messages,
    get_first_versions,
)
from shopreach.operators.dedup import first_per_key
from shopreach.operators.joins import to_bidirectional_edges, filter_known_keys
from shopreach.operators.merge import update_matched
from shopreach.operators.sieve import BitmapFilter, duplicate_hashes, unmatched_hashes
from shopreach.schemas import (
    BIGINT,
    BULK_FIELDS,
    CAMPAIGN,
    LIFECYCLE_FIELDS,
    DOUBLE,
    ROW_ORDER,
    SUBJECT_FIELDS,
    TABLES,
    TEXT,
    TIMESTAMP,
    extend_schema,
    make_schema,
)
from shopreach.sources.scratch import ScratchFolder

# The first column of a vertex set is its key.
VERTEX_SCHEMAS = {
    "User": make_schema(user_id=BIGINT),
    "Device": make_schema(client_id=BIGINT, user_id=BIGINT),
    "Category": make_schema(category_id=BIGINT, category_code=TEXT),
    "Product": make_schema(
        product_id=BIGINT, composite_id=TEXT, category_id=BIGINT, brand=TEXT
    ),
    "Campaign": extend_schema(
        TABLES["campaigns"].schema, **BULK_FIELDS, **SUBJECT_FIELDS
    ),
    "Message": make_schema(message_id=TEXT, **LIFECYCLE_FIELDS),
}
EDGE_SCHEMAS = {
    "FRIEND_WITH": make_schema(src=BIGINT, dst=BIGINT),
    "HAS_DEVICE": make_schema(src=BIGINT, dst=BIGINT),
    "BELONGS_TO": make_schema(src=BIGINT, dst=BIGINT),
    "SENT_MESSAGE": make_schema(src=TEXT, dst=TEXT),
    "DEVICE_RECEIVED": make_schema(src=BIGINT, dst=TEXT),
    "USER_RECEIVED": make_schema(src=BIGINT, dst=TEXT),
    "PERFORMED_EVENT": make_schema(
        src=BIGINT,
        dst=BIGINT,
        event_time=TIMESTAMP,
        event_type=TEXT,
        user_session=TEXT,
        price=DOUBLE,
        row_ord=BIGINT,
    ),
}

# The source and destination vertex sets of each edge set.
EDGE_ENDPOINTS = {
    "FRIEND_WITH": ("User", "User"),
    "HAS_DEVICE": ("User", "Device"),
    "BELONGS_TO": ("Product", "Category"),
    "SENT_MESSAGE": ("Campaign", "Message"),
    "DEVICE_RECEIVED": ("Device", "Message"),
    "USER_RECEIVED": ("User", "Message"),
    "PERFORMED_EVENT": ("User", "Product"),
}


def _select_endpoints(df: DataFrame, src: Column | str, dst: str) -> DataFrame:
    return (
        df.select(src, dst)
        .toDF("src", "dst")
        .filter(isnotnull("src") & isnotnull("dst"))
    )


def _links(df: DataFrame, src: Column | str, dst: str) -> DataFrame:
    return _select_endpoints(df, src, dst).distinct()


def product_vertices(products: DataFrame) -> DataFrame:
    """Build one vertex per product from the listing with the lexicographically smallest id."""
    listings = products.filter(isnotnull("product_id")).withColumnRenamed(
        "id", "composite_id"
    )
    deduplicated = first_per_key(
        listings, ["product_id"], struct(isnull("composite_id"), "composite_id")
    )
    return deduplicated.select(VERTEX_SCHEMAS["Product"].fieldNames())


def base_campaign_vertices(campaigns: DataFrame) -> DataFrame:
    """Build one vertex per campaign key from its first version, with null bulk and subject properties."""
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in {**BULK_FIELDS, **SUBJECT_FIELDS}.items()
    }
    return get_first_versions(campaigns).withColumns(null_columns)


def set_campaign_properties(
    vertices: DataFrame, bulk_attributes: DataFrame, subject_attributes: DataFrame
) -> DataFrame:
    """Overwrite bulk and subject properties on campaigns that have a match in the corresponding attribute table."""
    join_keys = ["campaign_type_id"]
    with_bulk = update_matched(
        vertices, get_latest_attributes(bulk_attributes), join_keys, list(BULK_FIELDS)
    )
    return update_matched(
        with_bulk,
        get_latest_attributes(subject_attributes),
        join_keys,
        list(SUBJECT_FIELDS),
    )


def campaign_vertices(
    campaigns: DataFrame, bulk_attributes: DataFrame, subject_attributes: DataFrame
) -> DataFrame:
    """Build one vertex per campaign key with all its properties."""
    return set_campaign_properties(
        base_campaign_vertices(campaigns), bulk_attributes, subject_attributes
    )


def friend_edges(user_friends: DataFrame, users: DataFrame) -> DataFrame:
    """Build bidirectional edges for every friendship between known users."""
    valid_pairs = filter_known_keys(
        filter_known_keys(user_friends, "user_id_1", users, "user_id"),
        "user_id_2",
        users,
        "user_id",
    )
    return to_bidirectional_edges(valid_pairs, "user_id_1", "user_id_2")


def sent_message_edges(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build one edge per distinct (campaign, message) pair in ``messages``, dropping unknown campaigns."""
    return filter_known_keys(
        _links(messages, "campaign_type_id", "message_id"),
        "src",
        campaigns,
        "campaign_type_id",
    )


def _event_edges(events: DataFrame) -> DataFrame:
    edges = events.filter(isnotnull("product_id")).withColumnsRenamed(
        {"user_id": "src", "product_id": "dst"}
    )
    return edges.withColumn("price", col("price").cast(DOUBLE)).select(
        EDGE_SCHEMAS["PERFORMED_EVENT"].fieldNames()
    )


def performed_event_edges(events: DataFrame, users: DataFrame) -> DataFrame:
    """Build one user-to-product edge per event by a known user. Row order distinguishes otherwise identical edges."""
    return filter_known_keys(_event_edges(events), "src", users, "user_id")


def build_property_graph(tables: Frames) -> Frames:
    """Return the six vertex sets and seven edge sets as lazy views of the cleaned tables."""
    return LazyFrames(
        User=lambda: tables["users"],
        Device=lambda: tables["user_devices"].select("client_id", "user_id"),
        Category=lambda: tables["categories"].filter(isnotnull("category_id")),
        Product=lambda: product_vertices(tables["products"]),
        Campaign=lambda: campaign_vertices(
            tables["campaigns"], tables["bulk_attributes"], tables["subject_attributes"]
        ),
        Message=lambda: first_messages(tables["messages"]).select(
            VERTEX_SCHEMAS["Message"].fieldNames()
        ),
        FRIEND_WITH=lambda: friend_edges(tables["user_friends"], tables["users"]),
        HAS_DEVICE=lambda: _links(tables["user_devices"], "user_id", "client_id"),
        BELONGS_TO=lambda: _links(tables["products"], "product_id", "category_id"),
        SENT_MESSAGE=lambda: sent_message_edges(
            tables["messages"], tables["campaigns"]
        ),
        DEVICE_RECEIVED=lambda: _links(tables["messages"], "client_id", "message_id"),
        USER_RECEIVED=lambda: _links(
            tables["messages"], extract_user_id(), "message_id"
        ),
        PERFORMED_EVENT=lambda: performed_event_edges(
            tables["events"], tables["users"]
        ),
    )


def build_prefiltered_graph(tables: Frames, scratch: ScratchFolder) -> Frames:
    """Build the same graph as :func:`build_property_graph`, for jobs that need every vertex and edge set.

    The message and event logs are prefiltered once, so each set shuffles only the rows that may have a duplicate
    message id or a missing endpoint. The results are valid for the lifetime of ``scratch``.
    """
    messages = tables["messages"].filter(isnotnull("message_id"))
    events = tables["events"]
    key = ["message_id"]
    unmatched_campaigns = unmatched_hashes(
        messages, CAMPAIGN, tables["campaigns"].select(CAMPAIGN)
    )
    unmatched_users = unmatched_hashes(
        events, "user_id", tables["users"].select("user_id")
    )
    to_validate = dict(tables)
    message_filter = BitmapFilter(
        scratch, duplicate_hashes(messages, key), unmatched_campaigns
    )
    to_validate["messages"], clean_messages = message_filter.split(
        messages, key, [CAMPAIGN]
    )
    to_validate["events"], clean_events = BitmapFilter(scratch, unmatched_users).split(
        events, ["user_id"], also=isnull("user_id")
    )
    clean_graph = {
        "Message": clean_messages.select(VERTEX_SCHEMAS["Message"].fieldNames()),
        "SENT_MESSAGE": _select_endpoints(clean_messages, CAMPAIGN, "message_id"),
        "DEVICE_RECEIVED": _select_endpoints(clean_messages, "client_id", "message_id"),
        "USER_RECEIVED": _select_endpoints(
            clean_messages, extract_user_id(), "message_id"
        ),
        "PERFORMED_EVENT": _event_edges(clean_events),
    }
    validated = build_property_graph(to_validate)
    return {
        name: clean_graph[name].unionByName(df) if name in clean_graph else df
        for name, df in validated.items()
    }


def build_delivery_graph(tables: Frames, scratch: ScratchFolder) -> Frames:
    """Build the ``Campaign -> Message <- User`` subgraph in a single pass over the message log.

    Message vertices hold only the purchase time, and edges are neither deduplicated nor validated against campaigns.
    The message vertices and edges are valid for the lifetime of ``scratch``.
    """
    columns = [
        "message_id",
        CAMPAIGN,
        extract_user_id().alias("user_id"),
        "purchased_at",
        ROW_ORDER,
    ]
    messages = scratch.save(
        tables["messages"].filter(isnotnull("message_id")).select(columns)
    )
    return {
        "Campaign": get_first_versions(tables["campaigns"]),
        "Message": first_messages(messages.drop(CAMPAIGN, "user_id")),
        "SENT_MESSAGE": messages.select(CAMPAIGN, "message_id")
        .dropna()
        .toDF("src", "dst"),
        "USER_RECEIVED": messages.select("user_id", "message_id")
        .dropna()
        .toDF("src", "dst"),
    }
