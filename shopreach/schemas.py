"""Schemas and constraints for the raw exports and the ten cleaned tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(19, 2)
MONEY_TOTAL = DecimalType(38, 2)

# A row's position in its source export. Defines the ordering wherever a job selects the first or last row.
ROW_ORDER = "row_ord"

# The campaign key used in every table: campaign type concatenated with campaign id.
CAMPAIGN = "campaign_type_id"

# Shop event types, and the campaign types that need special handling.
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
BULK = "bulk"
TRIGGER = "trigger"


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a new schema with the given fields appended."""
    return StructType([*schema, *make_schema(**fields)])


# Message lifecycle timestamps; each is null until its event occurs.
MESSAGE_TIMESTAMP_COLUMNS = (
    "sent_at",
    "opened_first_time_at",
    "opened_last_time_at",
    "clicked_first_time_at",
    "clicked_last_time_at",
    "unsubscribed_at",
    "hard_bounced_at",
    "soft_bounced_at",
    "complained_at",
    "blocked_at",
    "purchased_at",
)
LIFECYCLE_FIELDS = dict.fromkeys(MESSAGE_TIMESTAMP_COLUMNS, TIMESTAMP)

# Message columns that describe the recipient's device.
DEVICE_ATTRIBUTES = ("platform", "email_provider", "stream")

# Delivery settings of a bulk campaign.
BULK_FIELDS = {
    "started_at": TIMESTAMP,
    "finished_at": TIMESTAMP,
    "total_count": BIGINT,
    "ab_test": BOOLEAN,
    "warmup_mode": BOOLEAN,
    "hour_limit": DOUBLE,
    "is_test": BOOLEAN,
}

# Attributes of a campaign's subject line.
SUBJECT_FLAGS = (
    "subject_with_personalization",
    "subject_with_deadline",
    "subject_with_emoji",
    "subject_with_bonuses",
    "subject_with_discount",
    "subject_with_saleout",
)
SUBJECT_FIELDS = {"subject_length": BIGINT, **dict.fromkeys(SUBJECT_FLAGS, BOOLEAN)}


def _event_feed_schema(id_column: str) -> StructType:
    return make_schema(
        row_ord=BIGINT,
        event_time=TEXT,
        event_type=TEXT,
        product_id=BIGINT,
        category_id=BIGINT,
        category_code=TEXT,
        brand=TEXT,
        price=TEXT,
        **{id_column: BIGINT},
        user_session=TEXT,
    )


RAW_EVENTS_SCHEMA = _event_feed_schema("user_id")
RAW_DEVICE_EVENTS_SCHEMA = _event_feed_schema("client_id")
RAW_MESSAGES_SCHEMA = make_schema(
    row_ord=BIGINT,
    message_id=TEXT,
    client_id=BIGINT,
    campaign_id=BIGINT,
    **dict.fromkeys(
        ("message_type", *DEVICE_ATTRIBUTES, *MESSAGE_TIMESTAMP_COLUMNS), TEXT
    ),
)
RAW_CAMPAIGNS_SCHEMA = make_schema(
    row_ord=BIGINT,
    id=BIGINT,
    **dict.fromkeys(
        (
            "campaign_type",
            "channel",
            "topic",
            "position",
            *BULK_FIELDS,
            *SUBJECT_FIELDS,
        ),
        TEXT,
    ),
)
RAW_FIRST_PURCHASE_SCHEMA = make_schema(client_id=BIGINT, first_purchase_date=TEXT)
RAW_FRIENDS_SCHEMA = make_schema(friend1=BIGINT, friend2=BIGINT)
DELIVERED_FILES_SCHEMA = make_schema(file_id=BIGINT, body=TEXT)
ERASURE_REQUESTS_SCHEMA = make_schema(row_ord=BIGINT, user_id=BIGINT, requested_at=TEXT)
MESSAGE_VARIANTS_SCHEMA = make_schema(row_ord=BIGINT, message_id=TEXT, variant=TEXT)


@dataclass(frozen=True)
class TableSpec:
    """A cleaned table's schema and the constraints its rows must satisfy to be loaded into the warehouse.

    ``parents`` maps each foreign key column to the table it references. An ``ordered`` table includes
    :data:`ROW_ORDER` in addition to its own columns, because downstream jobs use it to select rows.
    """

    comment: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    uuids: tuple[str, ...] = ()
    ordered: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in the table's schema."""
        return self.schema.fieldNames()


# Listed in dependency order: parent tables come before the tables that reference them.
TABLES = {
    "users": TableSpec(
        "People who were messaged or have bought",
        make_schema(user_id=BIGINT),
        key=("user_id",),
        required=("user_id",),
    ),
    "user_devices": TableSpec(
        "One row per client, which is one device of one user",
        make_schema(
            client_id=BIGINT,
            user_id=BIGINT,
            device_id=BIGINT,
            first_purchase_date=TIMESTAMP,
            **dict.fromkeys(DEVICE_ATTRIBUTES, TEXT),
        ),
        key=("client_id",),
        required=("client_id", "user_id"),
        parents={"user_id": "users"},
    ),
    "user_friends": TableSpec(
        "Friendships, each once, with the smaller user id first",
        make_schema(user_id_1=BIGINT, user_id_2=BIGINT),
        key=("user_id_1", "user_id_2"),
        required=("user_id_1", "user_id_2"),
        parents={"user_id_1": "users", "user_id_2": "users"},
    ),
    "categories": TableSpec(
        "Product categories and their dotted paths",
        make_schema(category_id=BIGINT, category_code=TEXT),
        key=("category_id",),
        required=("category_id",),
    ),
    "products": TableSpec(
        "One listing per product and category",
        make_schema(id=TEXT, product_id=BIGINT, brand=TEXT, category_id=BIGINT),
        key=("id",),
        required=("id", "product_id"),
        parents={"category_id": "categories"},
    ),
    "events": TableSpec(
        "Actions of users in the shop",
        make_schema(
            event_time=TIMESTAMP,
            event_type=TEXT,
            product_id=BIGINT,
            user_id=BIGINT,
            user_session=TEXT,
            price=PRICE,
        ),
        required=("user_id",),
        parents={"user_id": "users"},
        uuids=("user_session",),
        ordered=True,
    ),
    "campaigns": TableSpec(
        "Marketing campaigns, identified by type and id together",
        make_schema(
            campaign_type_id=TEXT,
            campaign_id=BIGINT,
            campaign_type=TEXT,
            channel=TEXT,
            topic=TEXT,
            position=INT,
        ),
        key=("campaign_type_id",),
        required=("campaign_type_id", "campaign_id", "campaign_type", "channel"),
        ordered=True,
    ),
    "messages": TableSpec(
        "Campaign messages and the times of their lifecycle",
        make_schema(
            message_id=TEXT, client_id=BIGINT, campaign_type_id=TEXT, **LIFECYCLE_FIELDS
        ),
        key=("message_id",),
        required=("message_id", "client_id"),
        parents={"client_id": "user_devices", "campaign_type_id": "campaigns"},
        ordered=True,
    ),
    "bulk_attributes": TableSpec(
        "Delivery settings of bulk campaigns",
        make_schema(campaign_type_id=TEXT, **BULK_FIELDS),
        key=("campaign_type_id",),
        required=("campaign_type_id",),
        parents={"campaign_type_id": "campaigns"},
        ordered=True,
    ),
    "subject_attributes": TableSpec(
        "Subject-line traits of campaigns",
        make_schema(campaign_type_id=TEXT, **SUBJECT_FIELDS),
        key=("campaign_type_id",),
        required=("campaign_type_id",),
        parents={"campaign_type_id": "campaigns"},
        ordered=True,
    ),
}
