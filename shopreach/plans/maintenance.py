"""Update stored tables from newer exports. Every change is atomic and idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from shopreach.models import relational
from shopreach.models.graph import VERTEX_SCHEMAS, campaign_vertices
from shopreach.operators.dedup import last_per_key
from shopreach.operators.merge import find_changed_rows, update_matched
from shopreach.schemas import (
    BULK_FIELDS,
    BOOLEAN,
    SUBJECT_FIELDS,
    TABLES,
    TEXT,
    extend_schema,
)
from shopreach.sources.versioned import AppendTable, UpsertTable


def message_vertex_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the message vertex table; ``origin`` labels the export that each row was loaded from."""
    return AppendTable(
        spark,
        folder,
        extend_schema(VERTEX_SCHEMAS["Message"], origin=TEXT),
        ["message_id"],
    )


def merge_messages(target: AppendTable, export_df: DataFrame, origin: str) -> None:
    """Insert new messages from a raw export, leaving existing messages unchanged."""
    vertices = relational.first_messages(relational.messages(export_df))
    target.insert_absent(vertices.withColumn("origin", lit(origin)))


def campaign_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the campaign vertex table; ``matched`` flags the campaigns present in the latest update."""
    return AppendTable(
        spark,
        folder,
        extend_schema(VERTEX_SCHEMAS["Campaign"], matched=BOOLEAN),
        ["campaign_type_id"],
    )


def _build_campaign_vertices(export_df: DataFrame) -> DataFrame:
    return campaign_vertices(
        relational.campaigns(export_df),
        relational.bulk_attributes(export_df),
        relational.subject_attributes(export_df),
    )


def store_campaigns(target: AppendTable, export_df: DataFrame) -> None:
    """Overwrite the table with the campaigns from a raw export."""
    target.replace(
        _build_campaign_vertices(export_df).withColumn("matched", lit(False))
    )


def update_campaigns(target: AppendTable, export_df: DataFrame) -> None:
    """Overwrite the delivery and subject properties of stored campaigns from a raw export. Nothing is inserted."""
    properties = [*BULK_FIELDS, *SUBJECT_FIELDS]
    target.replace(
        update_matched(
            target.read(),
            _build_campaign_vertices(export_df),
            target.key,
            properties,
            "matched",
        )
    )


def message_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the message table; ``outcome`` records the result of the last upsert that changed each row, if any."""
    return UpsertTable(
        spark,
        folder,
        extend_schema(TABLES["messages"].schema, outcome=TEXT),
        ["message_id"],
    )


def store_messages(target: UpsertTable, export_df: DataFrame) -> None:
    """Overwrite the table with the first record for each message in a raw export."""
    target.replace(
        relational.first_messages(relational.messages(export_df)).withColumn(
            "outcome", lit("unchanged")
        )
    )


def upsert_messages(target: UpsertTable, export_df: DataFrame) -> None:
    """Upsert the latest record for each message in a raw export. Only new or changed rows are written."""
    messages = relational.messages(export_df).filter(isnotnull("message_id"))
    latest_df = last_per_key(messages, target.key).select(TABLES["messages"].columns)
    target.upsert(
        find_changed_rows(
            latest_df,
            target.read(matching=latest_df.select(target.key)),
            target.key,
            "outcome",
        )
    )
