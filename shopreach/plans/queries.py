"""Entry points that run each publishing job on a directory of raw exports and return its result.

If ``output_dir`` is omitted, the job publishes to a new temporary directory that exists until the application exits.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from shopreach.models.documents import COLLECTION_SCHEMAS
from shopreach.models.shop import Shop
from shopreach.plans import (
    cleaning,
    document_files,
    indexed_warehouse,
    layout,
    maintenance,
    restoration,
)
from shopreach.plans.document_store import load_store
from shopreach.plans.erasure import erase
from shopreach.plans.graph_store import load_graph
from shopreach.plans.reports import write_campaign_report
from shopreach.plans.stores import Stores, find_count_mismatches
from shopreach.plans.warehouse import load_warehouse
from shopreach.schemas import MESSAGE_TIMESTAMP_COLUMNS, ROW_ORDER, TABLES
from shopreach.sources.catalog import Namespace
from shopreach.sources.filesystem import join_path
from shopreach.sources.publishing import new_version
from shopreach.sources.scratch import ScratchFolder, resolve_output_folder


def _write_cleaned_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    cleaned_dir = join_path(folder, "cleaned")
    cleaning.write_cleaned(
        spark,
        Shop(spark, data_dir).tables,
        cleaned_dir,
        with_pieces=False,
        compressed=True,
    )
    return cleaned_dir


def split_messages_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned messages as five consecutive CSV parts and return each row's part number and position."""
    with new_version(spark, resolve_output_folder(spark, output_dir)) as version_dir:
        parts_df = cleaning.write_message_parts(
            Shop(spark, data_dir).tables["messages"], version_dir
        )
    return parts_df.select(
        "piece_no",
        "piece_position",
        ROW_ORDER,
        "message_id",
        "client_id",
        "campaign_type_id",
    )


def message_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the message documents as six consecutive JSON chunks and return them with chunk number and position."""
    with new_version(spark, resolve_output_folder(spark, output_dir)) as version_dir:
        chunks_df = document_files.write_message_chunks(
            Shop(spark, data_dir).documents["messages"], version_dir
        )
    formatted_df = chunks_df.withColumn("sent_at", to_json("sent_at"))
    return formatted_df.select(
        "chunk_no", "chunk_position", *COLLECTION_SCHEMAS["messages"].fieldNames()
    )


def export_document_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five collections as JSON files and return summary counts for the export."""
    folder = resolve_output_folder(spark, output_dir)
    document_files.export_collections(spark, Shop(spark, data_dir).documents, folder)
    return document_files.summarize_export(spark, folder)


def import_event_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the source JSON files as one typed event collection, quarantining invalid files."""
    files = Shop(spark, data_dir).raw["event_document_files"]
    return document_files.import_event_files(
        files, resolve_output_folder(spark, output_dir)
    )


def load_relational_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the exports, load a warehouse from the cleaned files, and count loaded and rejected rows."""
    folder = resolve_output_folder(spark, output_dir)
    warehouse = Namespace.at(spark, join_path(folder, "warehouse"))
    return load_warehouse(_write_cleaned_files(spark, data_dir, folder), warehouse)


def load_warehouse_with_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish messages, devices and events optimized for joins and time-range scans; return daily join coverage."""
    warehouse = Namespace.at(
        spark, join_path(resolve_output_folder(spark, output_dir), "arranged")
    )
    layout.publish_bucketed_tables(Shop(spark, data_dir).tables, warehouse)
    return layout.daily_join_coverage(warehouse)


def load_document_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the collections, reload a document store from the files, and summarize each stored collection."""
    folder = resolve_output_folder(spark, output_dir)
    json_dir = join_path(folder, "document_files")
    document_files.export_collections(
        spark, Shop(spark, data_dir).documents, json_dir, compressed=True
    )
    return load_store(json_dir, Namespace.at(spark, join_path(folder, "documents")))


def load_property_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the exports, load the graph from the cleaned files, and count its vertices and edges."""
    folder = resolve_output_folder(spark, output_dir)
    return load_graph(
        spark, _write_cleaned_files(spark, data_dir, folder), join_path(folder, "graph")
    )


def indexed_warehouse_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse with explicit column lists, optimize it for its join keys, and run both analytic queries."""
    folder = resolve_output_folder(spark, output_dir)
    columns = {
        name: table.columns + [ROW_ORDER] * table.ordered
        for name, table in TABLES.items()
    }
    files = cleaning.cleaned_files(
        spark, _write_cleaned_files(spark, data_dir, folder), columns
    )
    warehouse = Namespace.at(spark, join_path(folder, "warehouse"))
    indexed_warehouse.load_indexed(files, warehouse)
    return indexed_warehouse.run_analytic_queries(warehouse)


def restore_tables_from_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the collections, restore the ten tables from the files, and count the rows that were lost or added."""
    shop = Shop(spark, data_dir)
    with ScratchFolder(spark) as scratch:
        document_files.export_collections(
            spark, shop.documents, scratch.folder, compressed=True
        )
        exported_collections = document_files.read_collections(spark, scratch.folder)
        files = {
            name: [unquote(uri) for uri in df.inputFiles()]
            for name, df in exported_collections.items()
        }
        restored_tables = restoration.restore_tables(
            spark, files, resolve_output_folder(spark, output_dir)
        )
    return restoration.reconcile_restored_tables(shop.tables, restored_tables)


def reconcile_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three stores and return the entity keys whose record counts differ between them."""
    return find_count_mismatches(
        Stores.at(spark, resolve_output_folder(spark, output_dir)).load(
            Shop(spark, data_dir).tables
        )
    )


def erase_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three stores, apply the user erasure requests, and return each dataset's counts before and after.

    Only the post-erasure stores are published. The originals are scratch tables, deleted before this returns.
    """
    shop = Shop(spark, data_dir)
    with ScratchFolder(spark) as scratch:
        source_stores = Stores.at(spark, scratch.folder).load(shop.tables)
        return erase(
            shop.raw["erasure_requests"],
            source_stores,
            Stores.at(spark, resolve_output_folder(spark, output_dir)),
        )


def campaign_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchase ratio, reach by type, campaigns by channel and reach by channel as CSV, and return them."""
    return write_campaign_report(
        spark, Shop(spark, data_dir).tables, resolve_output_folder(spark, output_dir)
    )


def merge_new_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the message updates twice (the second merge is a no-op) and return the stored message vertices."""
    raw = Shop(spark, data_dir).raw
    target = maintenance.message_vertex_table(
        spark, join_path(resolve_output_folder(spark, output_dir), "message_vertices")
    )
    maintenance.merge_messages(target, raw["raw_messages"], "existing")
    maintenance.merge_messages(target, raw["message_updates"], "inserted")
    maintenance.merge_messages(target, raw["message_updates"], "inserted")
    return target.read().select("message_id", "origin", *MESSAGE_TIMESTAMP_COLUMNS)


def update_campaign_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite delivery and subject properties from the campaign updates and return the stored campaigns."""
    raw = Shop(spark, data_dir).raw
    target = maintenance.campaign_table(
        spark, join_path(resolve_output_folder(spark, output_dir), "campaigns")
    )
    maintenance.store_campaigns(target, raw["raw_campaigns"])
    maintenance.update_campaigns(target, raw["campaign_updates"])
    return target.read()


def upsert_message_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the message updates and return the stored messages."""
    raw = Shop(spark, data_dir).raw
    target = maintenance.message_table(
        spark, join_path(resolve_output_folder(spark, output_dir), "messages")
    )
    maintenance.store_messages(target, raw["raw_messages"])
    maintenance.upsert_messages(target, raw["message_updates"])
    return target.read().select(
        "message_id",
        "outcome",
        "client_id",
        "campaign_type_id",
        *MESSAGE_TIMESTAMP_COLUMNS,
    )
