"""Export the document collections as JSON files and import event files from external systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from shopreach.frames import Frames, LazyFrames, run_concurrently, union_all
from shopreach.functions.identifiers import document_id
from shopreach.functions.measures import count_non_null, total
from shopreach.functions.parsing import read_whole
from shopreach.functions.times import WRAPPED_TIME, unwrap_time
from shopreach.models.documents import COLLECTION_SCHEMAS, build_collections
from shopreach.operators.ordered import split_into_chunks
from shopreach.plans.cleaning import read_cleaned
from shopreach.schemas import DOUBLE, ROW_ORDER, TEXT, make_schema
from shopreach.sources.filesystem import join_path, escape_glob_path, require_paths
from shopreach.sources.json_files import parse_documents, read_json, write_json
from shopreach.sources.parts import Partitioning
from shopreach.sources.publishing import resolve_current_path, new_version
from shopreach.sources.scratch import ScratchFolder

CHUNKS = Partitioning(6, "chunk_no", "chunk_position")

# Read numeric fields as strings first, so that a type mismatch in one field does not reject the whole file.
DELIVERED_EVENT_SCHEMA = make_schema(
    _id=TEXT,
    event_time=WRAPPED_TIME,
    event_type=TEXT,
    product_id=TEXT,
    user_id=TEXT,
    user_session=TEXT,
    price=TEXT,
)


def write_message_chunks(
    message_documents: DataFrame, path: str, compressed: bool = False
) -> DataFrame:
    """Write message documents as consecutive JSON chunks and return them with chunk number and position."""
    chunked_df = split_into_chunks(
        message_documents, ROW_ORDER, CHUNKS.count, CHUNKS.number, CHUNKS.position
    )
    CHUNKS.write(
        chunked_df,
        COLLECTION_SCHEMAS["messages"].fieldNames(),
        path,
        partial(write_json, compressed=compressed),
    )
    return chunked_df


def export_collections(
    spark: SparkSession, collections: Frames, folder: str, compressed: bool = False
) -> None:
    """Atomically publish the five collections, each under its own name, replacing the folder's previous output."""
    with new_version(spark, folder) as version_dir:

        def write(name: str) -> None:
            writer = write_message_chunks if name == "messages" else write_json
            writer(
                collections[name], join_path(version_dir, name), compressed=compressed
            )

        run_concurrently(spark, COLLECTION_SCHEMAS, write)


def export_cleaned(spark: SparkSession, cleaned_dir: str, folder: str) -> None:
    """Build and export the collections from a folder of cleaned CSV files."""
    with ScratchFolder(spark) as scratch:
        export_collections(
            spark, build_collections(read_cleaned(spark, cleaned_dir, scratch)), folder
        )


def read_listed_files(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> Frames:
    """Read each collection from only its listed JSON files or folders, including an ``_id`` field."""
    require_paths(spark, (path for paths in files.values() for path in paths))

    def read(name: str) -> DataFrame:
        fields = {
            "_id": TEXT,
            **{field.name: field.dataType for field in COLLECTION_SCHEMAS[name]},
        }
        return read_json(
            spark,
            [escape_glob_path(quote(path)) for path in files[name]],
            make_schema(**fields),
        )

    return LazyFrames.loading(files, read)


def collection_folders(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the paths of each collection in the current version of an export."""
    version_dir = resolve_current_path(spark, folder)
    return {name: [join_path(version_dir, name)] for name in COLLECTION_SCHEMAS}


def read_collections(spark: SparkSession, folder: str) -> Frames:
    """Read the five collections from an export."""
    return read_listed_files(spark, collection_folders(spark, folder))


def summarize_export(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and nested entries in each exported output, reporting message chunks separately."""
    collections = read_collections(spark, folder)
    outputs = {
        name: collections[name] for name in COLLECTION_SCHEMAS if name != "messages"
    }
    for chunk_number, path in enumerate(
        CHUNKS.folders(join_path(resolve_current_path(spark, folder), "messages")),
        start=1,
    ):
        outputs[f"messages_chunk_{chunk_number}"] = read_json(
            spark, [path], COLLECTION_SCHEMAS["messages"]
        )
    nested_counts = {
        "users": array_size("friends") + array_size("devices"),
        "campaigns": count_non_null(
            [col("bulk_attributes"), col("subject_attributes")]
        ),
    }
    return union_all(
        documents.select(
            lit(name).alias("output_name"),
            count("*").alias("document_count"),
            total(nested_counts.get(name, lit(0))).alias("nested_entries"),
        )
        for name, documents in outputs.items()
    )


def _extract_typed_events(parsed_files: DataFrame) -> DataFrame:
    documents = parsed_files.select(
        "file_id", posexplode("documents").alias("index", "document")
    )
    return documents.select(
        "file_id",
        (col("index") + 1).alias("doc_position"),
        coalesce("document._id", document_id("file_id", "index", "document")).alias(
            "_id"
        ),
        col("document._id").alias("given_id"),
        unwrap_time("document.event_time").alias("event_time"),
        "document.event_type",
        read_whole("document.product_id").alias("product_id"),
        read_whole("document.user_id").alias("user_id"),
        "document.user_session",
        col("document.price").try_cast(DOUBLE).alias("price"),
    )


def import_event_files(files: DataFrame, folder: str) -> DataFrame:
    """Parse incoming files (rows of ``file_id`` and ``body``), then publish and return the typed ``events`` collection.

    Documents without an ``_id`` get a deterministic one. A file that is not entirely valid
    produces no events and is written to ``quarantine``.
    """
    spark = files.sparkSession
    with ScratchFolder(spark) as scratch, new_version(spark, folder) as version_dir:
        parsed_df = parse_documents(
            files.filter(col("body") != ""), "body", DELIVERED_EVENT_SCHEMA, "documents"
        )
        parsed_df = scratch.save(
            parsed_df.withColumn("body", when(isnull("documents"), col("body")))
        )
        parsed_df.filter(isnotnull("body")).select("file_id", "body").write.parquet(
            join_path(version_dir, "quarantine")
        )
        _extract_typed_events(parsed_df).write.parquet(join_path(version_dir, "events"))
    return spark.read.parquet(join_path(version_dir, "events"))
