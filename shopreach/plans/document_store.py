"""A document store of five nested tables, fully reloaded from exported JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    xxhash64,
)

from shopreach.frames import Frames, LazyFrames, run_concurrently, union_all
from shopreach.functions.identifiers import document_id
from shopreach.functions.times import unwrap_time
from shopreach.models.documents import COLLECTION_SCHEMAS
from shopreach.operators.dedup import number_duplicates
from shopreach.operators.sieve import BitmapFilter, duplicate_hashes
from shopreach.plans.document_files import read_collections
from shopreach.plans.layout import DAY, MONTH, publish_bucketed_table
from shopreach.schemas import TIMESTAMP
from shopreach.sources.catalog import TableLayout, Namespace, bucket_count
from shopreach.sources.scratch import ScratchFolder

# The field that each collection stores as a timestamp rather than a string.
TIME_FIELDS = {"events": "event_time", "messages": "sent_at"}

# (bucket key, sort key): a bucket key lookup reads one bucket; a sort key lookup skips pages in every bucket.
LOOKUP_KEYS = {
    "users": ("user_id", "user_id"),
    "products": ("product_id", "product_id"),
    "events": ("user_id", "event_time"),
    "campaigns": ("_id", "_id"),
    "messages": ("client_id", "campaign_id"),
}


def with_ids(documents: DataFrame) -> DataFrame:
    """Generate each missing ``_id`` from the document's content and its row number among exact duplicates."""
    generated_id = document_id(*documents.columns, "_copy")
    content_key = [xxhash64(*documents.columns)]
    duplicate_filter = BitmapFilter(
        ScratchFolder(documents.sparkSession), duplicate_hashes(documents, content_key)
    )
    candidates_df, unique_df = duplicate_filter.split(documents, content_key)
    numbered_df = number_duplicates(candidates_df, "_copy").unionByName(
        unique_df.withColumn("_copy", lit(1))
    )
    return numbered_df.withColumn("_id", coalesce("_id", generated_id)).drop("_copy")


def with_user_ids(users: DataFrame) -> DataFrame:
    """Generate each missing ``_id`` from ``user_id`` and a per-user row number, to avoid keying on friend lists."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy(xxhash64(*users.columns))
    )
    return users.withColumn(
        "_id", coalesce("_id", document_id("user_id", row_number.alias("copy")))
    )


# ID generators for the collections whose documents may arrive without an ``_id``.
ID_GENERATORS = {"users": with_user_ids, "events": with_ids}


def read_store(store: Namespace) -> Frames:
    """Read the five collections. To filter events by date, use :func:`shopreach.plans.layout.read_date_range`."""
    return LazyFrames.loading(
        COLLECTION_SCHEMAS, lambda name: store.read(name).drop(DAY, MONTH)
    )


def summarize_store(store: Namespace) -> DataFrame:
    """Return each collection's document count, distinct and missing ID counts, and timestamp range."""

    def summarize_collection(name: str, documents: DataFrame) -> DataFrame:
        timestamp = (
            col(TIME_FIELDS[name]) if name in TIME_FIELDS else lit(None).cast(TIMESTAMP)
        )
        return documents.select(
            lit(name).alias("collection_name"),
            count("*").alias("document_count"),
            count_distinct("_id").alias("distinct_ids"),
            count_if(isnull("_id")).alias("missing_ids"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )

    return union_all(
        summarize_collection(name, documents)
        for name, documents in read_store(store).items()
    )


def store_collections(collections: Frames, store: Namespace) -> DataFrame:
    """Drop the existing collections, write the given ones, and return a summary of the store."""
    num_buckets = bucket_count(*(collections[name] for name in TIME_FIELDS))
    for name in COLLECTION_SCHEMAS:
        store.drop(name)

    def load(name: str) -> None:
        documents, (bucket_key, sort_key) = collections[name], LOOKUP_KEYS[name]
        if name in TIME_FIELDS:
            documents = documents.withColumn(
                TIME_FIELDS[name], unwrap_time(TIME_FIELDS[name])
            )
        if name in ID_GENERATORS:
            documents = ID_GENERATORS[name](documents)
        if sort_key == TIME_FIELDS.get(name):
            publish_bucketed_table(
                store, name, documents, bucket_key, sort_key, num_buckets
            )
        else:
            store.publish(
                name,
                documents,
                TableLayout(bucket_key, (sort_key,), buckets=num_buckets),
            )

    run_concurrently(store.spark, COLLECTION_SCHEMAS, load)
    return summarize_store(store)


def load_store(json_dir: str, store: Namespace) -> DataFrame:
    """Run :func:`store_collections` on a folder of exported JSON files."""
    return store_collections(read_collections(store.spark, json_dir), store)
