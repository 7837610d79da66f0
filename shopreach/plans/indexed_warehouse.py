"""The constraint-checked warehouse, indexed by a bucketed copy of each table per join or lookup key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shopreach.analytics.conversion import conversion_from_tables
from shopreach.analytics.favourites import favourites_from_tables
from shopreach.frames import Frames, LazyFrames, run_concurrently
from shopreach.plans.cleaning import TableFiles
from shopreach.plans.layout import DAY, LOG_TIMES, MONTH, publish_bucketed_table
from shopreach.plans.warehouse import load_files
from shopreach.schemas import TABLES
from shopreach.sources.catalog import Namespace, bucket_count

# The bucket keys of each indexed table. The two analytic queries read the copy bucketed by the first key.
INDEX_KEYS = {
    "messages": ("client_id",),
    "events": ("user_id",),
    "user_devices": ("user_id", "client_id"),
    "products": ("product_id",),
    "user_friends": ("user_id_1", "user_id_2"),
}
ANALYTIC_QUERIES = {
    "campaign_conversion": conversion_from_tables,
    "top_products": favourites_from_tables,
}


def index_name(table: str, key: str) -> str:
    """Return the name of the copy of ``table`` that is bucketed by ``key``."""
    return f"{table}_by_{key}"


def load_indexed(files: Mapping[str, TableFiles], warehouse: Namespace) -> DataFrame:
    """Overwrite the ten tables, write bucketed copies of the accepted rows, and return a summary of the warehouse."""
    summary = load_files(files, warehouse, replace=True)
    num_buckets = bucket_count(*map(warehouse.read, LOG_TIMES))

    def publish(index: tuple[str, str]) -> None:
        table, key = index
        publish_bucketed_table(
            warehouse,
            index_name(table, key),
            warehouse.read(table),
            key,
            LOG_TIMES.get(table),
            num_buckets,
        )

    run_concurrently(
        warehouse.spark,
        [(table, key) for table, keys in INDEX_KEYS.items() for key in keys],
        publish,
    )
    return summary


def read_indexed(warehouse: Namespace) -> Frames:
    """Read the ten tables, using their bucketed copies where available."""

    def read(table: str) -> DataFrame:
        name = index_name(table, INDEX_KEYS[table][0]) if table in INDEX_KEYS else table
        return warehouse.read(name).drop(DAY, MONTH)

    return LazyFrames.loading(TABLES, read)


def answer(warehouse: Namespace, query_name: str) -> DataFrame:
    """Run one of :data:`ANALYTIC_QUERIES`. Only stored tables are read, so this also works in later sessions."""
    return ANALYTIC_QUERIES[query_name](read_indexed(warehouse))


def run_analytic_queries(warehouse: Namespace) -> DataFrame:
    """Union the results of both queries, with the query name in ``answer`` and nulls for missing columns."""
    conversion_df, top_products_df = (
        answer(warehouse, name).select(lit(name).alias("answer"), "*")
        for name in ANALYTIC_QUERIES
    )
    return conversion_df.unionByName(top_products_df, allowMissingColumns=True)
