"""Load, read and reconcile the warehouse, the document store and the graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from shopreach.frames import Frames, run_concurrently, union_all
from shopreach.functions.identifiers import composite_key, pack_key, unpack_key
from shopreach.models.documents import build_collections
from shopreach.plans.document_files import export_collections
from shopreach.plans.document_store import load_store, read_store
from shopreach.plans.graph_store import add_to_graph, read_graph
from shopreach.plans.layout import LOG_TIMES
from shopreach.plans.warehouse import load_tables, read_warehouse
from shopreach.schemas import CAMPAIGN, TEXT
from shopreach.sources.catalog import Namespace
from shopreach.sources.filesystem import join_path
from shopreach.sources.scratch import ScratchFolder

STORES = WAREHOUSE, DOCUMENTS, GRAPH = "warehouse", "documents", "graph"


@dataclass(frozen=True)
class Stores:
    """Locations of the three stores that a shop's data is published to."""

    warehouse: Namespace
    documents: Namespace
    graph_dir: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Stores:
        """Locate each store in the subdirectory named after it, matching the refresh pipeline's output layout."""
        warehouse_dir, documents_dir, graph_dir = (
            join_path(folder, name) for name in STORES
        )
        return cls(
            Namespace.at(spark, warehouse_dir),
            Namespace.at(spark, documents_dir),
            graph_dir,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to access the stores."""
        return self.warehouse.spark

    def load(self, tables: Frames) -> Stores:
        """Load all stores from the ten cleaned tables. Log tables only need row-level casts, so are not materialized."""
        with ScratchFolder(self.spark) as scratch:
            source_tables = run_concurrently(
                self.spark,
                tables,
                lambda name: (
                    tables[name] if name in LOG_TIMES else scratch.save(tables[name])
                ),
            )

            def load_documents() -> None:
                export_collections(
                    self.spark,
                    build_collections(source_tables),
                    scratch.path("json"),
                    compressed=True,
                )
                load_store(scratch.path("json"), self.documents)

            loaders = [
                lambda: load_tables(
                    source_tables, scratch.name, self.warehouse, replace=True
                ),
                load_documents,
                lambda: add_to_graph(self.spark, source_tables, self.graph_dir),
            ]
            run_concurrently(self.spark, loaders, lambda loader: loader())
        return self

    def read(self) -> dict[str, Frames]:
        """Return the warehouse tables, document collections and graph vertex and edge sets, keyed by store."""
        contents = (
            read_warehouse(self.warehouse),
            read_store(self.documents),
            read_graph(self.spark, self.graph_dir),
        )
        return dict(zip(STORES, contents))


def _distinct_friendships(rows: DataFrame, user_col: str, friend_col: str) -> DataFrame:
    pair_key = concat_ws(
        ",", least(user_col, friend_col), greatest(user_col, friend_col)
    )
    return rows.dropna(subset=[user_col, friend_col]).select(pair_key).distinct()


def _entity_keys(
    tables: Frames, documents: Frames, graph: Frames
) -> dict[str, list[DataFrame]]:
    """Map each entity type to its record keys in the warehouse, the document store and the graph, in that order."""

    def select_keys(*sources: tuple[DataFrame, Column | str]) -> list[DataFrame]:
        return [df.select(key) for df, key in sources]

    users_df = documents["users"]
    listing_key = composite_key("product_id", "category_id")
    return {
        "user": select_keys(
            (tables["users"], "user_id"),
            (users_df, "user_id"),
            (graph["User"], "user_id"),
        ),
        "campaign": select_keys(
            (tables["campaigns"], CAMPAIGN),
            (documents["campaigns"], "_id"),
            (graph["Campaign"], CAMPAIGN),
        ),
        "message": select_keys(
            (tables["messages"], "message_id"),
            (documents["messages"], "_id"),
            (graph["Message"], "message_id"),
        ),
        "device": select_keys(
            (tables["user_devices"], "client_id"),
            (users_df, explode("devices.client_id")),
            (graph["Device"], "client_id"),
        ),
        "listing": select_keys(
            (tables["products"], listing_key),
            (documents["products"], listing_key),
            (graph["BELONGS_TO"], composite_key("src", "dst")),
        ),
        "event": select_keys(
            (tables["events"], "user_id"),
            (documents["events"], "user_id"),
            (graph["PERFORMED_EVENT"], "src"),
        ),
        "friendship": [
            _distinct_friendships(tables["user_friends"], "user_id_1", "user_id_2"),
            _distinct_friendships(
                users_df.select("user_id", explode("friends").alias("friend")),
                "user_id",
                "friend",
            ),
            _distinct_friendships(graph["FRIEND_WITH"], "src", "dst"),
        ],
    }


def find_count_mismatches(stores: Stores) -> DataFrame:
    """Return each ``entity`` and ``entity_key`` whose record count differs between stores, with per-store counts."""
    all_keys_df = union_all(
        keys_df.toDF("key").select(
            lit(entity).alias("entity"),
            col("key").cast(TEXT),
            lit(store).alias("store"),
        )
        for entity, keys_by_store in _entity_keys(*stores.read().values()).items()
        for store, keys_df in zip(STORES, keys_by_store)
    )
    counts = {f"in_{store}": count_if(col("store") == store) for store in STORES}
    return (
        all_keys_df.dropna()
        .groupBy("entity", *pack_key("key"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .filter(least(*counts) < greatest(*counts))
        .select("entity", unpack_key().alias("entity_key"), *counts)
    )
