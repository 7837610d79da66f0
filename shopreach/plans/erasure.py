"""Process right-to-be-forgotten requests by deleting users and all their clients from the three stores.

Erasure is idempotent: each dataset is replaced atomically and the rows to delete depend only on the requests, so a
rerun completes an interrupted erasure and changes no rows after a finished one. The one exception is graph messages,
whose deletion depends on their recipient devices; the ``DEVICE_RECEIVED`` edges are therefore replaced last.

Like all other jobs, this one never deletes its input files. :func:`folders_to_purge` lists the previous versions, and
an erasure is complete only once they are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
)

from shopreach.frames import run_concurrently, union_all
from shopreach.functions.identifiers import extract_user_id, pack_key
from shopreach.models.documents import COLLECTION_SCHEMAS
from shopreach.models.graph import EDGE_ENDPOINTS, EDGE_SCHEMAS, VERTEX_SCHEMAS
from shopreach.operators.joins import filter_known_keys, skew_join
from shopreach.operators.sieve import BitmapFilter, key_hashes
from shopreach.plans.graph_store import graph_set_table
from shopreach.plans.stores import DOCUMENTS, GRAPH, WAREHOUSE, Stores
from shopreach.plans.warehouse import (
    LOADS,
    QUARANTINE,
    complete_staged_load,
    read_warehouse,
)
from shopreach.quality.constraints import raise_on_violations, orphans
from shopreach.schemas import BIGINT, INT, TABLES, TEXT
from shopreach.sources.filesystem import join_path, list_names
from shopreach.sources.publishing import MARKERS_FOLDER, list_live_versions
from shopreach.sources.scratch import ScratchFolder, materialize

# A dataset (table, collection, vertex set or edge set) is identified by (store, name).
DatasetKey = tuple[str, str]
STORE_DATASETS = {
    WAREHOUSE: [*TABLES, QUARANTINE],
    DOCUMENTS: [*COLLECTION_SCHEMAS],
    GRAPH: [*VERTEX_SCHEMAS, *EDGE_SCHEMAS],
}

_USER_DOCUMENTS = DOCUMENTS, "users"
_DELIVERIES = GRAPH, "DEVICE_RECEIVED"
_USER_COLUMNS = ("user_id", "user_id_1", "user_id_2")


def _read(stores: Stores) -> dict[DatasetKey, DataFrame]:
    def read_dataset(store: str, name: str) -> DataFrame:
        if store == GRAPH:
            return graph_set_table(stores.spark, stores.graph_dir, name).read()
        return getattr(stores, store).read(name)

    return {
        (store, name): read_dataset(store, name)
        for store, names in STORE_DATASETS.items()
        for name in names
    }


def _user_id_columns(name: str, df: DataFrame) -> list[Column]:
    """Return column expressions for the user IDs that a dataset's rows reference."""
    if name == QUARANTINE:
        user_ids = (
            get_json_object("content", f"$.{column}").cast(BIGINT)
            for column in _USER_COLUMNS
        )
        return [*user_ids, extract_user_id("get_json_object(content, '$.client_id')")]
    if name in EDGE_ENDPOINTS:
        endpoints = [
            (column, label)
            for column, label in zip(("src", "dst"), EDGE_ENDPOINTS[name])
            if label in ("User", "Device")
        ]
        return [
            col(column) if label == "User" else extract_user_id(column)
            for column, label in endpoints
        ]
    user_ids = [col(column) for column in _USER_COLUMNS if column in df.columns]
    return user_ids or [extract_user_id()] * ("client_id" in df.columns)


class _ValueFilter:
    """Filter large datasets against the values of a single-column DataFrame without a full shuffle."""

    def __init__(self, values: DataFrame, scratch: ScratchFolder) -> None:
        self.rows = scratch.save(values.toDF("_value").dropna().distinct())
        self._sieve = BitmapFilter(scratch, key_hashes(self.rows, ["_value"]))

    def within(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows where ``column`` matches a filter value (semi join)."""
        return filter_known_keys(
            self._sieve.catch(df, [column]), column, self.rows, "_value"
        )

    def without(self, df: DataFrame, columns: list[Column]) -> DataFrame:
        """Return the rows where none of ``columns`` matches a filter value (anti join)."""
        if not columns:
            return df
        candidates_df, unmatched_df = self._sieve.split(
            df, *([column] for column in columns)
        )
        for column in columns:
            candidates_df = skew_join(
                candidates_df.withColumn("_value", column),
                self.rows,
                ["_value"],
                "left_anti",
            ).drop("_value")
        return unmatched_df.unionByName(candidates_df)


def _find_erased_friends(
    user_documents: DataFrame, erased_users: _ValueFilter
) -> DataFrame:
    return erased_users.within(
        user_documents.select("user_id", explode("friends").alias("friend")), "friend"
    )


def _remove_erased_users(
    datasets: dict[DatasetKey, DataFrame],
    erased_users: _ValueFilter,
    scratch: ScratchFolder,
) -> dict[DatasetKey, DataFrame]:
    """Remove the erased users from every dataset. ``_changed`` flags user documents that had friends removed."""
    retained = {
        key: erased_users.without(df, _user_id_columns(key[1], df))
        for key, df in datasets.items()
    }

    deliveries = datasets[_DELIVERIES].withColumn("user_id", extract_user_id("src"))
    affected_messages = _ValueFilter(
        erased_users.within(deliveries, "user_id").select("dst"), scratch
    )
    referenced_messages = (
        affected_messages.within(retained[_DELIVERIES], "dst")
        .select(col("dst").alias("_value"))
        .distinct()
    )
    orphaned_messages = _ValueFilter(
        affected_messages.rows.join(referenced_messages, "_value", "left_anti"), scratch
    )
    for name, column in {
        "Message": "message_id",
        "SENT_MESSAGE": "dst",
        "USER_RECEIVED": "dst",
    }.items():
        retained[GRAPH, name] = orphaned_messages.without(
            retained[GRAPH, name], [col(column)]
        )

    users = retained[_USER_DOCUMENTS]
    erased_friends = (
        _find_erased_friends(users, erased_users)
        .groupBy("user_id")
        .agg(collect_set("friend").alias("_lost"))
    )
    remaining_friends = coalesce(array_except("friends", "_lost"), "friends")
    joined_df = users.join(erased_friends, "user_id", "left").withColumn(
        "friends", remaining_friends
    )
    retained[_USER_DOCUMENTS] = scratch.save(
        joined_df.select(*users.columns, isnotnull("_lost").alias("_changed"))
    )
    return retained


def _find_erasure_violations(
    datasets: dict[DatasetKey, DataFrame], erased_users: _ValueFilter
) -> Iterator[DataFrame]:
    """Yield DataFrames naming the datasets that still reference an erased user or contain dangling edges."""
    user_references = union_all(
        df.select(
            lit(" ".join(key)).alias("set_name"),
            explode(array(*user_ids)).alias("user_id"),
        )
        for key, df in datasets.items()
        if (user_ids := _user_id_columns(key[1], df))
    )
    yield erased_users.within(user_references, "user_id").distinct().select("set_name")
    yield _find_erased_friends(datasets[_USER_DOCUMENTS], erased_users).select(
        lit("friend lists").alias("set_name")
    )

    def select_vertex_keys(
        df: DataFrame, column: str, label: str, edge_set_index: int | None = None
    ) -> DataFrame:
        keys = df.select(col(column).cast(TEXT).alias("key"))
        return keys.select(
            lit(label).alias("label"),
            *pack_key("key"),
            lit(edge_set_index).cast(INT).alias("edge_set"),
        )

    vertices = [
        select_vertex_keys(datasets[GRAPH, name], schema[0].name, name)
        for name, schema in VERTEX_SCHEMAS.items()
    ]
    endpoints = [
        select_vertex_keys(datasets[GRAPH, name], column, label, edge_set_index)
        for edge_set_index, (name, labels) in enumerate(EDGE_ENDPOINTS.items())
        for column, label in zip(("src", "dst"), labels)
    ]
    yield (
        union_all([*vertices, *endpoints])
        .groupBy("label", "_text", "_uuid")
        .agg(
            F.min("edge_set").alias("edge_set"),
            bool_or(isnull("edge_set")).alias("has_vertex"),
        )
        .filter("NOT has_vertex")
        .select(get(lit(list(EDGE_ENDPOINTS)), "edge_set").alias("set_name"))
    )


def _count_dataset_rows(
    datasets: dict[DatasetKey, DataFrame], count_column: str
) -> DataFrame:
    return union_all(
        df.select(
            lit(store).alias("store"),
            lit(name).alias("set_name"),
            count("*").alias(count_column),
        )
        for (store, name), df in datasets.items()
        if name != QUARANTINE
    )


def erase(
    requests: DataFrame, stores: Stores, target: Stores | None = None
) -> DataFrame:
    """Erase every non-null ``user_id`` in ``requests``, known or not, and verify that no references or orphans remain.

    Updates ``stores`` in place, or writes to ``target`` and leaves them unchanged. Returns a report with each
    dataset's ``rows_before``, ``rows_after`` and ``rows_changed`` (the user documents that had friends removed).
    """
    spark, in_place, target = stores.spark, target is None, target or stores
    complete_staged_load(stores.warehouse)
    with ScratchFolder(spark) as scratch:
        erased_users = _ValueFilter(requests.select("user_id"), scratch)
        datasets = _read(stores)
        counts_before = scratch.save(_count_dataset_rows(datasets, "rows_before"))
        retained = _remove_erased_users(datasets, erased_users, scratch)
        changed_counts = _count_dataset_rows(
            {_USER_DOCUMENTS: retained[_USER_DOCUMENTS].filter("_changed")},
            "rows_changed",
        )

        def publish(key: DatasetKey) -> None:
            (store, name), df = key, retained[key].drop("_changed")
            if store == GRAPH:
                graph_set_table(spark, target.graph_dir, name).replace(df)
            else:
                comment = TABLES[name].comment if name in TABLES else ""
                getattr(target, store).publish_like(
                    name, df, getattr(stores, store), comment
                )

        affected_keys = [
            key
            for key in datasets
            if not in_place or retained[key] is not datasets[key]
        ]
        run_concurrently(
            spark, [key for key in affected_keys if key != _DELIVERIES], publish
        )
        publish(_DELIVERIES)

        datasets = _read(target)
        raise_on_violations(
            union_all(_find_erasure_violations(datasets, erased_users)),
            "erased users or dangling edges remain",
        )
        orphans(read_warehouse(target.warehouse), strict=True)
        report = counts_before.join(
            _count_dataset_rows(datasets, "rows_after"), ["store", "set_name"]
        )
        return materialize(
            report.join(changed_counts, ["store", "set_name"], "left").fillna(0)
        )


def folders_to_purge(stores: Stores) -> list[str]:
    """List the folders of superseded and incomplete versions, which are unused but may still contain erased rows."""
    roots = {
        WAREHOUSE: stores.warehouse.location,
        DOCUMENTS: stores.documents.location,
        GRAPH: stores.graph_dir,
    }
    folders = [
        join_path(roots[store], name)
        for store, names in STORE_DATASETS.items()
        for name in names
    ]
    stale_paths = []
    for folder in (*folders, join_path(roots[WAREHOUSE], LOADS)):
        live_paths = {
            join_path(folder, MARKERS_FOLDER),
            *(version.path for version in list_live_versions(stores.spark, folder)),
        }
        stale_paths += sorted(
            {join_path(folder, name) for name in list_names(stores.spark, folder)}
            - live_paths
        )
    return stale_paths
