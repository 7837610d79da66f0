"""Catalog namespaces, their tables and storage layouts."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import asdict, dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from shopreach.sources.compression import TABLE_CODEC, write_table
from shopreach.sources.filesystem import (
    join_path,
    create_folder,
    exists,
    qualify_path,
    read_text,
    write_text,
)
from shopreach.sources.publishing import resolve_current_path, new_version, versions

ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 4

_LAYOUT_FILE = "_layout.json"


def bucket_count(*tables: DataFrame) -> int:
    """Return a power-of-two bucket count sized for the largest table. Joined tables should use the same count."""
    return max(
        1 << (max(table.count() for table in tables) // ROWS_PER_BUCKET).bit_length(),
        MIN_BUCKETS,
    )


@dataclass(frozen=True)
class TableLayout:
    """Storage layout used instead of indexes: bucketing for joins and key lookups, partitioning and sorting for ranges.

    Tables with the same bucket key and bucket count can be joined without a shuffle.
    """

    bucket_by: str
    sort_by: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    buckets: int = MIN_BUCKETS

    def clauses(self) -> str:
        """Render the layout as ``CREATE TABLE`` clauses."""
        partition_columns, sort_columns = (
            ", ".join(f"`{name}`" for name in names)
            for names in (self.partition_by, self.sort_by)
        )
        bucket_clause = f"CLUSTERED BY (`{self.bucket_by}`) SORTED BY ({sort_columns}) INTO {int(self.buckets)} BUCKETS"
        return (
            f"PARTITIONED BY ({partition_columns}) {bucket_clause}"
            if partition_columns
            else bucket_clause
        )


class Namespace:
    """A catalog database, created if it does not exist.

    Each table is published to a directory of the same name under the namespace's location, so data and layouts
    from earlier sessions remain available even without a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a namespace is named with letters, digits and underscores, not {name!r}"
            )
        self.spark = spark
        self.name = name
        if location is None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
        else:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION :at",
                {"at": qualify_path(spark, location)},
            )
        self.location = qualify_path(
            spark, unquote(spark.catalog.getDatabase(name).locationUri)
        )
        if location is not None and qualify_path(spark, location) != self.location:
            raise ValueError(f"the namespace {name} already exists at {self.location}")

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> Namespace:
        """Get or create the namespace at ``location``. By default, a unique name is derived from the location hash."""
        digest = hashlib.sha256(qualify_path(spark, location).encode()).hexdigest()
        return cls(spark, name or f"shop_{digest[:16]}", location)

    def _full_name(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def read(self, table: str) -> DataFrame:
        """Read a table's current version, re-registering it if it has a saved layout but is not in the catalog."""
        name = self._full_name(table)
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
        elif metadata := self._arrangement(table):
            schema_ddl, layout = metadata
            statement = f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {layout.clauses()} LOCATION :at"
            self.spark.sql(statement, {"at": self.folder(table)})
            if layout.partition_by:
                self.spark.catalog.recoverPartitions(name)
        else:
            return self.spark.read.parquet(self.folder(table))
        return self.spark.table(name)

    def folder(self, table: str) -> str:
        """Return the path to a table's current version."""
        return resolve_current_path(self.spark, join_path(self.location, table))

    def _arrangement(self, table: str) -> tuple[str, TableLayout] | None:
        path = join_path(self.folder(table), _LAYOUT_FILE)
        if not exists(self.spark, path):
            return None
        metadata = json.loads(read_text(self.spark, path))
        return metadata.pop("columns"), TableLayout(**metadata)

    def declare(
        self, table: str, schema: StructType, comment: str, overwrite: bool = False
    ) -> None:
        """Create a table with ``schema`` if it does not exist. With ``overwrite``, replace it with an empty table."""
        table_dir = join_path(self.location, table)
        if overwrite:
            self.drop(table)
        if self.spark.catalog.tableExists(self._full_name(table)):
            return
        if overwrite or not versions(self.spark, table_dir):
            with new_version(self.spark, table_dir) as path:
                create_folder(self.spark, path)
        self.spark.catalog.createTable(
            self._full_name(table),
            resolve_current_path(self.spark, table_dir),
            "parquet",
            schema,
            comment,
        )

    def publish_like(
        self, table: str, df: DataFrame, template: Namespace, comment: str = ""
    ) -> None:
        """Create or replace a table from ``df``, using the layout of the same table in ``template``."""
        if metadata := template._arrangement(table):
            self.publish(table, df, metadata[1])
            return
        with new_version(self.spark, join_path(self.location, table)) as path:
            write_table(df, path)
        self.drop(table)
        self.declare(table, df.schema, comment)

    def publish(self, table: str, df: DataFrame, layout: TableLayout) -> None:
        """Create or replace a table from ``df`` with the given layout."""
        # Send each output file's rows to one task to avoid the small files problem. Unlike a plain repartition, a
        # rebalance splits the bucket of a hot key across several tasks.
        rebalanced = (
            df.withColumn(
                "_bucket", pmod(F.hash(layout.bucket_by), lit(layout.buckets))
            )
            .hint("rebalance", *layout.partition_by, "_bucket")
            .drop("_bucket")
        )
        writer = rebalanced.write.bucketBy(layout.buckets, layout.bucket_by).sortBy(
            *layout.sort_by
        )
        writer = writer.option("compression", TABLE_CODEC)
        staging_table = f"{table}_{uuid4().hex}"
        with new_version(self.spark, join_path(self.location, table)) as path:
            writer.partitionBy(*layout.partition_by).saveAsTable(
                self._full_name(staging_table), "parquet", path=path
            )
            metadata = {"columns": df.schema.toNullable().toDDL(), **asdict(layout)}
            write_text(self.spark, join_path(path, _LAYOUT_FILE), json.dumps(metadata))
        self.drop(table)
        self.spark.sql(
            f"ALTER TABLE {self._full_name(staging_table)} RENAME TO {self._full_name(table)}"
        )

    def drop(self, table: str) -> None:
        """Drop an external table from the catalog, keeping its files.

        Raises ``ValueError`` for a managed table, because dropping it would delete its data.
        """
        name = self._full_name(table)
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} was not published by these jobs, and will not be replaced"
                )
            self.spark.sql(f"DROP TABLE {name}")
