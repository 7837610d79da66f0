"""Versioned tables that add support for incremental changes on top of plain Parquet.

Each change is published as its own version, so only the changed rows are written. Republishing the latest version
number is a no-op, which makes batch replays idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from shopreach.frames import create_local_frame
from shopreach.operators.dedup import last_per_key
from shopreach.operators.merge import find_new_rows
from shopreach.schemas import BIGINT, BOOLEAN, INT, extend_schema
from shopreach.sources.compression import write_table
from shopreach.sources.publishing import (
    CHANGE,
    FULL,
    SINCE,
    Version,
    list_live_versions,
    new_version,
    next_version_number,
    versions,
)

# Compact into a full snapshot after this many upserts, to bound the cost of a read.
UPSERTS_PER_SNAPSHOT = 32

# Merge factor for tiered compaction: this many versions in one tier are merged into one version in the next.
APPENDS_PER_MERGE = 8

KEY_BUCKETS = 4096


class VersionedTable:
    """Base class for append and upsert tables. Writes without a ``version`` use the next version number.

    Rows are clustered by the ``arranged_by`` column, so filters on it benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        arranged_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.arranged_by = arranged_by

    def _live(self, before: int | None) -> list[Version]:
        return list_live_versions(self.spark, self.folder, before)

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_frame(self.spark, [], schema)
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.schema.fieldNames()).to(self.schema)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.arranged_by is None:
            return rows
        return rows.hint("rebalance", self.arranged_by).sortWithinPartitions(
            self.arranged_by
        )

    def _publish(self, rows: DataFrame, number: int | None, kind: str) -> str:
        published = versions(self.spark, self.folder)
        if number is not None and published and number < published[-1].number:
            raise ValueError(
                f"{self.folder} is past version {number}; has its stream lost its checkpoint?"
            )
        for version in published:
            if (version.number, version.kind) == (number, kind):
                return version.path
        with new_version(self.spark, self.folder, number, kind) as path:
            write_table(self._arranged(rows), path)
        return path

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Publish rows as a full snapshot. They may be derived from the table's current contents."""
        self._publish(self._typed(rows), version, FULL)


class AppendTable(VersionedTable):
    """An append-only table. Existing rows never change, so a read is a plain scan.

    Appends are compacted in tiers. Both the number of folders a read opens and the number of times a row is
    rewritten grow logarithmically with the number of appends.
    """

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._load([version.path for version in self._live(before)], self.schema)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append rows as a new version and read them back from storage."""
        version = (
            next_version_number(self.spark, self.folder) if version is None else version
        )
        appended_path = self._publish(self._typed(rows), version, CHANGE)
        tier_size = 1
        while (version + 1) % (tier_size * APPENDS_PER_MERGE) == 0:
            tier_size *= APPENDS_PER_MERGE
        to_compact = (
            [v for v in self._live(version + 1) if v.first > version - tier_size]
            if tier_size > 1
            else []
        )
        if len(to_compact) > 1:
            self._publish(
                self._load([v.path for v in to_compact], self.schema),
                version,
                f"{SINCE}{to_compact[0].first}",
            )
        return self._load([appended_path], self.schema)

    def insert_absent(self, rows: DataFrame) -> DataFrame:
        """Append and return the rows whose key is not in the table (first write wins). Input keys must be unique."""
        return self.append(find_new_rows(rows, self.read(), self.key))


class BucketedTable(AppendTable):
    """An append-only table, hash-bucketed and sorted by key, for batches that are small relative to the table."""

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.key), lit(KEY_BUCKETS))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        bucketed_df = rows.withColumn("_bucket", self._bucket()).hint(
            "rebalance", "_bucket"
        )
        return bucketed_df.sortWithinPartitions("_bucket", *self.key)

    def insert_batch(self, rows: DataFrame, batch_keys: DataFrame) -> DataFrame:
        """Insert like :meth:`insert_absent`, but scan only the buckets for ``batch_keys``, the keys of ``rows``.

        Existing keys are first semi-joined to the batch keys. For a small batch, Spark can do this without
        shuffling the existing keys, which it cannot do for the anti join itself.
        """
        bucket_ids = ", ".join(
            map(str, batch_keys.agg(collect_set(self._bucket())).first()[0] or [-1])
        )
        existing_df = self._load(
            [version.path for version in self._live(None)],
            extend_schema(self.schema, _bucket=INT),
        )
        pruned_df = existing_df.filter(f"_bucket IN ({bucket_ids}) OR _bucket IS NULL")
        return self.append(
            find_new_rows(
                rows,
                pruned_df.join(batch_keys.distinct(), self.key, "left_semi"),
                self.key,
            )
        )


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, where later versions update or delete earlier rows."""

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        Both filters are applied before versions are merged, so a batch processes only the rows it needs.
        ``matching`` holds the values to look up for a subset of the key columns. ``where`` is pushed down to the
        scan, and must be true for a key's latest row whenever it is true for an earlier one.
        """
        live_versions = self._live(before)
        change_schema = extend_schema(self.schema, _version=BIGINT, _removed=BOOLEAN)
        snapshot = self._load(
            [version.path for version in live_versions if version.kind == FULL],
            self.schema,
        )
        changes = self._load(
            [version.path for version in live_versions if version.kind == CHANGE],
            change_schema,
        )
        if where is not None:
            snapshot, changes = snapshot.filter(where), changes.filter(where)
        if matching is not None:
            snapshot, changes = (
                df.join(matching, matching.columns, "left_semi")
                for df in (snapshot, changes)
            )
        latest_df = (
            last_per_key(changes, self.key, "_version")
            .filter(~col("_removed"))
            .drop("_version", "_removed")
        )
        return (
            find_new_rows(snapshot, changes, self.key)
            .unionByName(latest_df)
            .select(self.schema.fieldNames())
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must have unique keys. Keys in ``replacing`` but not in ``rows`` are deleted."""
        version = (
            next_version_number(self.spark, self.folder) if version is None else version
        )
        changes = self._typed(rows).withColumn("_removed", lit(False))
        if replacing is not None:
            tombstones = self._typed(replacing).withColumn("_removed", lit(True))
            changes = last_per_key(
                changes.unionByName(tombstones), self.key, ~col("_removed")
            )
        self._publish(
            changes.withColumn("_version", lit(version).cast(BIGINT)), version, CHANGE
        )
        if len(self._live(before=version + 1)) > UPSERTS_PER_SNAPSHOT:
            self.replace(self.read(before=version + 1), version)
