"""Incremental exact deduplication of Parquet files with Structured Streaming.

For each digest, the state store holds the id and *locator* (file and row index) of the first document seen with it.
State is stored in RocksDB and never expires, so duplicates are detected however late they arrive. A later document
with a known digest is a candidate duplicate: both texts are fetched by locator and compared byte for byte.

Each task pre-aggregates its rows before updating the state, so heavily duplicated texts do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnotnull,
    isnull,
    regexp_replace,
    sha2,
    struct,
)

from shopreach.llm.columns import text_or_empty
from shopreach.operators.joins import skew_join
from shopreach.session import ROCKSDB_STATE_CONFIG, changed_settings
from shopreach.sources.filesystem import join_path, escape_glob_path
from shopreach.sources.publishing import CHANGE, new_version, versions
from shopreach.sources.scratch import ScratchFolder, resolve_output_folder

_STREAM_SETTINGS = {
    **ROCKSDB_STATE_CONFIG,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_UNLIMITED_FILE_AGE = "100000d"


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash of UTF-8 text as lowercase hex."""
    return sha2(text, 256)


def _row_locator() -> Column:
    """Return a row's source file and index, normalising hostless URIs, which differ in streaming and batch reads."""
    file = regexp_replace("_metadata.file_path", "^([^:/]+):///", "$1:/")
    return struct(file.alias("file"), col("_metadata.row_index").alias("row")).cast(
        "struct<file:string,row:long>"
    )


def _batch_number(any_column: Column) -> Column:
    @arrow_udf("long")
    def batch_number(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
        )

    return batch_number(any_column)


class ExactDuplicateIndex:
    """Persistent index of documents with identical text in ``source``, a Parquet file or an append-only folder.

    The streaming checkpoint and results are stored in ``folder``; reopening the index there resumes processing.
    Source files must not change after they arrive. Results are correct even if ``digest`` has collisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = str(source)
        self._digest = digest
        self._folder = resolve_output_folder(spark, folder)
        self._findings = join_path(self._folder, "findings")
        self._schema = spark.read.parquet(self._source).select("doc_id", "text").schema

    def _located(self, df: DataFrame) -> DataFrame:
        digest = self._digest(text_or_empty()).alias("digest")
        return df.select(
            _row_locator().alias("locator"),
            "doc_id",
            digest,
            text_or_empty().alias("text"),
        )

    def _read(self, files: DataFrame) -> DataFrame:
        """Read the documents in the given files. The collected paths are bounded by the stream's own file listing."""
        paths = [escape_glob_path(file) for (file,) in files.distinct().collect()]
        return self._located(
            files.sparkSession.read.schema(self._schema).parquet(*paths)
        )

    def catch_up(self, files_per_batch: int | None = None) -> ExactDuplicateIndex:
        """Ingest all available files. Each micro-batch reads its own files and those needed to verify duplicates."""
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)

        # The streaming file source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self._source.rstrip("/").rpartition("/")
        stream_df = self._located(reader.parquet(f"{parent}{slash}{{{name}}}"))
        entry = struct(
            _batch_number(col("locator.row")).alias("batch"), "doc_id", "locator"
        )

        # Also key the state by file so that each micro-batch can identify its input files.
        entries = stream_df.select(
            "digest", col("locator.file").alias("file"), entry.alias("entry")
        )
        state = entries.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            F.min("entry").alias("first")
        )
        writer = (
            state.writeStream.outputMode("update")
            .foreachBatch(self._record)
            .trigger(availableNow=True)
        )
        with changed_settings(self._spark, _STREAM_SETTINGS):
            query = writer.option(
                "checkpointLocation", join_path(self._folder, "checkpoint")
            ).start()
        query.awaitTermination()
        return self

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's documents, each with the first-seen locator for its digest as ``original``.

        On a hash collision, the differing text is stored as ``other_text``. Replaying a batch is idempotent.
        """
        spark = updates.sparkSession
        with ScratchFolder(spark) as scratch:
            updates = scratch.save(updates)
            if any(
                version.number == batch_id
                for version in versions(spark, self._findings)
            ):
                return
            new_files = updates.filter(isnotnull("file")).select("file")
            first_seen = updates.filter(isnull("file")).select(
                "digest", col("first.locator").alias("original")
            )
            new_docs = scratch.save(
                skew_join(self._read(new_files).drop("text"), first_seen, ["digest"])
            )

            is_candidate = col("locator") != col("original")
            candidates = new_docs.filter(is_candidate).select("locator", "original")
            to_fetch = candidates.unionByName(
                candidates.withColumn("locator", col("original")).distinct()
            )
            source_texts = self._read(to_fetch.select("locator.file")).select(
                "locator", "text"
            )
            fetched = scratch.save(source_texts.join(to_fetch, "locator"))
            originals = fetched.filter(~is_candidate).select(
                "original", col("text").alias("original_text")
            )
            text_pairs = skew_join(
                fetched.filter(is_candidate), originals, ["original"]
            )
            collisions = text_pairs.filter(
                col("text").cast("binary") != col("original_text").cast("binary")
            )
            results = new_docs.join(
                collisions.select("locator", col("text").alias("other_text")),
                "locator",
                "left",
            )
            with new_version(spark, self._findings, batch_id, CHANGE) as path:
                results.write.parquet(path)

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` for each ingested row.

        Texts are compared byte for byte, with null treated as empty. Exactly one row is kept per distinct text:
        the one with the largest id (nulls sort first), with ties broken by the largest locator. Empty input
        produces empty output. Other columns are ignored.
        """
        results = self._spark.read.parquet(
            *(version.path for version in versions(self._spark, self._findings))
        )
        documents = results.select(
            "doc_id",
            "digest",
            "locator",
            struct("original", "other_text").alias("text"),
        )
        groups = documents.groupBy("text").agg(
            F.max(struct("doc_id", "locator")).alias("keeper"),
            count("*").alias("group_size"),
        )
        return skew_join(documents, groups, ["text"]).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, returning all columns of the rows kept by :meth:`ExactDuplicateIndex.verdicts`.

    Locators must point to files, so the DataFrame is first staged in the shared checkpoint folder.
    """
    spark = documents.sparkSession
    staging_path = ScratchFolder(documents.sparkSession).path("documents")
    staged_columns = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(documents.columns)
    ]
    documents.toDF(*staged_columns).write.parquet(staging_path)
    duplicates = (
        ExactDuplicateIndex(spark, staging_path)
        .catch_up()
        .verdicts()
        .filter(~col("kept"))
        .select("locator")
    )
    staged_df = spark.read.parquet(staging_path).withColumn("locator", _row_locator())
    return (
        staged_df.join(duplicates, "locator", "left_anti")
        .select(staged_columns)
        .toDF(*documents.columns)
    )
