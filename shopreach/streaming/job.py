"""Streaming readers for export files, and the base class for all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, isnotnull, lit, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopreach.sources.csv_files import with_file_and_split, parse_whole_files
from shopreach.sources.exports import conform_to_schema
from shopreach.sources.filesystem import join_path
from shopreach.sources.scratch import ScratchFolder

FILES_PER_BATCH = 1_000


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, with at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream small CSV files with headers, reading each whole. A header that does not match the schema fails the query."""
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, wholetext=True
    )
    return conform_to_schema(parse_whole_files(files, schema.fieldNames()), schema)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw lines from CSV files of any size, for jobs that parse each micro-batch themselves."""
    return with_file_and_split(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            folder, lineSep="\n"
        )
    )


def _any_of(conditions: list[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:])
        if mid
        else (conditions or [lit(False)])[0]
    )


def affected_days_filter(
    batch: DataFrame,
    time_col: str,
    margin: timedelta = timedelta(0),
    first_day: str = "day",
    last_day: str = "day",
) -> Column:
    """Build a predicate matching stored rows that cover a day within ``margin`` of any timestamp in the batch.

    The bounds are literals to enable data skipping, and unaffected days in between are excluded. Dates are used because
    Spark ignores Parquet statistics for timestamps without a time zone, and because their cardinality is bounded.
    """
    bound_cols = (
        unix_date((col(time_col) + lit(offset)).cast("date"))
        for offset in (-margin, margin)
    )
    day_ranges: list[list[int]] = []
    for start, end in sorted(
        batch.filter(isnotnull(time_col)).select(*bound_cols).distinct().collect()
    ):
        if day_ranges and start <= day_ranges[-1][1] + 1:
            day_ranges[-1][1] = end
        else:
            day_ranges.append([start, end])
    bounds = (
        [date_from_unix_date(lit(day)) for day in day_range] for day_range in day_ranges
    )
    return _any_of(
        [(col(last_day) >= start) & (col(first_day) <= end) for start, end in bounds]
    )


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint in one folder and resume from it on restart.

    Tables are versioned by batch ID so that retries are idempotent. When Spark replays an unfinished micro-batch,
    the job reads the table versions preceding that batch and publishes only the missing outputs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the published result. Safe to read while the job is running."""

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)

    def _start(
        self,
        stream: DataFrame,
        output_mode: str,
        every: str | None,
        stage_batch: Callable[
            [ScratchFolder, DataFrame], DataFrame
        ] = ScratchFolder.save,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If it is unset, process the available files and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Staging the batch runs its stateful operators exactly once and gives downstream joins accurate size statistics.
            with ScratchFolder(self.spark) as scratch:
                self.apply(stage_batch(scratch, batch), batch_id)

        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self._path("checkpoint")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(process_batch).start()
