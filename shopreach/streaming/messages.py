"""Structured Streaming jobs for message exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shopreach.analytics.conversion import CONVERSION, COUNTS, LABELS, ranked_conversion
from shopreach.functions.identifiers import extract_user_id
from shopreach.models import relational
from shopreach.plans.graph_store import graph_set_table
from shopreach.schemas import (
    BIGINT,
    CAMPAIGN,
    RAW_MESSAGES_SCHEMA,
    ROW_ORDER,
    TABLES,
    TEXT,
    make_schema,
)
from shopreach.session import shuffle_partitions
from shopreach.sources.csv_files import parse_lines, require_columns
from shopreach.sources.exports import conform_to_schema
from shopreach.sources.scratch import ScratchFolder, materialize
from shopreach.sources.versioned import AppendTable, UpsertTable
from shopreach.streaming.job import FILES_PER_BATCH, StreamJob, read_line_stream


class MessageVertices(StreamJob):
    """Ingests messages as vertices of the graph stored in the job's folder, keeping the first row per message."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.vertices = graph_set_table(spark, folder, "Message")

    def start(
        self, raw_messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        return self._start(relational.messages(raw_messages), "append", every)

    def start_on_csv(
        self,
        source_folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on a folder of CSV files with headers. Large files are split across tasks."""

        def parse_batch(scratch: ScratchFolder, lines: DataFrame) -> DataFrame:
            parsed = parse_lines(
                lines,
                columns=lambda header: header or RAW_MESSAGES_SCHEMA.fieldNames(),
                scratch=scratch,
            )
            require_columns(
                source_folder, parsed.columns, RAW_MESSAGES_SCHEMA.fieldNames()
            )
            return relational.messages(conform_to_schema(parsed, RAW_MESSAGES_SCHEMA))

        return self._start(
            read_line_stream(self.spark, source_folder, files_per_batch),
            "append",
            every,
            parse_batch,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.vertices.insert_batch(
            relational.first_messages(batch), batch.select("message_id")
        )

    def result(self) -> DataFrame:
        return self.vertices.read()


class UserDevices(StreamJob):
    """Maintains the device table. A device's attributes are replaced only by a more complete or earlier record."""

    def __init__(
        self, spark: SparkSession, folder: str, raw_first_purchase: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.raw_first_purchase = raw_first_purchase
        self.devices = UpsertTable(
            spark,
            self._path("user_devices"),
            TABLES["user_devices"].schema,
            ["client_id"],
        )

    @cached_property
    def _first_purchases(self) -> DataFrame:
        return materialize(relational.first_purchases(self.raw_first_purchase))

    def start(
        self, raw_messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        return self._start(
            relational.extract_device_attributes(raw_messages), "update", every
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.devices.upsert(
            relational.user_devices(batch, self._first_purchases), batch_id
        )

    def result(self) -> DataFrame:
        return self.devices.read()


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``ROW_ORDER``, emitting each row in the first micro-batch that contains it.

    To avoid skew from shuffling all duplicates of a row to one task, rows are first salted and deduplicated per salt.
    """
    salt = pmod(xxhash64(ROW_ORDER), lit(shuffle_partitions(stream.sparkSession)))
    return (
        stream.withColumn(ROW_ORDER, salt)
        .dropDuplicates()
        .drop(ROW_ORDER)
        .dropDuplicates()
    )


class CampaignConversion(StreamJob):
    """Maintains exact reach and conversion per campaign incrementally, adding only each batch's new users and buyers."""

    def __init__(
        self, spark: SparkSession, folder: str, raw_campaigns: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.campaigns = relational.campaigns(raw_campaigns)
        counts_schema = make_schema(**{CAMPAIGN: TEXT}, **dict.fromkeys(COUNTS, BIGINT))
        self.counts = AppendTable(
            spark, self._path("counts"), counts_schema, [CAMPAIGN]
        )
        self.conversion = AppendTable(
            spark, self._path("conversion"), CONVERSION, LABELS
        )

    def start(
        self, raw_messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        reached, converted = (lit(name) for name in COUNTS)
        metric_names = when(isnull("purchased_at"), array(reached)).otherwise(
            array(reached, converted)
        )
        user_metrics = relational.messages(raw_messages).select(
            CAMPAIGN,
            extract_user_id().alias("user_id"),
            explode(metric_names).alias("count"),
            ROW_ORDER,
        )
        return self._start(
            _deduplicate_stream(user_metrics.dropna(subset=[CAMPAIGN, "user_id"])),
            "append",
            every,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.select(
            CAMPAIGN,
            *((col("count") == name).cast(BIGINT).alias(name) for name in COUNTS),
        )
        by_campaign = increments.unionByName(self.counts.read(before=batch_id)).groupBy(
            CAMPAIGN
        )
        self.counts.replace(
            by_campaign.agg(*(F.sum(name).alias(name) for name in COUNTS)), batch_id
        )
        self.conversion.replace(
            ranked_conversion(self.counts.read(before=batch_id + 1), self.campaigns),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.conversion.read()
