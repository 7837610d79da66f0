"""Structured Streaming jobs for shop events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from shopreach.analytics.favourites import count_interactions, product_rank_order
from shopreach.functions.measures import sum_prices
from shopreach.functions.parsing import read_time
from shopreach.functions.times import hour_start
from shopreach.models import relational
from shopreach.operators.dedup import last_per_key
from shopreach.operators.merge import find_new_rows
from shopreach.operators.ranking import POSITION, top_k
from shopreach.operators.temporal import merge_intervals
from shopreach.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY_TOTAL,
    PURCHASE,
    RAW_EVENTS_SCHEMA,
    ROW_ORDER,
    TABLES,
    TEXT,
    TIMESTAMP,
    extend_schema,
    make_schema,
)
from shopreach.sources.versioned import AppendTable, UpsertTable
from shopreach.streaming.job import StreamJob, affected_days_filter


class TopProducts(StreamJob):
    """Maintains each user's top ``k`` products by views and purchases.

    Counts only increase, so only the previous top ``k`` and the products updated in the batch need to be ranked.
    """

    LISTS = make_schema(
        user_id=BIGINT, list_position=INT, product_id=BIGINT, event_count=BIGINT
    )

    def __init__(self, spark: SparkSession, folder: str, k: int = 5) -> None:
        super().__init__(spark, folder)
        self.k = k
        self.lists = UpsertTable(
            spark, self._path("lists"), self.LISTS, ["user_id", POSITION]
        )

    def start(self, raw_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        product_events = relational.parse_event_feed(raw_events).filter(
            isnotnull("product_id")
        )
        return self._start(count_interactions(product_events), "update", every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_top_k = self.lists.read(
            before=batch_id, matching=batch.select("user_id").distinct()
        ).drop(POSITION)
        candidates = last_per_key(
            batch.unionByName(previous_top_k), ["user_id", "product_id"], "event_count"
        )
        self.lists.upsert(
            top_k(candidates, ["user_id"], product_rank_order(), self.k), batch_id
        )

    def result(self) -> DataFrame:
        return self.lists.read()


class HourlyActivity(StreamJob):
    """Maintains the count and total price of distinct events per hour and type. Late rows update their event-time hour.

    Rows without a parseable timestamp are written unchanged to the ``quarantine`` table.
    """

    EVENTS = extend_schema(TABLES["events"].schema, day=DATE)
    HOURS = make_schema(
        hour_start=TIMESTAMP,
        event_type=TEXT,
        event_count=BIGINT,
        priced_events=BIGINT,
        total_price=MONEY_TOTAL,
        day=DATE,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = AppendTable(
            spark, self._path("quarantine"), RAW_EVENTS_SCHEMA, [ROW_ORDER]
        )
        self.events = AppendTable(
            spark, self._path("events"), self.EVENTS, TABLES["events"].columns, "day"
        )
        self.hours = UpsertTable(
            spark, self._path("hours"), self.HOURS, ["hour_start", "event_type"], "day"
        )

    def start(self, raw_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return self._start(raw_events, "append", every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch.filter(read_time("event_time").isNull()), batch_id)

        incoming = (
            relational.events(batch)
            .drop(ROW_ORDER)
            .withColumn("day", col("event_time").cast(DATE))
        )
        day_filter = affected_days_filter(incoming, "event_time")
        existing = self.events.read(before=batch_id).filter(day_filter)
        new_events = self.events.append(
            find_new_rows(
                incoming.dropna(subset="day").distinct(), existing, self.events.key
            ),
            batch_id,
        )
        self.hours.upsert(
            self._corrected(
                self.hours.read(before=batch_id, where=day_filter), new_events
            ),
            batch_id,
        )

    @staticmethod
    def _corrected(hourly_totals: DataFrame, new_events: DataFrame) -> DataFrame:
        increments = new_events.select(
            hour_start(col("event_time")).alias("hour_start"),
            "event_type",
            lit(1).alias("event_count"),
            isnotnull("price").cast(INT).alias("priced_events"),
            col("price").alias("total_price"),
            "day",
        )
        return (
            increments.unionByName(hourly_totals)
            .groupBy("hour_start", "event_type", "day")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("priced_events").alias("priced_events"),
                sum_prices("total_price").alias("total_price"),
            )
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("day")


class UserVisits(StreamJob):
    """Sessionises each user's events with an inactivity gap of ``idle``. Late rows may extend or merge sessions."""

    VISITS = make_schema(
        user_id=BIGINT,
        visit_start=TIMESTAMP,
        visit_end=TIMESTAMP,
        event_count=BIGINT,
        purchases=BIGINT,
        day=DATE,
        end_day=DATE,
    )

    def __init__(
        self, spark: SparkSession, folder: str, idle: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        self.idle = idle
        self.visits = UpsertTable(
            spark, self._path("visits"), self.VISITS, ["user_id", "visit_start"], "day"
        )

    def start(self, raw_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        single_event_sessions = relational.parse_event_feed(raw_events).select(
            "user_id",
            col("event_time").alias("visit_start"),
            col("event_time").alias("visit_end"),
            lit(1).alias("event_count"),
            col("event_type").eqNullSafe(PURCHASE).cast(INT).alias("purchases"),
        )
        return self._start(
            single_event_sessions.dropna(subset=["user_id", "visit_start"]),
            "append",
            every,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        day_filter = affected_days_filter(
            batch, "visit_start", self.idle, last_day="end_day"
        )
        user_bounds = batch.groupBy("user_id").agg(
            (F.min("visit_start") - lit(self.idle)).alias("_after"),
            (F.max("visit_end") + lit(self.idle)).alias("_before"),
        )
        # A session's end time never decreases, so filtering on it cannot drop a newer version and expose a stale one.
        stored_sessions = self.visits.read(before=batch_id, where=day_filter)
        merge_candidates = (
            stored_sessions.join(user_bounds, "user_id")
            .filter(
                (col("visit_end") > col("_after"))
                & (col("visit_start") < col("_before"))
            )
            .select(stored_sessions.columns)
        )
        intervals = batch.unionByName(merge_candidates.drop("day", "end_day"))
        merged = merge_intervals(
            intervals,
            ["user_id"],
            "visit_start",
            "visit_end",
            self.idle,
            ["event_count", "purchases"],
        )
        day_columns = {
            "day": col("visit_start").cast(DATE),
            "end_day": col("visit_end").cast(DATE),
        }
        self.visits.upsert(
            merged.withColumns(day_columns), batch_id, replacing=merge_candidates
        )

    def result(self) -> DataFrame:
        return self.visits.read().drop("day", "end_day")
