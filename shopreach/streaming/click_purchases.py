"""Join clicks from the message stream to purchases from the shop event stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from shopreach.analytics.attribution import get_first_clicks
from shopreach.models import relational
from shopreach.operators.merge import find_new_rows
from shopreach.operators.temporal import forward_range_join
from shopreach.schemas import (
    BIGINT,
    DATE,
    PRICE,
    PURCHASE,
    ROW_ORDER,
    TEXT,
    TIMESTAMP,
    make_schema,
)
from shopreach.sources.versioned import AppendTable
from shopreach.streaming.job import StreamJob, affected_days_filter


class ClickPurchases(StreamJob):
    """Appends every click-purchase pair where the same user purchases within ``window`` after the click.

    A stream-stream join must either drop late rows or keep unbounded executor state for both streams. This job
    writes both to one history table instead, and emits each pair in the micro-batch where its second side arrives.
    """

    # Clicks have a message_id; purchases have an event_row_ord.
    HISTORY = make_schema(
        user_id=BIGINT,
        time=TIMESTAMP,
        day=DATE,
        message_id=TEXT,
        event_row_ord=BIGINT,
        product_id=BIGINT,
        price=PRICE,
    )
    MATCHES = make_schema(
        message_id=TEXT,
        clicked_at=TIMESTAMP,
        event_row_ord=BIGINT,
        user_id=BIGINT,
        event_time=TIMESTAMP,
        product_id=BIGINT,
        price=PRICE,
    )

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(spark, folder)
        self.window = window
        history_key = ["user_id", "time", "message_id", "event_row_ord"]
        self.history = AppendTable(
            spark, self._path("history"), self.HISTORY, history_key, "day"
        )
        self.matches = AppendTable(
            spark,
            self._path("matches"),
            self.MATCHES,
            ["message_id", "clicked_at", "event_row_ord"],
        )

    def start(
        self, raw_messages: DataFrame, raw_events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        clicks = get_first_clicks(relational.messages(raw_messages)).withColumnRenamed(
            "clicked_at", "time"
        )
        purchases = (
            relational.parse_event_feed(raw_events)
            .filter(col("event_type") == PURCHASE)
            .withColumnsRenamed({"event_time": "time", ROW_ORDER: "event_row_ord"})
            .dropna(subset=["user_id", "time"])
        )
        events = clicks.unionByName(purchases, allowMissingColumns=True).withColumn(
            "day", col("time").cast(DATE)
        )
        return self._start(events.select(self.HISTORY.fieldNames()), "append", every)

    def _pairs(self, click_source: DataFrame, purchase_source: DataFrame) -> DataFrame:
        is_click = isnotnull("message_id")
        clicks = click_source.filter(is_click).select(
            "user_id", "message_id", col("time").alias("clicked_at")
        )
        purchases = (
            purchase_source.filter(~is_click)
            .drop("message_id")
            .withColumnRenamed("time", "event_time")
        )
        return forward_range_join(
            clicks, purchases, ["user_id"], "clicked_at", "event_time", self.window
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.history.read(before=batch_id).filter(
            affected_days_filter(batch_df, "time", self.window)
        )
        new_df = self.history.append(
            find_new_rows(batch_df.distinct(), history_df, self.history.key), batch_id
        )
        self.matches.append(
            self._pairs(new_df, new_df.union(history_df)).union(
                self._pairs(history_df, new_df)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.matches.read()
