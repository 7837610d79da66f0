"""Bucket, partition and sort the large tables for the queries that a database would serve from indexes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, trunc, when

from shopreach.frames import Frames, run_concurrently, union_all
from shopreach.functions.measures import total
from shopreach.schemas import TABLES
from shopreach.sources.catalog import TableLayout, Namespace, bucket_count

DAY = "calendar_day"
MONTH = "calendar_month"

# The join or lookup key of each table, and the timestamp column that each log table is filtered by.
LOOKUP_KEYS = {
    "messages": "client_id",
    "user_devices": "client_id",
    "events": "user_id",
}
LOG_TIMES = {"messages": "sent_at", "events": "event_time"}


def publish_bucketed_table(
    store: Namespace,
    name: str,
    df: DataFrame,
    key: str,
    time_column: str | None,
    num_buckets: int,
) -> None:
    """Write a table bucketed by ``key``, replacing any existing table of the same name.

    With a ``time_column``, rows are also partitioned by month and sorted by time, so :func:`read_date_range` can prune
    other months' partitions and skip other days' pages. Spark pushes down filters on dates, but not on TIMESTAMP_NTZ.
    """
    if time_column is None:
        store.publish(name, df, TableLayout(key, (key,), buckets=num_buckets))
        return
    day = col(time_column).cast("date")
    dated_df = df.withColumns({DAY: day, MONTH: trunc(day, "month")})
    store.publish(
        name, dated_df, TableLayout(key, (time_column,), (MONTH,), num_buckets)
    )


def publish_bucketed_tables(
    tables: Frames, warehouse: Namespace, num_buckets: int | None = None
) -> None:
    """Write messages, devices and events bucketed by lookup key, so that messages and devices join without a shuffle.

    By default, the number of buckets is derived from the size of the larger log table.
    """
    num_buckets = num_buckets or bucket_count(
        *(tables[log_table] for log_table in LOG_TIMES)
    )

    def publish(name: str) -> None:
        df = tables[name].select(TABLES[name].columns)
        publish_bucketed_table(
            warehouse, name, df, LOOKUP_KEYS[name], LOG_TIMES.get(name), num_buckets
        )

    run_concurrently(warehouse.spark, LOOKUP_KEYS, publish)


def read_date_range(
    warehouse: Namespace, log_table: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the stored messages or events from ``start_date`` to ``end_date``, inclusive."""
    in_range = col(MONTH).between(start_date.replace(day=1), end_date) & col(
        DAY
    ).between(start_date, end_date)
    return warehouse.read(log_table).filter(in_range).drop(DAY, MONTH)


def daily_join_coverage(warehouse: Namespace) -> DataFrame:
    """For each log table and day, count all rows and those that join to a device with a non-null ``user_id``."""
    owned_devices = warehouse.read("user_devices").filter(isnotnull("user_id"))

    def compute_coverage(log_table: str) -> DataFrame:
        join_key = LOOKUP_KEYS[log_table]
        linked_keys = owned_devices.select(
            join_key, lit(True).alias("linked")
        ).distinct()
        # Group by a struct: grouping directly by the key would read each bucket in one task, even if skewed by a hot key.
        counts = (
            warehouse.read(log_table)
            .groupBy(struct(join_key, DAY).alias("cell"))
            .count()
            .select("cell.*", "count")
        )
        return (
            counts.join(linked_keys, join_key, "left")
            .groupBy(lit(log_table).alias("table_name"), DAY)
            .agg(
                F.sum("count").alias("row_count"),
                total(when(col("linked"), col("count"))).alias("linked_rows"),
            )
        )

    return union_all(map(compute_coverage, LOG_TIMES))
