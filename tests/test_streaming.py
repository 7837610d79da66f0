"""Tests that streaming jobs match the batch results despite out-of-order rows and mid-batch failures."""

import os
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, date_add, lit

from shopreach.models.shop import Shop
from shopreach.schemas import RAW_MESSAGES_SCHEMA
from shopreach.sources.exports import EXPORTS
from shopreach.sources.versioned import AppendTable
from shopreach.streaming.click_purchases import ClickPurchases
from shopreach.streaming.events import HourlyActivity, TopProducts, UserVisits
from shopreach.streaming.job import csv_stream, parquet_stream, affected_days_filter
from shopreach.streaming.messages import MessageVertices, UserDevices
from tests import shops
from tests.support import (
    Stopped,
    assert_rows_equal,
    expected_records,
    expected_rows,
    count_scanned_rows,
    fail_before_publish,
)

NUM_BATCHES = 3


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Stream each export out of order in three files. The second batch fails twice: before and after publishing."""

    def run(job_factory, last_table, *exports):
        def write_batch_files(batch_id):
            for name in exports:
                rows = shops.make_edge_case_exports()[name][batch_id::NUM_BATCHES]
                shops.write_parquet(tmp_path / name / f"{batch_id}.parquet", name, rows)

        def process_available(job):
            streams = [
                parquet_stream(
                    spark, str(tmp_path / name), EXPORTS[name], files_per_batch=1
                )
                for name in exports
            ]
            job.start(*streams).awaitTermination()
            return job

        def apply_then_fail(batch_df, batch_id):
            job_factory(folder).apply(batch_df, batch_id)
            raise Stopped

        folder = str(tmp_path / "job")
        write_batch_files(0)
        assert not process_available(job_factory(folder)).result().isEmpty()
        write_batch_files(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            fail_before_publish(patch, last_table)
            process_available(job_factory(folder))
        failing_job = job_factory(folder)
        failing_job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="Stopped"):
            process_available(failing_job)
        write_batch_files(2)
        return process_available(job_factory(folder))

    return run


@pytest.fixture(scope="module")
def events(odd_shop):
    return expected_records("event_rows", odd_shop)


def test_late_row_does_not_scan_intervening_days(spark, tmp_path):
    rows_per_day = 20_000
    day = date_add(lit("2024-01-01"), (col("id") % 100).cast("int"))
    history_df = spark.range(100 * rows_per_day).select(day.alias("day"))
    history_table = AppendTable(
        spark, str(tmp_path), history_df.schema, ["day"], arranged_by="day"
    )
    history_table.append(history_df)
    batch_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ '2024-01-02 23:45:00'), (TIMESTAMP_NTZ '2024-04-09 12:00:00'), (NULL)"
    )
    affected_df = history_table.read().filter(
        affected_days_filter(batch_df, "col1", timedelta(minutes=30))
    )
    assert (
        affected_df.count() == 3 * rows_per_day
        and count_scanned_rows(affected_df) <= 6 * rows_per_day
    )


@pytest.mark.parametrize("whole_files", [False, True])
def test_message_vertices_keep_first_rows_and_ignore_a_redelivered_file(
    spark, odd_shop, tmp_path, whole_files
):
    rows = sorted(
        shops.make_edge_case_exports()["raw_messages"], key=lambda row: row["row_ord"]
    )
    batch_sizes = []
    for start_index, files in (
        (0, [rows[:200], rows[200:400]]),
        (2, [rows[400:], rows[:200]]),
    ):
        for index, content in enumerate(files, start=start_index):
            path = tmp_path / "arriving" / f"{index}.csv"
            shops.write_csv_file(path, RAW_MESSAGES_SCHEMA.fieldNames(), content)
            os.utime(path, (index, index))
        job = MessageVertices(spark, str(tmp_path / "graph"))
        job.apply = lambda batch_df, batch_id, apply=job.apply: batch_sizes.append(
            batch_df.count()
        ) or apply(batch_df, batch_id)
        if whole_files:
            job.start(
                csv_stream(
                    spark,
                    str(tmp_path / "arriving"),
                    RAW_MESSAGES_SCHEMA,
                    files_per_batch=1,
                )
            ).awaitTermination()
        else:
            job.start_on_csv(
                str(tmp_path / "arriving"), files_per_batch=1
            ).awaitTermination()
    assert batch_sizes == [200, 200, len(rows) - 400, 200]
    assert_rows_equal(job.result(), expected_rows("message_vertices", odd_shop))


def test_user_devices(spark, odd_shop, run_with_a_crash):
    first_purchases_df = Shop(spark, odd_shop).raw["raw_first_purchase"]
    job = run_with_a_crash(
        lambda folder: UserDevices(spark, folder, first_purchases_df),
        "user_devices",
        "raw_messages",
    )
    assert_rows_equal(job.result(), expected_rows("build_user_devices", odd_shop))


def test_top_products(spark, events, run_with_a_crash):
    counts_by_user = defaultdict(Counter)
    for event in events:
        if event.event_type in ("view", "purchase") and None not in (
            event.user_id,
            event.product_id,
        ):
            counts_by_user[event.user_id][event.product_id] += 1
    expected = [
        (user, rank, product, counts[product])
        for user, counts in counts_by_user.items()
        for rank, product in enumerate(
            sorted(counts, key=lambda product: (-counts[product], product))[:5], start=1
        )
    ]
    assert_rows_equal(
        run_with_a_crash(
            lambda folder: TopProducts(spark, folder), "lists", "raw_events"
        ).result(),
        expected,
    )


def test_hourly_activity(spark, events, run_with_a_crash):
    hourly_prices = defaultdict(list)
    for event in {
        event._replace(row_ord=None, category_id=None)
        for event in events
        if event.event_time
    }:
        hourly_prices[
            event.event_time.replace(minute=0, second=0, microsecond=0),
            event.event_type,
        ].append(event.price)
    expected = [
        (*key, len(prices), len(prices) - prices.count(None), sum(filter(None, prices)))
        for key, prices in hourly_prices.items()
    ]
    job = run_with_a_crash(
        lambda folder: HourlyActivity(spark, folder), "hours", "raw_events"
    )
    assert_rows_equal(job.result(), expected)
    assert_rows_equal(
        job.quarantine.read().select("row_ord"),
        [(event.row_ord,) for event in events if not event.event_time],
    )


def test_user_sessions(spark, events, run_with_a_crash):
    sorted_events = sorted(
        (e.user_id, e.event_time, e.event_type == "purchase")
        for e in events
        if e.user_id and e.event_time
    )
    expected = []
    for user, user_events in groupby(sorted_events, key=lambda event: event[0]):
        session = None
        for _, event_time, is_purchase in user_events:
            if session is None or event_time - session[2] >= timedelta(minutes=30):
                expected.append(session := [user, event_time, event_time, 0, 0])
            session[2:] = event_time, session[3] + 1, session[4] + is_purchase
    assert_rows_equal(
        run_with_a_crash(
            lambda folder: UserVisits(spark, folder), "visits", "raw_events"
        ).result(),
        expected,
    )


def test_click_purchases(spark, odd_shop, events, run_with_a_crash):
    clicks = {
        (m.message_id, m.clicked_first_time_at, m.user_id)
        for m in expected_records("message_rows", odd_shop)
    }
    expected = [
        (
            message_id,
            clicked_at,
            e.row_ord,
            user_id,
            e.event_time,
            e.product_id,
            e.price,
        )
        for message_id, clicked_at, user_id in filter(all, clicks)
        for e in events
        if (e.user_id, e.event_type) == (user_id, "purchase") and e.event_time
        if clicked_at <= e.event_time <= clicked_at + timedelta(hours=24)
    ]
    job = run_with_a_crash(
        lambda folder: ClickPurchases(spark, folder),
        "matches",
        "raw_messages",
        "raw_events",
    )
    assert_rows_equal(job.result(), expected)
