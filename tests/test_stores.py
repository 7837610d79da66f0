"""Tests for user erasure across the three stores and table restoration from documents, on a hand-checkable dataset."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shopreach.models.shop import Shop
from shopreach.plans import queries
from shopreach.plans.erasure import erase, folders_to_purge
from shopreach.plans.restoration import restore_tables
from shopreach.plans.stores import Stores, find_count_mismatches
from tests.shops import STRANGER, A, B
from tests.support import Stopped, assert_rows_equal, make_df, fail_before_publish


def test_interrupted_erasure_completes_on_retry_and_lists_all_stale_folders(
    spark, tiny_shop, tmp_path, monkeypatch
):
    stores = Stores.at(spark, str(tmp_path)).load(Shop(spark, tiny_shop).tables)
    assert_rows_equal(
        find_count_mismatches(stores),
        [
            ("message", "m6", 0, 1, 1),
            ("event", str(STRANGER), 0, 1, 0),
            ("friendship", f"{A},{STRANGER}", 0, 1, 0),
        ],
    )
    requests_df = make_df(spark, "user_id bigint", [(B,), (B,), (STRANGER,), (None,)])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_publish(patch, "Message")
        erase(requests_df, stores)
    counts = {
        (row.store, row.set_name): row.rows_after
        for row in erase(requests_df, stores).collect()
    }
    assert len(counts) == 28
    assert (
        counts["warehouse", "messages"]
        == counts["documents", "messages"]
        == counts["graph", "Message"]
        == 3
    )
    assert (
        counts["documents", "events"],
        counts["documents", "products"],
        counts["graph", "User"],
    ) == (0, 4, 2)

    stale_folders = {Path(urlparse(folder).path) for folder in folders_to_purge(stores)}
    live_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if stale_folders.isdisjoint(file.parents)
    ]
    content = str([pq.ParquetFile(file).read().to_pylist() for file in live_files])
    assert str(A) in content and str(B) not in content and str(STRANGER) not in content


def test_restore_reports_data_lost_in_document_round_trip(spark, tiny_shop):
    """Null flags are restored as false, so every attribute row is reported as one lost row and one added row."""
    unchanged_counts = dict(
        users=3,
        user_devices=3,
        user_friends=3,
        categories=3,
        products=4,
        events=7,
        campaigns=3,
        messages=6,
    )
    changed_tables = [("bulk_attributes", 2, 2, 2), ("subject_attributes", 3, 3, 3)]
    report_df = queries.restore_tables_from_documents(spark, tiny_shop)
    assert_rows_equal(
        report_df,
        [
            *((name, count, 0, 0) for name, count in unchanged_counts.items()),
            *changed_tables,
        ],
    )


def test_only_listed_files_are_restored(spark, tmp_path):
    event = {"event_time": {"$date": "2024-03-10T02:30:00"}, "user_id": 1, "price": 0.1}
    device = {
        "client_id": 5,
        "device_id": -1,
        "stream": "",
        "first_purchase_date": "2024-01-02T00:00:00",
    }
    file_contents = {
        "people [1].txt": json.dumps(
            {"user_id": 2, "friends": [1, 2], "devices": [device]}, indent=1
        ),
        "lines": f"{json.dumps(event)}\n{json.dumps(event)}\n",
        "array": json.dumps([event], indent=1),
        "unlisted": json.dumps(event),
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    manifest = {
        "users": ["people [1].txt"],
        "events": ["lines", "array"],
        "products": [],
        "campaigns": [],
        "messages": [],
    }
    files = {
        collection: [str(tmp_path / name) for name in names]
        for collection, names in manifest.items()
    }
    tables = restore_tables(spark, files, str(tmp_path / "out"))
    assert_rows_equal(
        tables["user_devices"], [(5, 2, None, datetime(2024, 1, 2), None, None, None)]
    )
    assert_rows_equal(tables["user_friends"], [(1, 2), (2, 2)])
    assert_rows_equal(
        tables["events"],
        [(datetime(2024, 3, 10, 2, 30), None, None, 1, None, Decimal("0.10"))] * 3,
    )
    with pytest.raises(FileNotFoundError, match="gone.json"):
        restore_tables(
            spark,
            files | {"products": [str(tmp_path / "gone.json")]},
            str(tmp_path / "out"),
        )
