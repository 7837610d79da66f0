"""Tests for the output of the publishing jobs and their handling of reruns, interruptions and invalid input."""

import csv
import json
import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from shopreach.models.shop import Shop
from shopreach.plans import (
    cleaning,
    document_files,
    layout,
)
from shopreach.plans.warehouse import (
    QUARANTINE,
    load_tables,
    load_warehouse,
    read_warehouse,
    summarize_warehouse,
)
from shopreach.quality import constraints
from shopreach.schemas import ROW_ORDER, TABLES
from shopreach.session import changed_settings
from shopreach.sources.catalog import Namespace
from shopreach.sources.csv_files import MissingColumnError
from shopreach.sources.exports import CORE_EXPORTS, EXPORTS
from shopreach.sources.filesystem import move_data_files
from shopreach.sources.publishing import resolve_current_path
from tests import shops
from tests.support import (
    Stopped,
    assert_rows_equal,
    expected_rows,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def raw_csv(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw_csv")
    for name, rows in shops.make_edge_case_exports().items():
        if name in CORE_EXPORTS:
            shops.write_csv_file(
                raw_dir / f"{CORE_EXPORTS[name]}.csv",
                [*EXPORTS[name].fieldNames(), "extra"],
                rows,
            )
    return str(raw_dir)


@pytest.fixture(scope="module")
def cleaned(spark, raw_csv, tiny_shop, tmp_path_factory):
    """Return a directory of cleaned edge-case data that overwrote the output of another dataset."""
    output_dir = str(tmp_path_factory.mktemp("cleaned"))
    cleaning.clean_exports(spark, tiny_shop, output_dir)
    cleaning.clean_exports(spark, raw_csv, output_dir)
    return output_dir


@pytest.mark.parametrize("table", TABLES)
def test_tables_round_trip_through_csv(spark, cleaned, odd_shop, table):
    assert_rows_equal(
        cleaning.read_cleaned(spark, cleaned)[table].drop(ROW_ORDER),
        expected_rows(f"build_{table}", odd_shop),
    )


def test_cleaning_reports_row_and_null_counts(spark, cleaned, odd_shop):
    tables = {name: expected_rows(f"build_{name}", odd_shop) for name in TABLES}
    assert_rows_equal(
        cleaning.summarize_tables(spark, cleaning.read_cleaned(spark, cleaned)),
        [
            (name, len(rows), sum(row.count(None) for row in rows))
            for name, rows in tables.items()
        ],
    )


def test_message_part_files_preserve_export_order(spark, cleaned):
    message_ids = []
    for path in sorted(
        Path(resolve_current_path(spark, cleaned), cleaning.MESSAGE_PARTS).glob(
            "*/*.csv"
        )
    ):
        with open(path, encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == TABLES["messages"].columns
        message_ids += [row[0] for row in rows]
    exported_rows = sorted(
        shops.make_edge_case_exports()["raw_messages"], key=lambda row: row[ROW_ORDER]
    )
    assert message_ids == [row["message_id"] or "" for row in exported_rows]


def test_cleaning_fails_on_missing_column_before_writing(spark, raw_csv, tmp_path):
    invalid_dir = shutil.copytree(raw_csv, tmp_path / "raw")
    (invalid_dir / "campaigns.csv").write_text("id,channel\n1,email\n")
    with pytest.raises(MissingColumnError, match="campaign_type"):
        cleaning.clean_exports(spark, str(invalid_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_warehouse_enforces_constraints_across_repeated_loads(spark, cleaned, tmp_path):
    warehouse = Namespace.at(spark, str(tmp_path))
    first_summary = {
        row.table_name: row for row in load_warehouse(cleaned, warehouse).collect()
    }
    second_summary = {
        row.table_name: row for row in load_warehouse(cleaned, warehouse).collect()
    }
    for name, table in TABLES.items():
        assert second_summary[name].loaded == first_summary[name].loaded * (
            1 if table.key else 2
        )
        assert sum(second_summary[name][1:]) == 2 * sum(first_summary[name][1:])
        assert (
            spark.catalog.getTable(f"{warehouse.name}.{name}").description
            == table.comment
        )
    for check in (
        constraints.repeated_keys,
        constraints.required_nulls,
        constraints.orphans,
    ):
        check(read_warehouse(warehouse), strict=True)
    invalid_type_rows = (
        warehouse.read(QUARANTINE).filter("verdict = 'rejected_type'").collect()
    )
    assert "broken" in {
        json.loads(row.content)["user_session"] for row in invalid_type_rows
    }


def test_strict_or_malformed_load_failure_leaves_warehouse_empty(
    spark, cleaned, tmp_path
):
    warehouse = Namespace.at(spark, str(tmp_path / "warehouse"))
    with pytest.raises(constraints.ConstraintError):
        load_warehouse(cleaned, warehouse, strict=True)
    invalid_dir = shutil.copytree(
        resolve_current_path(spark, cleaned), tmp_path / "broken"
    )
    (invalid_dir / "products" / "more.csv").write_text(
        "id,product_id,brand,category_id\n1_1,one,acme,1\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        load_warehouse(str(invalid_dir), warehouse)
    assert all(sum(row[1:]) == 0 for row in summarize_warehouse(warehouse).collect())


def test_read_cleaned_accepts_reordered_columns(spark, tmp_path):
    shops.write_csv_file(
        tmp_path / "categories" / "all.csv",
        ["category_code", "category_id"],
        [{"category_id": 5}],
    )
    assert_rows_equal(
        cleaning.read_cleaned(spark, str(tmp_path))["categories"], [(5, None)]
    )


def test_read_table_maps_columns_by_position_on_header_mismatch(spark, tmp_path):
    (tmp_path / "own.csv").write_text("id,code\n5,a.b\n")
    (tmp_path / "stated.csv").write_text("category_id,category_code\na.b,5\n")
    for name, columns in (
        ("own.csv", None),
        ("stated.csv", ["category_code", "category_id"]),
    ):
        files = cleaning.TableFiles([str(tmp_path / name)], columns)
        assert_rows_equal(cleaning.read_table(spark, "categories", files), [(5, "a.b")])


def test_retry_after_failed_append_is_idempotent(
    spark, odd_shop, tmp_path, monkeypatch
):
    def move_or_fail(session, source, target):
        if source.endswith("messages"):
            raise Stopped
        move_data_files(session, source, target)

    tables = Shop(spark, odd_shop).tables
    warehouse = Namespace.at(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("shopreach.plans.warehouse.move_data_files", move_or_fail)
        load_tables(tables, "monday", warehouse)
    load_tables(tables, "monday", warehouse)
    assert_rows_equal(
        summarize_warehouse(warehouse),
        expected_rows("load_relational_warehouse", odd_shop),
    )


def test_bucketed_tables_join_without_shuffle_and_prune_partitions(
    spark, tiny_shop, sample_shop, tmp_path
):
    namespace = Namespace.at(spark, str(tmp_path))
    tables = Shop(spark, sample_shop).tables
    layout.publish_bucketed_tables(Shop(spark, tiny_shop).tables, namespace)
    layout.publish_bucketed_tables(tables, namespace)
    # Simulate a new session, where the tables are not registered in the catalog.
    for name in layout.LOOKUP_KEYS:
        namespace.drop(name)
    assert namespace.read("messages").count() == tables["messages"].count()

    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(
            namespace.read("messages").join(namespace.read("user_devices"), "client_id")
        )

    start_date = date(2024, 3, 9)
    end_date = date(2024, 3, 11)
    events_df = layout.read_date_range(namespace, "events", start_date, end_date)
    assert re.search(
        r"PartitionFilters: \[[^\]]*calendar_month.*PushedFilters: \[[^\]]*calendar_day",
        get_physical_plan(events_df),
    )
    assert_rows_equal(
        events_df,
        tables["events"]
        .filter(col("event_time").cast("date").between(start_date, end_date))
        .drop(ROW_ORDER),
    )


@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop"])
def test_import_loads_valid_files_and_quarantines_malformed_json(
    spark, shop, tmp_path, request
):
    data_dir = request.getfixturevalue(shop)
    files_df = Shop(spark, data_dir).raw["event_document_files"]
    events = document_files.import_event_files(files_df, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:2] + row[3:] for row in events],
        expected_rows("delivered_events", data_dir),
    )

    generated_ids = [row["_id"] for row in events if row["_id"] != row.given_id]
    assert len(set(generated_ids)) == sum(row.given_id is None for row in events)
    assert all(re.fullmatch("[0-9a-f]{24}", doc_id) for doc_id in generated_ids)
    assert_rows_equal(
        document_files.import_event_files(files_df.repartition(3), str(tmp_path)),
        events,
    )

    def is_invalid_json(body):
        try:
            json.loads(body or "[]")
        except ValueError:
            return True
        return False

    quarantined_df = spark.read.parquet(
        f"{resolve_current_path(spark, str(tmp_path))}/quarantine"
    )
    assert_rows_equal(
        quarantined_df, [row for row in files_df.collect() if is_invalid_json(row.body)]
    )
