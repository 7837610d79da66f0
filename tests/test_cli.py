"""End-to-end CLI tests, from raw exports through every output format to query results."""

from datetime import datetime
from pathlib import Path

import pytest

from shopreach.catalogue import QUERIES
from shopreach.cli import STREAMS, main
from tests import shops
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_each_loader_produces_queryable_output(run, tiny_shop, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    assert "10 rows" in run("clean", tiny_shop, cleaned_dir)
    assert "constraints" in run(
        "load-warehouse", cleaned_dir, tmp_path / "warehouse", "--strict", status=1
    )
    assert "rejected_orphan" in run(
        "load-warehouse",
        cleaned_dir,
        tmp_path / "warehouse",
        "--namespace",
        "tiny_shop",
    )
    assert "messages_chunk_6" in run("export-documents", cleaned_dir, tmp_path / "json")
    assert "5 rows" in run("load-documents", tmp_path / "json", tmp_path / "documents")
    assert "13 rows" in run("load-graph", cleaned_dir, tmp_path / "graph")
    assert "linked_rows" in run(
        "arrange", cleaned_dir, tmp_path / "arranged", "--buckets", 2
    )
    for source, expected_rate in (
        ("cleaned", "50.0"),
        ("warehouse", "50.0"),
        ("graph", "50.0"),
        ("documents", "33.33"),
    ):
        output = run("conversion", tmp_path / source, "--source", source)
        assert (
            output.index("100.0") < output.index(expected_rate) < output.index("2 rows")
        )
    assert "3 rows" in run(
        "top-products", tmp_path / "warehouse", "--source", "warehouse", "--top", 2
    )

    (tmp_path / "files.json").write_text('{"events": []}')
    assert "10 rows" in run(
        "restore-tables",
        tmp_path / "json",
        tmp_path / "back",
        "--files",
        tmp_path / "files.json",
    )
    assert "m6" in run("reconcile", tmp_path)


def test_report_writes_four_csv_files(run, tiny_shop, tmp_path):
    run("report", tiny_shop, tmp_path)
    reports = {
        file.parent.name: file.read_text() for file in tmp_path.glob("*/*/*.csv")
    }
    assert len(reports) == 4
    assert (
        reports["purchase_ratio"]
        == "label,amount,share_pct\nPurchased,2,66.7\nNot Purchased,1,33.3\n"
    )


def test_query_supports_save_and_strict_options(spark, run, tiny_shop, tmp_path):
    run("query", "build_users", tiny_shop, "--save", tmp_path / "users")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "users")),
        [(shops.A,), (shops.B,), (shops.C,)],
    )
    assert "oops" in run("query", "check_types", tiny_shop, "--strict", status=1)
    assert "holds none of" in run("query", "build_users", tmp_path, status=1)


def test_invalid_input_directory_fails(run, tmp_path):
    assert "holds no graph" in run(
        "conversion", tmp_path, "--source", "graph", status=1
    )
    assert "does not exist" in run(
        "conversion", tmp_path / "nowhere", "--source", "warehouse", status=1
    )


def test_summarize_computes_statistics_per_file(spark, run, tmp_path):
    shops.write_csv_file(
        tmp_path / "runs" / "a.csv",
        ["x", "y"],
        [{"x": 1, "y": 5}, {"x": 2}, {"x": 3, "y": "n/a"}],
    )
    shops.write_csv_file(tmp_path / "runs" / "b.csv", ["x", "y"], [{"x": "1e-3"}])
    run("summarize", tmp_path / "runs", "--save", tmp_path / "summary")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "summary")),
        [
            ("a.csv", "x", 3, 2.0, 1.0),
            ("a.csv", "y", 1, 5.0, None),
            ("b.csv", "x", 1, 0.001, None),
            ("b.csv", "y", 0, None, None),
        ],
    )
    assert "2 rows" in run("summarize", tmp_path / "runs", "--matrix")


def test_scan_infers_column_types_from_all_values(spark, run, tmp_path):
    (tmp_path / "any.csv").write_text(
        "id,unit price,on,day,note\n1515915625651478851,2,1,2024-01-01,1\n2.0,2.5,no,,x\n"
    )
    run("scan", tmp_path / "any.csv", "--save", tmp_path / "typed")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "typed")),
        [
            (1515915625651478851, 2.0, True, datetime(2024, 1, 1), "1"),
            (2, 2.5, False, None, "x"),
        ],
    )


def test_import_events_reads_directory_and_quarantines_malformed_files(
    spark, run, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "whole.json").write_text('[{"user_id": 1},\n {"user_id": 1}]')
    (tmp_path / "in" / "cut_off.json").write_text('[{"user_id": 2},')
    assert "2 rows" in run("import-events", tmp_path / "in", tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out" / "*" / "quarantine"))
        .first()
        .file_id.endswith("cut_off.json")
    )


def test_readme_lists_every_query_and_stream():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in [*QUERIES, *STREAMS] if f"`{name}`" not in readme] == []


def test_fetch_reads_jdbc_query_with_range_partitioning(run):
    """Uses an in-memory database embedded in the Spark process, so no server is needed."""
    query = "SELECT * FROM (VALUES 1, 5, 99) AS numbers (n)"
    assert "3 rows" in run(
        "fetch", "jdbc:derby:memory:fetch;create=true", query, "n", 2, 8, 3
    )
