"""Helpers for building DataFrames and comparing results."""

import math
import re
from collections import namedtuple
from pathlib import Path

import duckdb

from shopreach.expected_sql import build_expected_sql
from shopreach.session import changed_settings
from shopreach.sources import publishing


def make_df(spark, schema, rows):
    return spark.createDataFrame(list(rows), schema)


def _sort_key(row):
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else str(value))
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that two DataFrames or row collections have the same rows, including duplicates, in any order."""
    actual_sorted, expected_sorted = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_sorted) == len(expected_sorted)


def run_sql(statement, data_dir):
    """Run a DuckDB statement over a directory of Parquet files and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def expected_rows(query_name, data_dir):
    return run_sql(build_expected_sql(query_name), data_dir)[1]


def expected_records(query_name, data_dir):
    columns, rows = run_sql(build_expected_sql(query_name), data_dir)
    return list(map(namedtuple("Record", columns)._make, rows))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_publish(monkeypatch, table_name):
    """Make the table's next update fail after its data is written but before it is published."""
    create_marker = publishing.create_marker

    def create_marker_or_fail(spark, path):
        if f"/{table_name}/" in path:
            raise Stopped
        create_marker(spark, path)

    monkeypatch.setattr(publishing, "create_marker", create_marker_or_fail)


def count_scanned_rows(df):
    """Run the query and count the rows its file scans produce before filtering. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def count_shuffled_rows(df):
    """Run the query and return the number of rows shuffled, accurate to three significant digits."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))


def get_physical_plan(df, run=False):
    """Return the physical plan as text. With run=True, execute the query first to get the final adaptive plan."""
    if run:
        df.collect()
    with changed_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
