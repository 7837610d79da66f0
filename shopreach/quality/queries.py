"""Data quality checks and profiling queries over a directory of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopreach.models.shop import Shop
from shopreach.quality import constraints, profiling
from shopreach.sources.exports import CORE_EXPORTS, read_exports


def check_unique(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Find duplicate primary and unique keys in the cleaned tables."""
    return constraints.repeated_keys(Shop(spark, data_dir).tables, strict)


def check_not_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the nulls in each required column of the cleaned tables."""
    return constraints.required_nulls(Shop(spark, data_dir).tables, strict)


def check_foreign_key(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Values in the cleaned tables that name a parent row which does not exist."""
    return constraints.orphans(Shop(spark, data_dir).tables, strict)


def check_types(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Find raw values that cannot be parsed as their column's data type."""
    return constraints.find_unparseable_values(read_exports(spark, data_dir), strict)


def infer_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of the five core exports."""
    return profiling.profile_columns(read_exports(spark, data_dir, CORE_EXPORTS))


def row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of populated fields per row for each of the five core exports."""
    return profiling.completeness_histogram(read_exports(spark, data_dir, CORE_EXPORTS))


def decode_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each client id in the exports into user and device ids, and classify its format."""
    client_exports = read_exports(
        spark, data_dir, ["raw_messages", "raw_first_purchase", "raw_device_events"]
    )
    return profiling.audit_client_ids(client_exports.values())


def check_message_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid message timestamp sequences, such as a click without an open. Cleaning does not fix these."""
    return profiling.count_lifecycle_anomalies(Shop(spark, data_dir).tables["messages"])
