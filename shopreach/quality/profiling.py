"""Profile the raw exports before cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    substr,
    when,
)

from shopreach.frames import Frames, union_all
from shopreach.functions.identifiers import (
    CLIENT_PREFIX,
    extract_device_id,
    extract_user_id,
)
from shopreach.functions.measures import count_non_null
from shopreach.functions.parsing import (
    empty_to_null,
    read_flag,
    read_number,
    read_time,
    read_whole,
)
from shopreach.schemas import MESSAGE_TIMESTAMP_COLUMNS, ROW_ORDER

# Candidate types for a string column, narrowest first, mapped to their parsers.
INFERRED_TYPES = {
    "bigint": read_whole,
    "double": read_number,
    "boolean": read_flag,
    "timestamp": read_time,
    "string": empty_to_null,
}

# Maps each lifecycle timestamp column to the one that must precede it.
PRECEDING_STEPS = {
    **dict.fromkeys(MESSAGE_TIMESTAMP_COLUMNS[1:], "sent_at"),
    "opened_last_time_at": "opened_first_time_at",
    "clicked_first_time_at": "opened_first_time_at",
    "clicked_last_time_at": "clicked_first_time_at",
}


def _cast_to_string_sql(column: str) -> str:
    return f"CAST(`{column}` AS STRING)"


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to (``position``, ``cell``) rows. A placeholder (``_real`` false) preserves an empty export's columns."""
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    padded_df = df.withColumn("_real", lit(True)).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    string_values = array(
        *(empty_to_null(_cast_to_string_sql(column)) for column in df.columns)
    )
    return padded_df.select(
        "_real", posexplode(string_values).alias("position", "cell")
    )


def profile_columns(exports: Frames) -> DataFrame:
    """Return each column's narrowest compatible type, non-null and null counts, and maximum value length.

    Scans every row, because a single nonconforming value is enough to break a typed load.
    """
    # Only timestamps have two hyphens and every integer is also a number, so most values need just one pattern match.
    has_two_hyphens = substr("cell", instr("cell", "-") + 1).contains("-")
    value_type = (
        when(col("cell").isNull(), None)
        .when(has_two_hyphens, when(read_time("cell").isNotNull(), "timestamp"))
        .when(read_whole("cell").isNotNull(), "bigint")
        .when(read_number("cell").isNotNull(), "double")
    )
    value_count = count("cell")
    inferred_type = (
        when(value_count == 0, "string")
        .when(count_if(col("form") == "bigint") == value_count, "bigint")
        .when(count_if(col("form").isin("bigint", "double")) == value_count, "double")
        .when(count(read_flag("cell")) == value_count, "boolean")
        .when(count_if(col("form") == "timestamp") == value_count, "timestamp")
        .otherwise("string")
    )
    statistics = [
        inferred_type.alias("inferred_type"),
        value_count.alias("value_count"),
        (count_if("_real") - value_count).alias("null_count"),
        F.max(length("cell")).alias("max_length"),
    ]

    def profile_export(name: str, df: DataFrame) -> DataFrame:
        column_stats_df = (
            _unpivot_cells(df)
            .withColumn("form", value_type)
            .groupBy("position")
            .agg(*statistics)
        )
        column_name = lit(df.columns)[col("position")].alias("column_name")
        return column_stats_df.select(
            lit(name).alias("table_name"), column_name, "*"
        ).drop("position")

    return union_all(profile_export(name, df) for name, df in exports.items())


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Parse each untyped string column as the narrowest type that preserves all of its values."""
    types = dict(
        profile_columns({"": df}).select("column_name", "inferred_type").collect()
    )
    return df.select(
        *(
            INFERRED_TYPES[types[column]](_cast_to_string_sql(column)).alias(column)
            for column in df.columns
        )
    )


def completeness_histogram(exports: Frames) -> DataFrame:
    """Count each export's rows by their number of non-empty values, excluding the row order column."""

    def count_populated_columns(name: str, df: DataFrame) -> DataFrame:
        columns = df.drop(ROW_ORDER).columns
        return df.select(
            lit(name).alias("table_name"),
            count_non_null(
                empty_to_null(_cast_to_string_sql(column)) for column in columns
            ).alias("filled_cells"),
            lit(len(columns)).alias("column_count"),
        )

    completeness_df = union_all(
        count_populated_columns(name, df) for name, df in exports.items()
    )
    return completeness_df.groupBy(completeness_df.columns).agg(
        count("*").alias("row_count")
    )


def audit_client_ids(exports: Iterable[DataFrame]) -> DataFrame:
    """Return each client id with its parsed user and device ids, format validation status and row count."""
    client_counts_df = (
        union_all(df.select("client_id") for df in exports).groupBy("client_id").count()
    )
    status = (
        when(isnull("client_id"), "missing")
        .when(
            ~col("client_id").cast("string").startswith(CLIENT_PREFIX), "wrong_prefix"
        )
        .when(isnull("user_id"), "no_user")
        .when(isnull("device_id"), "no_device")
        .otherwise("complete")
    )
    parsed_df = client_counts_df.withColumns(
        {"user_id": extract_user_id(), "device_id": extract_device_id()}
    )
    return parsed_df.select(
        "client_id",
        "user_id",
        "device_id",
        status.alias("status"),
        col("count").alias("row_count"),
    )


def count_lifecycle_anomalies(messages_df: DataFrame) -> DataFrame:
    """For each step in :data:`PRECEDING_STEPS`, count the rows where it occurs without, or before, its preceding step."""

    def count_step_anomalies(step: str, preceding: str) -> Column:
        return struct(
            lit(step).alias("step"),
            lit(preceding).alias("preceding_step"),
            count(step).alias("row_count"),
            count_if(isnotnull(step) & isnull(preceding)).alias("without_preceding"),
            count_if(col(step) < col(preceding)).alias("before_preceding"),
        )

    step_counts = array(
        *(
            count_step_anomalies(step, preceding)
            for step, preceding in PRECEDING_STEPS.items()
        )
    )
    return messages_df.agg(step_counts.alias("tallies")).select(inline("tallies"))
