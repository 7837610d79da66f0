"""Restore the ten relational tables from document files and measure the data lost in the document model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    nullif,
)

from shopreach.frames import Frames, run_concurrently, union_all
from shopreach.functions.measures import total
from shopreach.functions.parsing import read_time
from shopreach.functions.times import WRAPPED_TIME, unwrap_time
from shopreach.models.documents import DEVICE_DEFAULTS
from shopreach.models.relational import user_friends
from shopreach.plans.document_files import read_listed_files
from shopreach.schemas import CAMPAIGN, TABLES, TIMESTAMP
from shopreach.sources.compression import write_table
from shopreach.sources.filesystem import join_path
from shopreach.sources.publishing import new_version


def _cast_to_table_schema(rows: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to the table's schema. Documents store timestamps as strings and prices as doubles."""
    exprs = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in TABLES[name].schema
    }
    for ts_col in (
        field.name for field in TABLES[name].schema if field.dataType == TIMESTAMP
    ):
        exprs[ts_col] = (
            unwrap_time(ts_col)
            if rows.schema[ts_col].dataType == WRAPPED_TIME
            else read_time(ts_col)
        )
    return rows.select(*(expr.alias(column) for column, expr in exprs.items()))


def tables_from_documents(documents: Frames) -> Frames:
    """Rebuild the ten tables from the data preserved in the five collections."""
    users_df = documents["users"]
    campaigns_df = documents["campaigns"].withColumnRenamed("_id", CAMPAIGN)
    defaults_to_null = {
        name: nullif(name, lit(default)) for name, default in DEVICE_DEFAULTS.items()
    }

    def flatten_attributes(struct_col: str) -> DataFrame:
        return (
            campaigns_df.filter(isnotnull(struct_col))
            .select(CAMPAIGN, f"{struct_col}.*")
            .distinct()
        )

    tables = {
        "users": users_df,
        "user_devices": users_df.select("user_id", inline("devices")).withColumns(
            defaults_to_null
        ),
        "user_friends": user_friends(users_df.select("user_id", explode("friends"))),
        "categories": documents["products"]
        .select(TABLES["categories"].columns)
        .distinct(),
        "products": documents["products"].withColumnRenamed("_id", "id"),
        "events": documents["events"],
        "campaigns": campaigns_df,
        "messages": documents["messages"].withColumnsRenamed(
            {"_id": "message_id", "campaign_id": CAMPAIGN}
        ),
        "bulk_attributes": flatten_attributes("bulk_attributes"),
        "subject_attributes": flatten_attributes("subject_attributes"),
    }
    return {name: _cast_to_table_schema(df, name) for name, df in tables.items()}


def restore_tables(
    spark: SparkSession, files: Mapping[str, Sequence[str]], output_dir: str
) -> Frames:
    """Restore the ten tables from each collection's JSON files, publish them as one version, and read them back."""
    tables = tables_from_documents(read_listed_files(spark, files))
    with new_version(spark, output_dir) as version_dir:
        run_concurrently(
            spark,
            TABLES,
            lambda name: write_table(tables[name], join_path(version_dir, name)),
        )
    return {
        name: spark.read.schema(table.schema).parquet(join_path(version_dir, name))
        for name, table in TABLES.items()
    }


def reconcile_restored_tables(
    original_tables: Frames, restored_tables: Frames
) -> DataFrame:
    """Count the restored, lost and added rows per table, matching identical rows one-to-one."""

    def reconcile_table(name: str) -> DataFrame:
        columns = TABLES[name].columns
        is_restored = col("_restored")
        original_df = original_tables[name].select(
            *columns, lit(False).alias("_restored")
        )
        counts_df = (
            original_df.union(restored_tables[name].select(*columns, lit(True)))
            .groupBy(columns)
            .agg(
                count_if(is_restored).alias("now"),
                count_if(~is_restored).alias("before"),
            )
        )
        matched_count = least("now", "before")
        return counts_df.select(
            lit(name).alias("table_name"),
            total("now").alias("restored_rows"),
            total(col("before") - matched_count).alias("lost_rows"),
            total(col("now") - matched_count).alias("added_rows"),
        )

    return union_all(map(reconcile_table, TABLES))
