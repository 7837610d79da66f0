"""Read the raw shop and mailing system exports from a folder, as Parquet or CSV with a header."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopreach import schemas
from shopreach.frames import Frames, LazyFrames
from shopreach.functions.parsing import read_whole
from shopreach.schemas import BIGINT, ROW_ORDER, TEXT
from shopreach.sources.csv_files import read_csv, require_columns, with_file_order
from shopreach.sources.filesystem import join_path, exists
from shopreach.sources.scratch import ScratchFolder

EXPORTS = {
    "raw_messages": schemas.RAW_MESSAGES_SCHEMA,
    "raw_events": schemas.RAW_EVENTS_SCHEMA,
    "raw_campaigns": schemas.RAW_CAMPAIGNS_SCHEMA,
    "raw_first_purchase": schemas.RAW_FIRST_PURCHASE_SCHEMA,
    "raw_friends": schemas.RAW_FRIENDS_SCHEMA,
    "raw_device_events": schemas.RAW_DEVICE_EVENTS_SCHEMA,
    "message_updates": schemas.RAW_MESSAGES_SCHEMA,
    "campaign_updates": schemas.RAW_CAMPAIGNS_SCHEMA,
    "event_document_files": schemas.DELIVERED_FILES_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUESTS_SCHEMA,
    "message_variants": schemas.MESSAGE_VARIANTS_SCHEMA,
}

# The five source exports for the cleaned tables, mapped to their alternative file names.
CORE_EXPORTS = {
    "raw_messages": "messages",
    "raw_events": "events",
    "raw_campaigns": "campaigns",
    "raw_first_purchase": "client_first_purchase_date",
    "raw_friends": "friends",
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. Unparseable string IDs become null."""
    conversions = {}
    for field in schema:
        actual_type = df.schema[field.name].dataType
        if (actual_type, field.dataType) == (TEXT, BIGINT):
            conversions[field.name] = read_whole(field.name)
        elif actual_type != field.dataType:
            conversions[field.name] = col(field.name).cast(field.dataType)
    if not conversions and df.columns == schema.fieldNames():
        return df
    return df.select(schema.fieldNames()).withColumns(conversions)


def find_export_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the named export in a folder."""
    file_names = [f"{name}.parquet", f"{name}.csv"]
    if name in CORE_EXPORTS:
        file_names.append(f"{CORE_EXPORTS[name]}.csv")
    for file_name in file_names:
        if exists(spark, join_path(folder, file_name)):
            return join_path(folder, file_name)
    raise FileNotFoundError(f"{folder} holds none of {', '.join(file_names)}")


def _expected_schema(name: str, columns: list[str]) -> StructType:
    """Return an export's schema. An event feed may have ``user_id`` or only ``client_id``, regardless of its name."""
    if EXPORTS[name] not in (
        schemas.RAW_EVENTS_SCHEMA,
        schemas.RAW_DEVICE_EVENTS_SCHEMA,
    ):
        return EXPORTS[name]
    return (
        schemas.RAW_DEVICE_EVENTS_SCHEMA
        if "client_id" in columns and "user_id" not in columns
        else schemas.RAW_EVENTS_SCHEMA
    )


def read_export(
    spark: SparkSession, folder: str, name: str, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Read one export with IDs as ``bigint`` and all other columns as raw strings.

    Extra columns are ignored, and the two friendship columns are matched by position. A missing row order
    column is derived from file order. CSV is parsed once and materialized as Parquet for downstream jobs.
    """
    path = find_export_path(spark, folder, name)
    order_col = ROW_ORDER if ROW_ORDER in EXPORTS[name].fieldNames() else None
    df = (
        read_csv(spark, path, order=order_col, scratch=scratch)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    schema = _expected_schema(name, df.columns)
    if schema == schemas.RAW_FRIENDS_SCHEMA:
        df = df.toDF(
            *(f"friend{position}" for position, _ in enumerate(df.columns, start=1))
        )
    require_columns(
        path,
        df.columns,
        (column for column in schema.fieldNames() if column != ROW_ORDER),
    )

    if order_col and order_col not in df.columns:
        df = with_file_order(df, order_col, scratch or ScratchFolder(spark))
    return conform_to_schema(df, schema)


def read_exports(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(EXPORTS)
) -> Frames:
    """Return a folder's exports keyed by name. They load lazily, so unused exports do not need to exist."""
    return LazyFrames.loading(names, partial(read_export, spark, folder))
