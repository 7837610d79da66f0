"""Clean the raw exports into a folder of CSV files, the intermediate format that all loaders read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shopreach.frames import Frames, LazyFrames, run_concurrently, union_all
from shopreach.functions.measures import count_non_null, total
from shopreach.models.relational import clean_tables
from shopreach.operators.ordered import split_evenly
from shopreach.schemas import BIGINT, ROW_ORDER, TABLES, extend_schema
from shopreach.sources.csv_files import read_csv, require_columns, write_csv
from shopreach.sources.exports import CORE_EXPORTS, read_export
from shopreach.sources.filesystem import join_path, require_paths
from shopreach.sources.parts import Partitioning
from shopreach.sources.publishing import resolve_current_path, new_version
from shopreach.sources.scratch import ScratchFolder, materialize

# Messages are also written in parts, for loaders that cannot ingest the whole table at once.
MESSAGE_PARTS = "message_pieces"
CSV_PARTS = Partitioning(5, "piece_no", "piece_position")


def write_message_parts(
    messages: DataFrame, path: str, compressed: bool = False
) -> DataFrame:
    """Write messages as consecutive CSV parts of nearly equal size and return them with part number and position."""
    partitioned_df = split_evenly(
        messages, ROW_ORDER, CSV_PARTS.count, CSV_PARTS.number, CSV_PARTS.position
    )
    CSV_PARTS.write(
        partitioned_df,
        TABLES["messages"].columns,
        path,
        partial(write_csv, compressed=compressed),
    )
    return partitioned_df


def write_cleaned(
    spark: SparkSession,
    tables: Frames,
    folder: str,
    with_pieces: bool = True,
    compressed: bool = False,
) -> None:
    """Atomically publish the ten tables, and optionally the message parts, replacing the folder's previous output."""
    with new_version(spark, folder) as version_dir:

        def write(name: str) -> None:
            if name == MESSAGE_PARTS:
                write_message_parts(
                    tables["messages"], join_path(version_dir, name), compressed
                )
            else:
                write_csv(
                    tables[name], join_path(version_dir, name), compressed=compressed
                )

        run_concurrently(
            spark, [MESSAGE_PARTS, *TABLES] if with_pieces else TABLES, write
        )


class TableFiles(NamedTuple):
    """One table's CSV files or folders. If ``columns`` is set, headers are skipped and fields are read by position."""

    paths: Sequence[str]
    columns: Sequence[str] | None = None


def cleaned_files(
    spark: SparkSession, folder: str, columns: Mapping[str, Sequence[str]] | None = None
) -> dict[str, TableFiles]:
    """Return the locations of the ten tables in a cleaned folder, with optional per-table column lists."""
    version_dir = resolve_current_path(spark, folder)
    return {
        name: TableFiles([join_path(version_dir, name)], (columns or {}).get(name))
        for name in TABLES
    }


def read_table(
    spark: SparkSession,
    name: str,
    files: TableFiles,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Read one table, parsing it only once. A value that does not match its column type fails the read.

    Without an explicit column list, the header determines the column order. If the header has no known column in
    an unexpected position, it is skipped and the schema order is used.
    """
    table = TABLES[name]
    require_paths(spark, files.paths)

    def resolve_columns(header: list[str]) -> Sequence[str]:
        expected = [*table.columns, ROW_ORDER][: max(len(header), len(table.columns))]
        names = files.columns or (
            expected
            if all(a == b or a not in expected for a, b in zip(header, expected))
            else header
        )
        require_columns(", ".join(files.paths), names, table.columns)
        return names

    schema = extend_schema(table.schema, row_ord=BIGINT)
    order_columns = [ROW_ORDER] if table.ordered else []
    df = read_csv(
        spark,
        files.paths,
        schema,
        resolve_columns([]) if files.columns else resolve_columns,
        *order_columns,
        scratch=scratch,
    )
    return df.select(*table.columns, *order_columns)


def read_tables(
    spark: SparkSession,
    files: Mapping[str, TableFiles],
    scratch: ScratchFolder | None = None,
) -> Frames:
    """Read the tables lazily, parsing each on first access and caching it in ``scratch``."""
    return LazyFrames.loading(
        files, lambda name: read_table(spark, name, files[name], scratch)
    )


def read_cleaned(
    spark: SparkSession, folder: str, scratch: ScratchFolder | None = None
) -> Frames:
    """Read the ten tables from a cleaned folder."""
    return read_tables(spark, cleaned_files(spark, folder), scratch)


def summarize_tables(spark: SparkSession, tables: Frames) -> DataFrame:
    """Count the rows and null cells in each table."""

    def summarize_table(name: str) -> DataFrame:
        columns = TABLES[name].columns
        return tables[name].select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total(len(columns) - count_non_null(map(col, columns))).alias("null_cells"),
        )

    return union_all(run_concurrently(spark, tables, summarize_table).values())


def publish_cleaned(
    spark: SparkSession, input_dir: str, output_dir: str, compressed: bool = False
) -> None:
    """Clean the five core exports into ``output_dir``, as plain or ``compressed`` CSV.

    All exports are opened first, so a missing export or column fails the job before any output
    is written.
    """
    with ScratchFolder(spark) as scratch:
        raw_exports = run_concurrently(
            spark,
            CORE_EXPORTS,
            lambda name: read_export(spark, input_dir, name, scratch),
        )
        write_cleaned(
            spark, clean_tables(raw_exports), output_dir, compressed=compressed
        )


def clean_exports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run :func:`publish_cleaned`, then read the output back and return a summary of each table."""
    publish_cleaned(spark, input_dir, output_dir)
    with ScratchFolder(spark) as scratch:
        return materialize(
            summarize_tables(spark, read_cleaned(spark, output_dir, scratch))
        )
