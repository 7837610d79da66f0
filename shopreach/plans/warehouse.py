"""Load the cleaned tables into a warehouse, enforcing all table constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from shopreach.frames import (
    Frames,
    LazyFrames,
    count_rows_by_frame,
    run_concurrently,
    union_all,
)
from shopreach.functions.identifiers import to_lossless_json
from shopreach.functions.parsing import read_uuid
from shopreach.operators.joins import skew_join
from shopreach.operators.sieve import BitmapFilter, duplicate_hashes, unmatched_hashes
from shopreach.plans.cleaning import TableFiles, cleaned_files, read_tables
from shopreach.quality.constraints import raise_on_violations
from shopreach.schemas import ROW_ORDER, TABLES, TEXT, TableSpec, make_schema
from shopreach.sources.catalog import Namespace
from shopreach.sources.compression import write_table
from shopreach.sources.filesystem import (
    join_path,
    create_marker,
    exists,
    fingerprint_files,
    move_data_files,
    read_text,
    require_paths,
    write_text,
)
from shopreach.sources.publishing import CHANGE, FULL, new_version, versions
from shopreach.sources.scratch import ScratchFolder

# Rejection reasons in order of precedence; only the first that applies is reported.
REJECTION_REASONS = NULL, TYPE, ORPHAN, DUPLICATE = (
    "rejected_null",
    "rejected_type",
    "rejected_orphan",
    "rejected_duplicate",
)

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = make_schema(table_name=TEXT, verdict=TEXT, content=TEXT)

# The staging directory, the load id file, and the marker files that track a load's progress.
LOADS = "_loads"
_LOAD_ID = "id"
_EMPTIED = "emptied"
_APPENDED = "appended"


def _cell_rejection_reason(table: TableSpec) -> Column:
    return coalesce(
        *(when(isnull(column), NULL) for column in table.required),
        *(
            when(isnotnull(column) & read_uuid(column).isNull(), TYPE)
            for column in table.uuids
        ),
    )


def _split_candidate_violations(
    df: DataFrame,
    existing_df: DataFrame,
    table: TableSpec,
    parent_keys: Frames,
    scratch: ScratchFolder,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate violations (including all rows with a duplicate key) and rows known to be valid."""
    keys = [[column] for column in table.parents]
    hashes = [
        unmatched_hashes(df, column, parent_keys[parent])
        for column, parent in table.parents.items()
    ]
    if key := list(table.key):
        keys.append(key)
        hashes.append(
            duplicate_hashes(df.select(key).union(existing_df.select(key)), key)
        )
    return BitmapFilter(scratch, *hashes).split(
        df, *keys, also=_cell_rejection_reason(table).isNotNull()
    )


def _validate_rows(df: DataFrame, table: TableSpec, parent_keys: Frames) -> DataFrame:
    """Add a row id and the rejection reason from the not-null, type and foreign key checks (null if all pass)."""
    for column, parent in table.parents.items():
        parent_keys_df = (
            parent_keys[parent].toDF(column).withColumn(f"_has_{column}", lit(True))
        )
        df = skew_join(df, parent_keys_df, [column], "left")
    reason = coalesce(
        _cell_rejection_reason(table),
        *(
            when(isnotnull(column) & isnull(f"_has_{column}"), ORPHAN)
            for column in table.parents
        ),
    )
    order = col(ROW_ORDER) if table.ordered else lit(0)
    return df.select(
        *table.columns,
        reason.alias("verdict"),
        order.alias("_order"),
        monotonically_increasing_id().alias("_row"),
    )


def _find_conflicting_keys(
    validated_df: DataFrame, existing_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Return each duplicate key with the id of its first valid row, or a null id if the key is already stored."""
    combined_df = validated_df.filter(isnull("verdict")).unionByName(
        existing_df, allowMissingColumns=True
    )
    first_row_id = when(count("_row") == count("*"), min_by("_row", "_order"))
    key_counts_df = combined_df.groupBy(*table.key).agg(
        count("*").alias("_claims"), first_row_id.alias("_winner")
    )
    return key_counts_df.filter(col("_claims") > 1)


def _validate_tables(
    tables: Frames, existing_tables: Frames, scratch: ScratchFolder
) -> Frames:
    """Add each row's final rejection reason. Accessing a table validates its parents first, so rejections cascade.

    Only candidate violations are joined and materialized. Finding them takes several scans of the tables.
    """
    known_valid: dict[str, DataFrame] = {}

    def validate_candidates(name: str) -> DataFrame:
        candidates_df, known_valid[name] = _split_candidate_violations(
            tables[name], existing_tables[name], TABLES[name], parent_keys, scratch
        )
        return scratch.save(
            _validate_rows(candidates_df, TABLES[name], parent_keys), compact=True
        )

    def get_valid_keys(name: str) -> DataFrame:
        valid_dfs = (
            validated_candidates[name].filter(isnull("verdict")),
            known_valid[name],
            existing_tables[name],
        )
        return scratch.save(
            union_all(df.select(*TABLES[name].key) for df in valid_dfs).distinct()
        )

    def flag_duplicates(name: str) -> DataFrame:
        table = TABLES[name]
        if not table.key:
            return validated_candidates[name]
        conflicts_df = scratch.save(
            _find_conflicting_keys(
                validated_candidates[name], existing_tables[name], table
            )
        )
        is_duplicate = isnotnull("_claims") & ~equal_null("_row", "_winner")
        joined_df = skew_join(
            validated_candidates[name], conflicts_df, table.key, "left"
        )
        return joined_df.withColumn(
            "verdict", coalesce("verdict", when(is_duplicate, DUPLICATE))
        )

    def validate_table(name: str) -> DataFrame:
        return flag_duplicates(name).unionByName(
            known_valid[name].select(TABLES[name].columns), allowMissingColumns=True
        )

    validated_candidates = LazyFrames.loading(TABLES, validate_candidates)
    parent_keys = LazyFrames.loading(TABLES, get_valid_keys)
    return LazyFrames.loading(TABLES, validate_table)


def _declare_tables(warehouse: Namespace, afresh: bool = False) -> None:
    for name, table in TABLES.items():
        warehouse.declare(name, table.schema, table.comment, afresh)
    warehouse.declare(
        QUARANTINE, QUARANTINE_SCHEMA, "Rejected rows as JSON, with the reason", afresh
    )


def read_warehouse(warehouse: Namespace) -> Frames:
    """Lazily read the ten warehouse tables."""
    return LazyFrames.loading(TABLES, warehouse.read)


def summarize_warehouse(warehouse: Namespace) -> DataFrame:
    """Return each table's loaded row count and its quarantined row counts by rejection reason."""
    rejected_counts_df = (
        warehouse.read(QUARANTINE)
        .groupBy("table_name")
        .pivot("verdict", list(REJECTION_REASONS))
        .count()
    )
    return (
        count_rows_by_frame(read_warehouse(warehouse), count_column="loaded")
        .join(rejected_counts_df, "table_name", "left")
        .fillna(0)
    )


def complete_staged_load(warehouse: Namespace) -> str | None:
    """Append the latest staged load, parent tables first, and return its id, or ``None`` if no load is pending.

    Appending moves files, so a row is either in its table or in staging, never both, even after repeated interruptions.
    """
    spark = warehouse.spark
    staged_loads = versions(warehouse.spark, join_path(warehouse.location, LOADS))
    if not staged_loads or exists(spark, join_path(staged_loads[-1].path, _APPENDED)):
        return None
    path = staged_loads[-1].path
    if staged_loads[-1].kind == FULL and not exists(spark, join_path(path, _EMPTIED)):
        _declare_tables(warehouse, afresh=True)
        create_marker(spark, join_path(path, _EMPTIED))
    for name in (*TABLES, QUARANTINE):
        move_data_files(spark, join_path(path, name), warehouse.folder(name))
    create_marker(spark, join_path(path, _APPENDED))
    return read_text(spark, join_path(path, _LOAD_ID))


def load_tables(
    tables: Frames,
    load_id: str,
    warehouse: Namespace,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Append the rows that satisfy the constraints and quarantine the rest. ``replace`` overwrites earlier loads.

    All rows are validated and staged before any are appended. A malformed file, or any rejected row in ``strict``
    mode, therefore leaves the warehouse unchanged. A load interrupted while appending is completed by the next
    call; if that call has the same ``load_id``, it is treated as a retry and adds no further rows.
    """
    spark = warehouse.spark
    _declare_tables(warehouse)
    if complete_staged_load(warehouse) == load_id and not replace:
        return
    existing_tables = {
        name: df.limit(0) if replace else df
        for name, df in read_warehouse(warehouse).items()
    }

    with ScratchFolder(spark) as scratch:
        lazy_tables = _validate_tables(tables, existing_tables, scratch)
        validated_tables = run_concurrently(
            spark, TABLES, lambda name: lazy_tables[name]
        )
        rejected_df = union_all(
            df.filter(isnotnull("verdict")).select(
                lit(name).alias("table_name"),
                "verdict",
                to_lossless_json(*TABLES[name].columns).alias("content"),
            )
            for name, df in validated_tables.items()
        )
        if strict:
            raise_on_violations(rejected_df, "rows break the warehouse's constraints")
        inserts = {
            name: validated_tables[name]
            .filter(isnull("verdict"))
            .select(TABLES[name].columns)
            for name in TABLES
        }
        inserts[QUARANTINE] = rejected_df
        with new_version(
            spark,
            join_path(warehouse.location, LOADS),
            kind=FULL if replace else CHANGE,
        ) as path:
            run_concurrently(
                spark,
                inserts,
                lambda name: write_table(inserts[name], join_path(path, name)),
            )
            write_text(spark, join_path(path, _LOAD_ID), load_id)
    complete_staged_load(warehouse)


def load_files(
    files: Mapping[str, TableFiles],
    warehouse: Namespace,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Run :func:`load_tables` on the CSV files of the ten tables and return the warehouse summary."""
    spark = warehouse.spark
    paths = [path for table_files in files.values() for path in table_files.paths]
    require_paths(spark, paths)
    with ScratchFolder(spark) as scratch:
        load_tables(
            read_tables(spark, files, scratch),
            fingerprint_files(spark, paths),
            warehouse,
            strict,
            replace,
        )
    return summarize_warehouse(warehouse)


def load_warehouse(
    cleaned_dir: str, warehouse: Namespace, strict: bool = False, replace: bool = False
) -> DataFrame:
    """Run :func:`load_files` on the CSV files in ``cleaned_dir`` and return the warehouse summary."""
    return load_files(
        cleaned_files(warehouse.spark, cleaned_dir), warehouse, strict, replace
    )
