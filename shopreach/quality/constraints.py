"""Database-style constraint checks that report every violation instead of failing on the first.

With ``strict``, each check raises :class:`ConstraintError` if it finds any violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shopreach.frames import Frames, run_concurrently, union_all
from shopreach.functions import parsing
from shopreach.operators.sieve import find_duplicate_candidates
from shopreach.schemas import MESSAGE_TIMESTAMP_COLUMNS, SUBJECT_FLAGS, TABLES
from shopreach.sources.scratch import ScratchFolder

_TIMESTAMP_PARSER = ("time", parsing.read_time)
_INTEGER_PARSER = ("whole", parsing.read_whole)
_BOOLEAN_PARSER = ("flag", parsing.read_flag)

# For each export, the string columns to type-check, mapped to (expected type name, parser).
TYPED_COLUMNS = {
    "raw_messages": dict.fromkeys(MESSAGE_TIMESTAMP_COLUMNS, _TIMESTAMP_PARSER),
    "raw_first_purchase": {"first_purchase_date": _TIMESTAMP_PARSER},
    "raw_events": {
        "event_time": _TIMESTAMP_PARSER,
        "price": ("price", parsing.read_price),
        "user_session": ("uuid", parsing.read_uuid),
    },
    "raw_campaigns": {
        "position": ("whole", parsing.read_int),
        "started_at": _TIMESTAMP_PARSER,
        "finished_at": _TIMESTAMP_PARSER,
        "total_count": _INTEGER_PARSER,
        "hour_limit": ("number", parsing.read_number),
        "subject_length": _INTEGER_PARSER,
        **dict.fromkeys(
            ("ab_test", "warmup_mode", "is_test", *SUBJECT_FLAGS), _BOOLEAN_PARSER
        ),
    },
}

MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when data violates a constraint that the caller asked to enforce."""


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintError` with a few example rows if ``violations_df`` is not empty."""
    examples = violations_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def repeated_keys(tables: Frames, strict: bool = False) -> DataFrame:
    """Find duplicate keys. ``versions`` is 1 for exact duplicates and greater than 1 if the rows conflict.

    Key hashes are counted eagerly first, so full rows are compared only for candidate duplicates.
    """
    keyed_tables = [name for name in tables if TABLES[name].key]
    spark = tables[keyed_tables[0]].sparkSession
    scratch = ScratchFolder(spark)

    def find_duplicate_keys(name: str) -> DataFrame:
        table = TABLES[name]
        candidates_df = find_duplicate_candidates(
            tables[name].dropna(subset=table.key), table.key, scratch
        )
        row_counts_df = candidates_df.groupBy(table.columns).count()
        return (
            row_counts_df.groupBy(*table.key)
            .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
            .filter(col("row_count") > 1)
            .select(
                lit(name).alias("table_name"),
                concat_ws(",", *table.key).alias("key_value"),
                "row_count",
                "versions",
            )
        )

    violations_df = union_all(
        run_concurrently(spark, keyed_tables, find_duplicate_keys).values()
    )
    if strict:
        raise_on_violations(violations_df, "keys are repeated")
    return violations_df


def required_nulls(tables: Frames, strict: bool = False) -> DataFrame:
    """Count the nulls in every required column, in a single pass over each table."""

    def count_nulls(name: str) -> DataFrame:
        required_columns = TABLES[name].required
        null_counts = [
            count_if(isnull(column)).alias(column) for column in required_columns
        ]
        return (
            tables[name]
            .agg(count("*").alias("total_rows"), *null_counts)
            .unpivot("total_rows", required_columns, "column_name", "null_rows")
            .select(
                lit(name).alias("table_name"), "column_name", "null_rows", "total_rows"
            )
        )

    counts_df = union_all(map(count_nulls, tables))
    if strict:
        raise_on_violations(
            counts_df.filter(col("null_rows") > 0), "required columns hold nulls"
        )
    return counts_df


def orphans(tables: Frames, strict: bool = False) -> DataFrame:
    """Find foreign key values with no parent row. Child rows are aggregated before the join to avoid key skew."""

    def check_foreign_key(name: str, column: str, parent: str) -> DataFrame:
        key_counts_df = (
            tables[name]
            .filter(isnotnull(column))
            .groupBy(column)
            .agg(count("*").alias("row_count"))
        )
        return key_counts_df.join(
            tables[parent].select(*TABLES[parent].key).toDF(column), column, "left_anti"
        ).select(
            lit(name).alias("child_table"),
            lit(column).alias("child_column"),
            col(column).cast("string").alias("missing_value"),
            lit(parent).alias("parent_table"),
            "row_count",
        )

    violations_df = union_all(
        check_foreign_key(name, *fk)
        for name in tables
        for fk in TABLES[name].parents.items()
    )
    if strict:
        raise_on_violations(violations_df, "foreign keys have no parent")
    return violations_df


def find_unparseable_values(exports: Frames, strict: bool = False) -> DataFrame:
    """Find raw values that cannot be parsed as their column's type and would become null during cleaning."""

    def check_types(name: str) -> DataFrame:
        violation_exprs = [
            when(
                (col(column) != "") & parse(column).isNull(),
                struct(
                    lit(column).alias("column_name"),
                    col(column).alias("bad_value"),
                    lit(expected_type).alias("expected_type"),
                ),
            )
            for column, (expected_type, parse) in TYPED_COLUMNS[name].items()
        ]
        return exports[name].select(
            lit(name).alias("table_name"), inline(array(*violation_exprs))
        )

    invalid_values_df = union_all(map(check_types, TYPED_COLUMNS)).filter(
        isnotnull("bad_value")
    )
    violations_df = invalid_values_df.groupBy(invalid_values_df.columns).agg(
        count("*").alias("row_count")
    )
    if strict:
        raise_on_violations(violations_df, "values are not of their column's type")
    return violations_df
