"""Column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
)

ROW_OVERHEAD_BYTES = 64


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def fingerprint(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null key that is equal only for rows with the same ``doc_id`` and ``text``."""
    return fingerprint(concat(to_json(struct("doc_id")), text_or_empty()))


def total_bytes(df: DataFrame, name: str) -> int:
    """Return a column's total size in bytes, adding a per-row overhead so that empty values also count."""
    return (
        df.agg(
            F.sum(
                coalesce(octet_length(name), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
            )
        ).first()[0]
        or 0
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda bound: func(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string rather than one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
