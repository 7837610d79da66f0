"""Strict parsers for exported strings. Except in ``parse_strict``, invalid input gives null and never fails a job.

Spark's casts are too permissive (``2024`` as a timestamp, ``1e3`` and ``NaN`` as numbers), so a regex
validates the input before it is cast. Every parser takes a SQL reference to a column or field.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType

from shopreach.schemas import BIGINT, BOOLEAN, INT, DOUBLE, PRICE, TEXT, TIMESTAMP

# Accepted formats. Text matched by a lookahead is allowed in the input but excluded from the parsed value.
_END_PATTERN = r" *\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?: UTC|Z|[+-]\d\d:\d\d)?"
TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}(?={_TIMEZONE_PATTERN}{_END_PATTERN})|(?={_END_PATTERN}))"
NUMBER_PATTERN = rf"\A *[+-]?\d+(?:\.\d+)?(?={_END_PATTERN})"
SCIENTIFIC_NUMBER_PATTERN = (
    rf"\A *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d{{1,3}})?(?={_END_PATTERN})"
)
INTEGER_PATTERN = rf"\A *[+-]?\d+(?=(?:\.0+)?{_END_PATTERN})"
UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def _read(text: str, pattern: str, data_type: DataType) -> Column:
    return expr(
        f"try_cast(regexp_substr({text}, r'{pattern}') AS {data_type.simpleString()})"
    )


def empty_to_null(text: str) -> Column:
    """Replace empty strings with null."""
    return expr(f"nullif({text}, '')")


def read_time(text: str) -> Column:
    """Parse a date or datetime as a timezone-naive timestamp. Any timezone suffix is dropped, not applied."""
    return _read(text, TIMESTAMP_PATTERN, TIMESTAMP)


def read_number(text: str) -> Column:
    """Parse a plain decimal number as a finite double."""
    number = _read(text, NUMBER_PATTERN, DOUBLE)
    return when(F.abs(number) < float("inf"), number)


def read_whole(text: str) -> Column:
    """Parse a 64-bit integer, including values such as ``12.0``, without an intermediate cast to double."""
    return _read(text, INTEGER_PATTERN, BIGINT)


def read_int(text: str) -> Column:
    """Parse a 32-bit integer."""
    return _read(text, INTEGER_PATTERN, INT)


def read_price(text: str) -> Column:
    """Parse an amount such as ``$1,234.50`` as a decimal with two places, rounding ties away from zero."""
    return _read(f"replace(replace({text}, '$'), ',')", NUMBER_PATTERN, PRICE)


def read_flag(text: str) -> Column:
    """Parse a boolean from ``TRUE_VALUES`` or ``FALSE_VALUES``, ignoring case."""
    normalized = f"lower(trim({text}))"
    return expr(
        f"CASE WHEN {normalized} IN {TRUE_VALUES} THEN true WHEN {normalized} IN {FALSE_VALUES} THEN false END"
    )


def read_uuid(text: str) -> Column:
    """Return the string unchanged if it is a hyphenated UUID, otherwise null."""
    return _read(text, UUID_PATTERN, TEXT)


PARSERS: Mapping[DataType, Callable[[str], Column]] = {
    TEXT: empty_to_null,
    TIMESTAMP: read_time,
    DOUBLE: read_number,
    BIGINT: read_whole,
    INT: read_int,
    PRICE: read_price,
    BOOLEAN: read_flag,
}


def parse_columns(**column_types: DataType) -> list[Column]:
    """Parse each named string column as the given type, preserving its name."""
    return [
        PARSERS[data_type](name).alias(name) for name, data_type in column_types.items()
    ]


def parse_strict(text: str, data_type: DataType, label: str) -> Column:
    """Parse a cleaned string as the given type. Unlike the other parsers, this raises an error on malformed input.

    Scientific notation is accepted for doubles, because very large and very small values are serialized that way.
    """
    if data_type == TEXT:
        return col(text)
    parsed = (
        _read(text, SCIENTIFIC_NUMBER_PATTERN, DOUBLE)
        if data_type == DOUBLE
        else PARSERS[data_type](text)
    )
    error_message = concat(
        lit(f"MALFORMED value in {label}, which is no {data_type.simpleString()}: "),
        text,
    )
    return when(isnotnull(text), coalesce(parsed, raise_error(error_message)))
