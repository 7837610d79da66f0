"""Expressions for building and parsing client, campaign, listing and document identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

# A client id is the concatenation of this prefix, the user id and the device id.
CLIENT_PREFIX = "151591562"
USER_DIGITS = 9

DOCUMENT_ID_LENGTH = 24

# Standard client ids have one device digit and are decoded arithmetically. Others fall back to string parsing.
_STANDARD_CLIENT_RANGE = f"BETWEEN {CLIENT_PREFIX}{'0' * (USER_DIGITS + 1)} AND {CLIENT_PREFIX}{'9' * (USER_DIGITS + 1)}"


def _extract_client_id_part(
    column: str, arithmetic_sql: str, substr_args: str
) -> Column:
    numeric_id = f"try_cast({column} AS BIGINT)"
    string_id = f"CAST({column} AS STRING)"
    return expr(f"""CASE
            WHEN {numeric_id} {_STANDARD_CLIENT_RANGE} THEN {numeric_id} {arithmetic_sql}
            WHEN startswith({string_id}, '{CLIENT_PREFIX}') THEN try_cast(nullif(substr({string_id}, {substr_args}), '') AS BIGINT)
        END""")


def extract_user_id(column: str = "client_id") -> Column:
    """Extract the user id from a client id, or return null if it has a different prefix or no user digits."""
    return _extract_client_id_part(
        column,
        f"DIV 10 % {10**USER_DIGITS}",
        f"{len(CLIENT_PREFIX) + 1}, {USER_DIGITS}",
    )


def extract_device_id(column: str = "client_id") -> Column:
    """Extract the device id from a client id, or return null if it has a different prefix or no device digits."""
    return _extract_client_id_part(
        column, "% 10", f"{len(CLIENT_PREFIX) + USER_DIGITS + 1}"
    )


def composite_key(first: Column | str, second: Column | str) -> Column:
    """Concatenate two columns with an underscore, as in ``bulk_17``. Return null if either is null."""
    return concat(first, lit("_"), second)


def pack_key(column: str) -> list[Column]:
    """Encode a string key as ``_uuid`` and ``_text`` columns, preserving equality while reducing shuffle size.

    A lowercase UUID is packed into 16 bytes. Any other string is left unchanged.
    """
    is_uuid = col(column).rlike(r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    uuid_bytes = unhex(replace(column, lit("-")))
    return [
        when(is_uuid, uuid_bytes).alias("_uuid"),
        when(~is_uuid, col(column)).alias("_text"),
    ]


def unpack_key() -> Column:
    """Restore the string key encoded by :func:`pack_key`."""
    return coalesce(
        "_text",
        regexp_replace(
            lower(F.hex("_uuid")), r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
    )


def to_lossless_json(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, preserving null fields and microsecond timestamp precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return to_json(struct(*columns), options)


def document_id(*columns: Column | str) -> Column:
    """Hash the column values into a deterministic, collision-resistant id of 24 hexadecimal characters."""
    return substring(sha2(to_lossless_json(*columns), 256), 1, DOCUMENT_ID_LENGTH)
