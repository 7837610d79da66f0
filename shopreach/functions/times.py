"""Arithmetic and formatting for timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session timezone and
shift values that fall in a daylight-saving gap. The functions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    isnotnull,
    lit,
    make_dt_interval,
    month,
    pmod,
    struct,
    trunc,
    when,
    year,
)

from shopreach.functions.parsing import read_time
from shopreach.schemas import TEXT, TIMESTAMP, make_schema

# Documents encode a timestamp as an object with this single field, which holds the ISO string.
DATE_FIELD = "$date"
WRAPPED_TIME = make_schema(**{DATE_FIELD: TEXT})


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, treating every day as 24 hours."""
    seconds = (timestamp - lit("1970-01-01").cast(TIMESTAMP)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def span_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`epoch_micros`."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the start, in :func:`epoch_micros`, of the bucket of size ``width`` that contains the timestamp."""
    micros = epoch_micros(timestamp)
    return micros - pmod(micros, lit(span_micros(width)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast(TIMESTAMP) + make_dt_interval(
        hours=hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(timestamp.cast("date"), "month")


def month_index(timestamp: Column) -> Column:
    """Return a sequential month index, so that subtracting two indexes gives the difference in calendar months."""
    return year(timestamp) * 12 + month(timestamp)


def format_iso_timestamp(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, appending six fractional digits only if the fraction is nonzero."""
    length = f"if(date_part('second', {column}) = second({column}), 19, 26)"
    return expr(f"rpad(replace(CAST({column} AS STRING), ' ', 'T'), {length}, '0')")


def wrap_time(column: str) -> Column:
    """Wrap a timestamp in a ``$date`` struct. A null timestamp gives a null struct, not a struct with a null field."""
    return when(
        isnotnull(column), struct(format_iso_timestamp(column).alias(DATE_FIELD))
    )


def unwrap_time(column: str) -> Column:
    """Parse the timestamp from a ``$date`` struct produced by :func:`wrap_time`."""
    return read_time(f"{column}.`{DATE_FIELD}`")
