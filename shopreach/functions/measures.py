"""Counts, ratios and monetary totals with exact arithmetic and safe division."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide

from shopreach.schemas import MONEY_TOTAL


def percentage(
    numerator: Column, denominator: Column, places: int = 2, half_even: bool = False
) -> Column:
    """Return the ratio of two counts as a percentage with ``places`` decimals, or null if the denominator is zero.

    Uses decimal division because doubles round ties incorrectly: 23/160 must give 14.38.
    """
    quotient = try_divide(
        (numerator * 100).cast("decimal(19,0)"), denominator.cast("decimal(18,0)")
    )
    return (bround if half_even else F.round)(quotient, places).cast("double")


def count_non_null(columns: Iterable[Column]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return sum((column.isNotNull().cast("int") for column in columns), lit(0))


def total(counts: Column | str) -> Column:
    """Sum counts, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(counts), lit(0))


def sum_prices(prices: Column | str) -> Column:
    """Sum prices exactly, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(prices).cast(MONEY_TOTAL), lit(0).cast(MONEY_TOTAL))


def false_if_null(flag: Column | str) -> Column:
    """Replace nulls in a boolean column with false."""
    return coalesce(flag, lit(False))
