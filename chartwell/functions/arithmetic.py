"""Percentages, safe division and calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwell.functions.text import col_of


def _floor_div(x: Column, y: Column) -> Column:
    """Exact integer division of non-negative longs, never through a double."""
    return F.call_function("div", x, y)


def percent_hundredths(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole in hundredths, rounded half away from zero; null when whole is 0.

    Worked on the integer counts, so exact halves such as 1/32 -> 3.125 round
    up to 3.13 regardless of floating-point representation.
    """
    part, whole = col_of(part).cast("long"), col_of(whole).cast("long")
    return F.when(whole != 0, _floor_div(F.lit(20000) * part + whole, F.lit(2) * whole))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Percentage of two counts rounded to 2 decimals, exact halves away from zero."""
    return percent_hundredths(part, whole) / F.lit(100.0)


def safe_divide(n: Column | str, d: Column | str) -> Column:
    """n / d, or null when d is zero or null."""
    return F.try_divide(col_of(n), col_of(d))


def year_start_date(year: Column | str) -> Column:
    """1 January of an integer year; null when the year is null."""
    return F.make_date(col_of(year).cast("int"), F.lit(1), F.lit(1))
