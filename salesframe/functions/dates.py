"""Date expressions: month starts, whole-month offsets and dense calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(F.col(col) if isinstance(col, str) else col), "month")


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (year and month only)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def calendar_spine(bounds: DataFrame, lo: str, hi: str, step: str, name: str) -> DataFrame:
    """Every date from ``lo`` to ``hi`` inclusive, one row each, from a one-row frame of bounds.

    ``step`` is an interval such as ``'1 month'`` or ``'1 day'``. Null bounds (an
    empty input) give no rows. The result is as long as the calendar, not the data.
    """
    seq = F.sequence(F.col(lo), F.col(hi), F.expr(f"INTERVAL {step}"))
    return bounds.select(F.explode(seq).alias(name))
