"""Calendar arithmetic on date columns, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("week", "month", "quarter", "year")

# The first day of the proleptic Gregorian calendar, which is a Monday.
FIRST_MONDAY = "0001-01-01"


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate ``date_col`` to the first day of its week (Monday), month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}.")
    return F.trunc(date_col, grain)


def first_of_month(year: Column, month: Column) -> Column:
    """Return the first day of the given year and month."""
    return F.make_date(year, month, F.lit(1))


def is_weekday(date_col: Column) -> Column:
    """Return whether ``date_col`` falls on Monday to Friday."""
    return F.weekday(date_col) < 5


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Return a date ``IN`` predicate that supports pushdown, built in a single call even for thousands of dates."""
    literals = ", ".join(f"date '{day.isoformat()}'" for day in dates)
    return F.expr(f"{col_name} in ({literals})") if literals else F.lit(False)


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""
    return _weekdays_before(F.date_add(end_date, 1)) - _weekdays_before(start_date)


def _weekdays_before(date_col: Column) -> Column:
    days = F.datediff(date_col, F.lit(FIRST_MONDAY).cast("date"))
    return F.floor(days / 7) * 5 + F.least(days % 7, F.lit(5))
