"""Date expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def within_record(date, min_dob="min_dob", end_date="end_date") -> Column:
    """True when ``date`` is usable for the patient.

    Usable means: not null, not before the earliest possible birth date and
    not after the end of the record; a null end bounds nothing.  A null
    date gives false (never null), so the expression can be kept as a flag.
    """
    d = col(date)
    return (d.isNotNull() & col(min_dob).isNotNull() & (d >= col(min_dob))
            & (col(end_date).isNull() | (d <= col(end_date))))


def years_between(later, earlier) -> Column:
    """Whole-day difference in years of 365.25 days (null when either is null)."""
    return F.datediff(col(later), col(earlier)) / F.lit(DAYS_PER_YEAR)


def month_start_of_birth(yob="yob", mob="mob") -> Column:
    """First day of the birth month; 1 January when the month is missing or invalid."""
    month = F.when(col(mob).between(1, 12), col(mob)).otherwise(F.lit(1))
    return F.make_date(col(yob), month, F.lit(1))


def mid_month_of_birth(yob="yob", mob="mob") -> Column:
    """15th of the birth month; 1 July when the month is missing or invalid."""
    known = col(mob).between(1, 12)
    return F.make_date(col(yob), F.when(known, col(mob)).otherwise(F.lit(7)),
                       F.when(known, F.lit(15)).otherwise(F.lit(1)))
