"""Date helpers for milestone gaps and activation-anchored periods.

Every period in the study starts and ends at midnight, so testing whether a
timestamp lies in a period only needs its calendar date. Operators therefore
compare dates, which lets them aggregate orders per day before joining.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_gap(later: Column, earlier: Column) -> Column:
    """Signed whole days from `earlier` to `later`; NULL if either is NULL."""
    return F.datediff(later, earlier)


def as_of_col(as_of: date | None) -> Column:
    """The report date as a literal, or today's date when none is given."""
    return F.current_date() if as_of is None else F.lit(as_of)


def shifted(day: Column, days: int) -> Column:
    """`day` moved by a whole number of days (negative moves back)."""
    return F.date_add(day, days)


def in_days(day: Column, start: Column, end: Column) -> Column:
    """`start <= day < end`, half-open; NULL on any NULL side."""
    return (day >= start) & (day < end)
