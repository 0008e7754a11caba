"""Calendar helpers for due dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's dayofweek numbers days 1 (Sunday) through 7 (Saturday).
SUNDAY = 1


def months_after(start: Column, months: Column) -> Column:
    """``start`` moved by whole calendar months, keeping month ends at month end.

    Spark's ``add_months`` keeps the day of month (30 April + 1 month is
    30 May); loan calendars instead keep a month-end start on the last day
    of every later month (31 May).  Shorter target months clamp to their
    last day in both cases.
    """
    shifted = F.add_months(start, months)
    return F.when(start == F.last_day(start), F.last_day(shifted)).otherwise(shifted)


def is_weekday(day: Column, weekday: int) -> Column:
    """True when ``day`` falls on ``weekday`` (Spark numbering, 1 = Sunday)."""
    return F.dayofweek(day) == F.lit(weekday)


def first_of_month(day: Column) -> Column:
    return F.trunc(day, "month")
