"""Holiday calendar and the date-rolling rules for installment due dates.

Holiday ranges are stored as (year, month, day_start, day_end).  Instead of
a range (``BETWEEN``) join, ranges are expanded to one row per day once; the
result is small and fixed in size (at most one row per calendar day the
table covers), so due dates look it up with plain equi-joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import SUNDAY, is_weekday
from .joins import broadcast_if_small


@dataclass(frozen=True)
class CalendarRules:
    """Parameters of the rolling rules.

    ``rest_day`` uses Spark's weekday numbers (1 = Sunday).  The fixed
    holiday is a (month, day) pair; ranges in ``ignored_month`` are skipped.
    """

    rest_day: int = SUNDAY
    fixed_holiday: tuple[int, int] = (8, 15)
    ignored_month: int | None = 8


def _range_days(holidays: DataFrame) -> DataFrame:
    """One row per (holiday row, covered day of month); empty ranges give none."""
    return holidays.filter(F.col("day_start") <= F.col("day_end")).select(
        "holiday_id",
        "year",
        "month",
        "day_end",
        F.explode(F.sequence(F.col("day_start"), F.col("day_end"))).alias("day"),
    )


def _day(year, month, day):
    # Day d of a month is the first of the month plus d - 1 days.
    return F.date_add(F.make_date(year, month, F.lit(1)), day - F.lit(1))


def holiday_calendar(holidays: DataFrame, rules: CalendarRules = CalendarRules()) -> DataFrame:
    """Every date inside a holiday range outside the ignored month.

    ``range_end`` is the latest range end among the ranges covering the
    date (ranges may overlap or repeat), ``resume_date`` the day after it,
    and ``ranges`` how many holiday rows cover the date.
    """
    rows = holidays
    if rules.ignored_month is not None:
        rows = rows.filter(F.col("month") != F.lit(rules.ignored_month))
    days = _range_days(rows)
    return (
        days.groupBy(_day(F.col("year"), F.col("month"), F.col("day")).alias("holiday_date"))
        .agg(
            F.max(_day(F.col("year"), F.col("month"), F.col("day_end"))).alias("range_end"),
            F.count(F.lit(1)).alias("ranges"),
        )
        .select(
            "holiday_date",
            "range_end",
            F.date_add("range_end", 1).alias("resume_date"),
            "ranges",
        )
    )


def holiday_overlaps(holidays: DataFrame) -> DataFrame:
    """Pairs of holiday rows in the same year and month that share a day.

    Ranges are expanded to days and matched on the day itself, so only
    pairs that really overlap are formed; the shared-day count falls out
    of the grouping.  The ignored month is included here.
    """
    days = _range_days(holidays).select("holiday_id", "year", "month", "day", "day_end")
    a = days.alias("a")
    b = days.alias("b")
    bounds = holidays.select(
        "holiday_id", "day_start", "day_end"
    )
    pairs = (
        a.join(
            b,
            (F.col("a.year") == F.col("b.year"))
            & (F.col("a.month") == F.col("b.month"))
            & (F.col("a.day") == F.col("b.day"))
            & (F.col("a.holiday_id") < F.col("b.holiday_id")),
        )
        .groupBy(
            F.col("a.holiday_id").alias("holiday_id_a"),
            F.col("b.holiday_id").alias("holiday_id_b"),
            F.col("a.year").alias("year"),
            F.col("a.month").alias("month"),
        )
        .agg(F.count(F.lit(1)).cast("int").alias("overlap_days"))
    )
    ba = bounds.select(
        F.col("holiday_id").alias("holiday_id_a"),
        F.col("day_start").alias("start_a"),
        F.col("day_end").alias("end_a"),
    )
    bb = bounds.select(
        F.col("holiday_id").alias("holiday_id_b"),
        F.col("day_start").alias("start_b"),
        F.col("day_end").alias("end_b"),
    )
    return (
        pairs.join(ba, "holiday_id_a")
        .join(bb, "holiday_id_b")
        .select(
            "holiday_id_a",
            "holiday_id_b",
            "year",
            "month",
            ((F.col("start_a") == F.col("start_b")) & (F.col("end_a") == F.col("end_b"))).alias("same_range"),
            "overlap_days",
        )
    )


def roll_due_dates(
    rows: DataFrame,
    holidays: DataFrame,
    rules: CalendarRules = CalendarRules(),
    due_col: str = "due_date",
) -> DataFrame:
    """Add ``effective_date`` and ``rule`` by the five ordered rules.

    1. the fixed holiday when the next day is a rest day: two days later;
    2. the fixed holiday: the next day;
    3. a rest day: the day after the range holding the next day, else the next day;
    4. a day inside a range: the day after the range;
    5. otherwise the date itself.

    The rolled date is not checked again.  The calendar is broadcast after
    a size check; the schedule rows are never shuffled.
    """
    calendar = holiday_calendar(holidays, rules).select("holiday_date", "resume_date")
    # One lookup row per day: where payments resume if the day itself is a
    # holiday, and if the next day is.  One broadcast, one probe per row.
    none = F.lit(None).cast("date")
    lookup = broadcast_if_small(
        calendar.select(F.col("holiday_date").alias("_day"), F.col("resume_date").alias("_same"), none.alias("_next"))
        .unionByName(
            calendar.select(
                F.date_sub("holiday_date", 1).alias("_day"), none.alias("_same"), F.col("resume_date").alias("_next")
            )
        )
        .groupBy("_day")
        .agg(F.max("_same").alias("_resume_same_day"), F.max("_next").alias("_resume_next_day"))
    )
    d = F.col(due_col)
    with_lookups = rows.join(lookup, d == F.col("_day"), "left")
    fixed_month, fixed_day = rules.fixed_holiday
    is_fixed = (F.month(d) == fixed_month) & (F.dayofmonth(d) == fixed_day)
    next_is_rest = is_weekday(F.date_add(d, 1), rules.rest_day)
    is_rest = is_weekday(d, rules.rest_day)
    rule = (
        F.when(is_fixed & next_is_rest, 1)
        .when(is_fixed, 2)
        .when(is_rest, 3)
        .when(F.col("_resume_same_day").isNotNull(), 4)
        .otherwise(5)
    )
    # Kept short: it is compiled into the code of every installment.
    effective = (
        F.when(is_fixed, F.date_add(d, F.when(next_is_rest, 2).otherwise(1)))
        .when(is_rest, F.coalesce("_resume_next_day", F.date_add(d, 1)))
        .otherwise(F.coalesce("_resume_same_day", d))
    )
    return with_lookups.withColumns({"effective_date": effective, "rule": rule.cast("int")}).drop(
        "_day", "_resume_same_day", "_resume_next_day"
    )
