"""Calendar features of a pickup: holidays, day types and hour binnings.

All functions return Column expressions, so they stay inside whole-stage code
generation; the holiday set is a literal ``IN`` list that Catalyst folds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Three binnings of the pickup hour.  Labels repeat across binnings but the
# boundaries differ.  Each entry is (label, first hour, last hour), inclusive.
TIME_PERIODS: tuple[tuple[str, int, int], ...] = (
    ("morning_rush", 5, 8),
    ("late_morning", 9, 11),
    ("lunch", 12, 13),
    ("afternoon", 14, 16),
    ("evening_rush", 17, 19),
    ("evening", 20, 22),
)
TIME_PERIOD_OTHERWISE = "night"  # 23 and 0-4
TIME_PERIOD_NAMES: tuple[str, ...] = (
    "morning_rush", "late_morning", "lunch", "afternoon", "evening_rush", "evening", "night",
)

DAYPARTS: tuple[tuple[str, int, int], ...] = (
    ("morning", 6, 9),
    ("midday", 10, 15),
    ("evening", 16, 19),
)
DAYPART_OTHERWISE = "night"  # 20-23 and 0-5
DAYPART_NAMES: tuple[str, ...] = ("morning", "midday", "evening", "night")

SIX_HOUR_BINS: tuple[tuple[str, int, int], ...] = (
    ("00-06", 0, 5),
    ("06-12", 6, 11),
    ("12-18", 12, 17),
)
SIX_HOUR_OTHERWISE = "18-24"
SIX_HOUR_NAMES: tuple[str, ...] = ("00-06", "06-12", "12-18", "18-24")

DEFAULT_YEARS: tuple[int, ...] = (2023, 2024, 2025)


def hour_bins(hour: Column | str, bins: Sequence[tuple[str, int, int]], otherwise: str) -> Column:
    """Label an hour by the first inclusive ``(label, lo, hi)`` range it falls in."""
    h = F.col(hour) if isinstance(hour, str) else hour
    expr = None
    for label, lo, hi in bins:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def time_period(hour: Column | str) -> Column:
    """Seven periods of the day used by the trip cube and the hubs."""
    return hour_bins(hour, TIME_PERIODS, TIME_PERIOD_OTHERWISE)


def daypart(hour: Column | str) -> Column:
    """Four dayparts used by the cluster-pair network."""
    return hour_bins(hour, DAYPARTS, DAYPART_OTHERWISE)


def six_hour_bin(hour: Column | str) -> Column:
    """Four six-hour bins used by the network's time profile."""
    return hour_bins(hour, SIX_HOUR_BINS, SIX_HOUR_OTHERWISE)


def weekday_index(date: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    d = F.col(date) if isinstance(date, str) else date
    return F.weekday(d)


def wall_clock_micros(timestamp: str) -> Column:
    """Microseconds from 1970 to a wall-clock time, whatever the session's time zone."""
    day = F.datediff(F.to_date(timestamp), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (day * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
    return minutes * 60_000_000 + (F.extract(F.lit("second"), F.col(timestamp)) * 1_000_000).cast("long")


def weekday_name(date: Column | str) -> Column:
    """Full English day name, 'Monday' .. 'Sunday'."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "EEEE")


def day_type(is_holiday: Column | str, weekday: Column | str) -> Column:
    """'holiday' first, then 'weekend' for days 5-6, else 'weekday'."""
    hol = F.col(is_holiday) if isinstance(is_holiday, str) else is_holiday
    wd = F.col(weekday) if isinstance(weekday, str) else weekday
    return (
        F.when(hol, F.lit("holiday"))
        .when(wd.isin(5, 6), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )


# ---------------------------------------------------------------------------
# US federal holidays
# ---------------------------------------------------------------------------

def _nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    first = dt.date(year, month, 1)
    offset = (weekday - first.weekday()) % 7
    return first + dt.timedelta(days=offset + 7 * (n - 1))


def _last_weekday(year: int, month: int, weekday: int) -> dt.date:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return last - dt.timedelta(days=(last.weekday() - weekday) % 7)


def federal_holidays(year: int) -> list[dt.date]:
    """The eleven US federal holidays of one year, on their actual dates."""
    days = [
        dt.date(year, 1, 1),              # New Year's Day
        _nth_weekday(year, 1, 0, 3),      # Martin Luther King Jr. Day
        _nth_weekday(year, 2, 0, 3),      # Washington's Birthday
        _last_weekday(year, 5, 0),        # Memorial Day
        dt.date(year, 7, 4),              # Independence Day
        _nth_weekday(year, 9, 0, 1),      # Labor Day
        _nth_weekday(year, 10, 0, 2),     # Columbus Day
        dt.date(year, 11, 11),            # Veterans Day
        _nth_weekday(year, 11, 3, 4),     # Thanksgiving
        dt.date(year, 12, 25),            # Christmas Day
    ]
    if year >= 2021:
        days.append(dt.date(year, 6, 19))  # Juneteenth
    return sorted(days)


def holiday_dates(years: Iterable[int] = DEFAULT_YEARS) -> list[dt.date]:
    """Holidays plus observed days: Saturday -> Friday before, Sunday -> Monday after.

    A Saturday 1 January is observed on 31 December of the year before; it is
    still listed under the holiday's own year.
    """
    out: set[dt.date] = set()
    for year in years:
        for day in federal_holidays(int(year)):
            out.add(day)
            if day.weekday() == 5:
                out.add(day - dt.timedelta(days=1))
            elif day.weekday() == 6:
                out.add(day + dt.timedelta(days=1))
    return sorted(out)


def is_public_holiday(date: Column | str, years: Iterable[int] = DEFAULT_YEARS,
                      dates: Iterable[dt.date] | None = None) -> Column:
    """True when the date is a holiday or an observed holiday.

    ``dates`` overrides the federal calendar with a caller's own list.
    """
    d = F.col(date) if isinstance(date, str) else date
    chosen = list(dates) if dates is not None else holiday_dates(years)
    return d.isin([F.lit(x) for x in chosen])


def holiday_calendar(spark: SparkSession, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """The holiday set as a one-column date table, for joins with other calendars."""
    schema = T.StructType([T.StructField("holiday_date", T.DateType(), False)])
    return spark.createDataFrame([(d,) for d in holiday_dates(years)], schema)


def flag_holidays(df: DataFrame, calendar: DataFrame, date_col: str = "trip_date",
                  calendar_col: str = "holiday_date") -> DataFrame:
    """Add ``is_public_holiday`` from a caller-supplied calendar table.

    The calendar is made distinct and broadcast (a handful of dates per year),
    and the flag is false for dates not in it.
    """
    cal = (calendar.select(F.col(calendar_col).cast("date").alias("__hday"))
           .where(F.col("__hday").isNotNull()).distinct()
           .withColumn("__flag", F.lit(True)))
    joined = df.join(F.broadcast(cal), F.col(date_col) == F.col("__hday"), "left")
    return (joined.withColumn("is_public_holiday", F.coalesce(F.col("__flag"), F.lit(False)))
            .drop("__hday", "__flag"))
