"""The trip cube: trips per date, hour, pickup zone and dropoff zone.

The cube groups on the four independent keys only and derives the calendar
columns (weekday, holiday flag, day type, time period) afterwards, since they
are functions of the date and hour.  Grouping on eight keys would widen every
shuffled row for nothing.  Spark's two-phase hash aggregate combines rows in
each task before the shuffle, so a hot pickup zone costs no skew here: its
rows are spread over dates, hours and dropoff zones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions import calendar as cal
from odflow.operators.cleaning import clean_trips

CUBE_KEYS = ("trip_date", "pickup_hour", "PULocationID", "DOLocationID")
CUBE_COLUMNS = (
    "trip_date", "pickup_hour", "PULocationID", "DOLocationID", "pickup_day",
    "is_public_holiday", "day_type", "time_period", "count",
)


def pickup_keys(trips: DataFrame) -> DataFrame:
    """Add trip_date and pickup_hour from the wall-clock pickup time."""
    ts = F.col("tpep_pickup_datetime")
    return trips.withColumn("trip_date", F.to_date(ts)).withColumn("pickup_hour", F.hour(ts))


def calendar_columns(df: DataFrame, years: Iterable[int] = cal.DEFAULT_YEARS,
                     holidays=None) -> DataFrame:
    """Derive weekday, holiday flag, day type and time period from date and hour."""
    wd = cal.weekday_index("trip_date")
    hol = cal.is_public_holiday("trip_date", years, holidays)
    return (
        df.withColumn("pickup_day", wd)
        .withColumn("is_public_holiday", hol)
        .withColumn("day_type", cal.day_type(hol, wd))
        .withColumn("time_period", cal.time_period("pickup_hour"))
    )


def count_cells(clean: DataFrame) -> DataFrame:
    """Count cleaned trips per cube key (no calendar columns)."""
    return (
        pickup_keys(clean)
        .groupBy(*CUBE_KEYS)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def trip_cube(trips: DataFrame, years: Iterable[int] = cal.DEFAULT_YEARS, holidays=None) -> DataFrame:
    """Clean reconciled trips and count them per cube key with calendar columns."""
    cells = count_cells(clean_trips(trips, years))
    return calendar_columns(cells, years, holidays).select(*CUBE_COLUMNS)


def merge_cubes(*cubes: DataFrame, years: Iterable[int] = cal.DEFAULT_YEARS, holidays=None) -> DataFrame:
    """Combine partial cubes by summing counts over equal keys.

    Partial cubes of different files can hold the same cell (a trip filed in
    a later month's file lands in its pickup date's cell), so the merge sums.
    """
    if not cubes:
        raise ValueError("no cubes to merge")
    stacked = cubes[0].select(*CUBE_KEYS, "count")
    for c in cubes[1:]:
        stacked = stacked.unionByName(c.select(*CUBE_KEYS, "count"))
    summed = stacked.groupBy(*CUBE_KEYS).agg(F.sum("count").cast("long").alias("count"))
    return calendar_columns(summed, years, holidays).select(*CUBE_COLUMNS)
