"""Trip validation rules.

A trip is kept when fare, distance and passengers are all positive numbers
(null and NaN fail), the dropoff is strictly after the pickup, the pickup year
is in the requested span and both zones are known.  Repeated rows are kept:
every copy is a trip.

Spark evaluates ``NaN > 0`` as true, so each numeric rule carries an explicit
``isnan`` guard.  The year rule is written as a timestamp range so the Parquet
reader can skip row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.calendar import DEFAULT_YEARS


def positive_number(col: str) -> Column:
    """Non-null, not NaN and strictly positive."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def year_ranges(years: Iterable[int]) -> list[tuple[int, int]]:
    """Collapse years into inclusive runs, e.g. (2023, 2024, 2025) -> [(2023, 2025)]."""
    ys = sorted({int(y) for y in years})
    runs: list[tuple[int, int]] = []
    for y in ys:
        if runs and runs[-1][1] == y - 1:
            runs[-1] = (runs[-1][0], y)
        else:
            runs.append((y, y))
    return runs


def pickup_in_years(years: Iterable[int] = DEFAULT_YEARS, col: str = "tpep_pickup_datetime") -> Column:
    """Pickup falls in one of the years, as half-open timestamp ranges."""
    c = F.col(col)
    cond = None
    for lo, hi in year_ranges(years):
        part = (c >= _ts(f"{lo:04d}-01-01 00:00:00")) & (c < _ts(f"{hi + 1:04d}-01-01 00:00:00"))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def valid_trip_rule() -> Column:
    """Fare, distance and passengers positive; dropoff after pickup."""
    return (
        positive_number("fare_amount")
        & positive_number("trip_distance")
        & positive_number("passenger_count")
        & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    )


def zones_known() -> Column:
    return F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()


def keep_rule(years: Iterable[int] = DEFAULT_YEARS) -> Column:
    """Every cleaning rule at once: the rows that reach the trip cube."""
    return valid_trip_rule() & pickup_in_years(years) & zones_known()


def valid_trips(trips: DataFrame) -> DataFrame:
    """Rows passing the value and ordering rules (no year or zone rule)."""
    return trips.where(valid_trip_rule())


def trips_in_years(trips: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Rows whose pickup falls in one of ``years``."""
    return trips.where(pickup_in_years(years))


def clean_trips(trips: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Rows passing every rule: the trips the cube counts."""
    return trips.where(keep_rule(years))


def rule_failures(years: Iterable[int] = DEFAULT_YEARS) -> dict[str, Column]:
    """One boolean per audited rule, true when a row fails it.

    A row can fail several rules; the fare rule reports NaN apart from null
    and non-positive values.
    """
    fare = F.col("fare_amount")
    dist = F.col("trip_distance")
    pax = F.col("passenger_count")
    return {
        "fare_nan": F.coalesce(F.isnan(fare), F.lit(False)),
        "fare_bad": fare.isNull() | (~F.isnan(fare) & (fare <= 0)),
        "distance_bad": dist.isNull() | F.isnan(dist) | (dist <= 0),
        "passengers_null": pax.isNull(),
        "passengers_zero": F.coalesce(~F.isnan(pax) & (pax <= 0), F.lit(False)),
        "order_bad": ~(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")),
        "year_bad": ~pickup_in_years(years),
        "zone_null": ~zones_known(),
    }
