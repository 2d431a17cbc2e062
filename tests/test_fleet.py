"""Vehicles in service and unusual days against plain recounts."""

import datetime as dt
import random
from collections import Counter
from statistics import median

import pytest

from odflow.operators.fleet import unusual_days, vehicles_in_service

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID int, DOLocationID int, fare_amount double, trip_distance double, passenger_count double")
HOUR = dt.timedelta(hours=1)


def test_vehicles_underway_at_once(spark):
    rng, start = random.Random(4), dt.datetime(2024, 3, 9, 22)
    trips = [(start, start + HOUR), (start + HOUR, start + 2 * HOUR), (start + 20 * HOUR, start + 32 * HOUR), (start, start + 13 * HOUR)]
    for _ in range(300):
        begun = start + dt.timedelta(seconds=10 * rng.randrange(0, 3600))
        trips.append((begun, begun + dt.timedelta(seconds=10 * rng.randrange(1, 1500), microseconds=rng.choice([0, 0, 3]))))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks change in this span
    try:
        found = {r.hour_start: r for r in vehicles_in_service(spark.createDataFrame([(*t, 1, 2, 9.0, 1.0, 1.0) for t in trips], SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    trips = [(a, b) for a, b in trips if b - a <= 12 * HOUR]
    hour = start
    while hour < start + 40 * HOUR:
        there = [(a, b) for a, b in trips if a < hour + HOUR and b > hour]
        if there:
            moments = {hour, *(a for a, _ in there if a >= hour)}
            assert found[hour].peak == max(sum(a <= m < b for a, b in there) for m in moments)
            assert found[hour].started == sum(a >= hour for a, _ in there)
            assert found[hour].busy_hours == pytest.approx(sum((min(b, hour + HOUR) - max(a, hour)) / HOUR for a, b in there))
        assert bool(there) == (hour in found)
        hour += HOUR


def test_unusual_days(spark):
    rng, first = random.Random(5), dt.date(2024, 1, 1)
    counts = Counter({(zone, first + dt.timedelta(days=day)): rng.randrange(0, 9) for zone in (1, 2) for day in range(60)})
    counts[1, first + dt.timedelta(days=30)] = 80
    counts.update({(3, first + dt.timedelta(days=i)): 40 for i in range(0, 59, 7) if i != 28})  # one day is missing
    rows = [(date, zone, n - n // 2) for (zone, date), n in counts.items() if n] + [(date, zone, n // 2) for (zone, date), n in counts.items() if n > 1]
    found = {(r.PULocationID, r.trip_date): (r.trips, r.expected, r.is_unusual)
             for r in unusual_days(spark.createDataFrame(rows, "trip_date date, PULocationID int, count long")).collect()}
    dates = [date for (_, date), n in counts.items() if n]
    expected = {}
    for zone in (1, 2, 3):
        for date in (min(dates) + dt.timedelta(days=i) for i in range((max(dates) - min(dates)).days + 1)):
            around = [counts[zone, day] for step in range(-28, 29, 7) if step and min(dates) <= (day := date + dt.timedelta(days=step)) <= max(dates)]
            usual, trips = median(around), counts[zone, date]
            if trips or usual:
                expected[zone, date] = (trips, usual, abs(trips - usual) > 4 * max(usual, 1) ** 0.5)
    assert found == expected
    assert found[3, first + dt.timedelta(days=28)] == (0, 40, True)


def test_a_single_day_is_not_unusual(spark):
    cube = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 5)], "trip_date date, PULocationID int, count long")
    assert [tuple(r)[2:] for r in unusual_days(cube).collect()] == [(5, None, False)]
    assert unusual_days(cube.limit(0)).count() == 0
