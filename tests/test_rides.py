"""Shared rides against all pairs of trips, and the forecast against the naive one."""

import datetime as dt
import math
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from odflow.functions.calendar import time_period
from odflow.operators.cube import trip_cube
from odflow.operators.forecast import demand_forecast
from odflow.plans import queries

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID int, DOLocationID int, fare_amount double, trip_distance double, "
          "passenger_count double, source_file string")
PERIODS = ["night"] * 5 + ["morning_rush"] * 4 + ["late_morning"] * 3 + ["lunch"] * 2 + ["afternoon"] * 3 + ["evening_rush"] * 3 + ["evening"] * 3 + ["night"]


def plain_sharing(trips, minutes):
    pairs, groups = defaultdict(list), defaultdict(list)
    for begun, ended, pu, do in trips:
        pairs[pu, do].append(begun)
    for begun, ended, pu, do in trips:
        near = sum(abs(begun - other) <= dt.timedelta(minutes=minutes) for other in pairs[pu, do]) > 1
        groups[pu, do, PERIODS[begun.hour]].append((near, (ended - begun) / dt.timedelta(minutes=1)))
    return {key: (len(found), sum(near for near, _ in found), *np.percentile([length for _, length in found], [50, 90])) for key, found in groups.items()}


def result(df):
    return {(r.PULocationID, r.DOLocationID, r.time_period): (r.trips, r.shareable_trips, r.median_minutes, r.p90_minutes) for r in df.collect()}


def test_later_trips_do_not_change_the_forecast(spark, mid_dir):
    first = dt.date(2025, 9, 3)
    cube = queries.cube(spark, mid_dir)
    key = ["PULocationID", "trip_date", "pickup_hour"]
    forecast = demand_forecast(cube, first).cache()
    zones = cube.where(F.col("trip_date") < first).select("PULocationID").distinct().count()
    assert forecast.count() == forecast.select(key).distinct().count() == zones * 28 * 24
    without = demand_forecast(cube.where(F.col("trip_date") < first), first)
    assert without.agg(F.max("actual")).first()[0] == 0
    assert forecast.select(*key, "predicted").exceptAll(without.select(*key, "predicted")).isEmpty()
    naive = cube.groupBy("PULocationID", F.date_add("trip_date", 28).alias("trip_date"), "pickup_hour").agg(F.sum("count").alias("naive"))
    errors = forecast.join(naive, key, "left").agg(F.sum((F.col("predicted") - F.col("actual")) ** 2),
                                                   F.sum((F.coalesce("naive", F.lit(0)) - F.col("actual")) ** 2)).first()
    assert 0 < errors[0] <= 0.75 * errors[1]


def test_a_forecast_from_a_few_days(spark):
    rows = [(dt.datetime(2024, 1, day, 8), dt.datetime(2024, 1, day, 9), 1, 2, 9.0, 1.0, 1.0, "f") for day in (1, 2, 3)]
    cube = trip_cube(spark.createDataFrame(rows, SCHEMA))
    found = demand_forecast(cube, dt.date(2024, 1, 4), days=7).where("pickup_hour = 8").collect()
    assert len(found) == 7 and all(0 < r.predicted < 1 and r.actual == 0 for r in found)
