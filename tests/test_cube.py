import datetime as dt
import math
import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from odflow.operators.cube import CUBE_KEYS, merge_cubes, trip_cube
from odflow.sources.trips import MissingColumnsError, reconcile_trips, scan_trips

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID int, DOLocationID int, fare_amount double, trip_distance double, "
          "passenger_count double, source_file string")

T = dt.datetime


def trip(pu, do=None, pz=1, dz=2, fare=10.0, dist=1.0, pax=1.0, f="yellow_tripdata_2024-03_0000.parquet"):
    return (pu, do or pu + dt.timedelta(minutes=10), pz, dz, fare, dist, pax, f)


def cube_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {tuple(r[k] for k in CUBE_KEYS): r for r in trip_cube(df).collect()}


def test_cleaning_rules_drop_each_bad_row(spark):
    base = T(2024, 3, 5, 8, 30)
    bad = [
        trip(base, fare=0.0), trip(base, fare=-3.0), trip(base, fare=None), trip(base, fare=math.nan),
        trip(base, dist=0.0), trip(base, dist=math.nan), trip(base, dist=None),
        trip(base, pax=0.0), trip(base, pax=None), trip(base, pax=math.nan),
        trip(base, do=base),                      # dropoff equals pickup
        trip(base, do=base - dt.timedelta(1)),    # dropoff before pickup
        trip(base, pz=None), trip(base, dz=None),
        trip(T(2022, 12, 31, 23, 59)),            # pickup year out of range
        trip(T(2098, 1, 1, 0, 0)),
    ]
    assert cube_rows(spark, bad) == {}


def test_calendar_columns_and_boundaries(spark):
    rows = [
        trip(T(2025, 12, 31, 23, 59), T(2026, 1, 1, 0, 10)),
        trip(T(2023, 1, 1, 5, 0)),
        trip(T(2023, 1, 2, 4, 59)),
        trip(T(2024, 3, 9, 12, 0)),
        trip(T(2024, 3, 10, 2, 30)),
    ]
    got = cube_rows(spark, rows)
    def cell(ts):
        return got[(ts.date(), ts.hour, 1, 2)]
    r = cell(T(2025, 12, 31, 23, 59))
    assert (r["pickup_day"], r["is_public_holiday"], r["day_type"], r["time_period"]) == (2, False, "weekday", "night")
    r = cell(T(2023, 1, 1, 5, 0))
    assert (r["pickup_day"], r["is_public_holiday"], r["day_type"], r["time_period"]) == (6, True, "holiday", "morning_rush")
    r = cell(T(2023, 1, 2, 4, 59))
    assert (r["pickup_day"], r["is_public_holiday"], r["day_type"], r["time_period"]) == (0, True, "holiday", "night")
    r = cell(T(2024, 3, 9, 12, 0))
    assert (r["pickup_day"], r["day_type"], r["time_period"]) == (5, "weekend", "lunch")
    # Wall-clock time: the hour of a trip in a clock-change night stays 2.
    assert cell(T(2024, 3, 10, 2, 30))["pickup_hour"] == 2


def test_repeated_rows_each_count(spark):
    row = trip(T(2024, 5, 1, 9, 15))
    got = cube_rows(spark, [row, row, trip(T(2024, 5, 1, 9, 45))])
    assert got[(dt.date(2024, 5, 1), 9, 1, 2)]["count"] == 3


def test_old_layout_is_reconciled(spark):
    old = spark.createDataFrame(
        [(T(2023, 2, 1, 7, 0), T(2023, 2, 1, 7, 20), 5, 7, 12.5, 2.0, 2, 99, "yellow_tripdata_2023-02_0000.parquet")],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, "
        "DOLocationID long, fare_amount double, trip_distance double, passenger_count long, "
        "Airport_fee long, source_file string")
    df = reconcile_trips(old, "old layout")
    types = dict(df.dtypes)
    assert types["PULocationID"] == "int" and types["passenger_count"] == "double"
    assert trip_cube(df).collect()[0]["count"] == 1


def test_missing_columns_named_with_the_input(spark):
    df = spark.createDataFrame([(1, 2.0)], "PULocationID int, fare_amount double")
    with pytest.raises(MissingColumnsError) as err:
        reconcile_trips(df, "some_file.parquet")
    msg = str(err.value)
    assert "some_file.parquet" in msg and "tpep_pickup_datetime" in msg and "passenger_count" in msg


def test_merging_any_split_equals_the_whole(spark, small_dir):
    trips = scan_trips(spark, [f"{small_dir}/taxi_trips.parquet", f"{small_dir}/taxi_trips_early.parquet"])
    whole = {tuple(r[:4]): r["count"] for r in trip_cube(trips).select(*CUBE_KEYS, "count").collect()}
    h = F.pmod(F.xxhash64("source_file"), F.lit(3))
    parts = [trip_cube(trips.where(h == i)) for i in range(3)]
    merged = {tuple(r[:4]): r["count"] for r in merge_cubes(*parts).select(*CUBE_KEYS, "count").collect()}
    assert merged == whole and sum(whole.values()) > 0


def test_folder_scan_takes_only_parquet_files(spark, small_dir, scratch):
    one = spark.read.parquet(f"{small_dir}/taxi_trips_early.parquet")
    os.makedirs(f"{scratch}/delivery")
    shutil.copy(f"{small_dir}/taxi_trips_early.parquet", f"{scratch}/delivery/part.parquet")
    with open(f"{scratch}/delivery/README.txt", "w") as fh:
        fh.write("made-up delivery note for the test\n")
    got = scan_trips(spark, f"{scratch}/delivery/part.parquet").count()
    from_folder = scan_trips(spark, f"{scratch}/delivery").count()
    assert from_folder == got == one.count()
