"""Inputs as deliveries bring them: mixed layouts, missing columns, split files, odd names."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from odflow.operators.cube import trip_cube
from odflow.operators.geometry import zone_outlines
from odflow.operators.hubs import hub_stability
from odflow.plans import queries
from odflow.plans.deliveries import take_in_deliveries
from odflow.plans.incremental import CubeStore
from odflow.sources.published import ResultFolder
from odflow.sources.trips import MissingColumnsError, scan_trips
from odflow.sources.zones import scan_zone_shapes
from odflow.streaming.cube_stream import hourly_pickups, run_cube_stream

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID int, DOLocationID int, fare_amount double, trip_distance double, "
          "passenger_count double, source_file string")


def trips(spark, n, file="yellow_tripdata_2024-01_0000.parquet", start=dt.datetime(2024, 1, 5, 8, 30)):
    rows = [(start, start + dt.timedelta(minutes=20), 1 + i % 3, 2, 10.0, 1.0, 1.0, file) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def deliver(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_a_folder_may_mix_column_types(spark, scratch):
    deliver(trips(spark, 5), f"{scratch}/in")
    deliver(trips(spark, 7).withColumn("PULocationID", F.col("PULocationID").cast("long"))
            .withColumn("passenger_count", F.col("passenger_count").cast("long")), f"{scratch}/in")
    assert scan_trips(spark, f"{scratch}/in").where("PULocationID > 0 and passenger_count = 1").count() == 12


def test_a_file_without_a_column_is_named(spark, scratch):
    deliver(trips(spark, 5), f"{scratch}/in")
    deliver(trips(spark, 3).drop("fare_amount"), f"{scratch}/in")
    with pytest.raises(MissingColumnsError, match=r"part-[^:]*\.parquet: \['fare_amount'\]"):
        scan_trips(spark, f"{scratch}/in")


def test_the_stream_reads_a_folder_named_like_a_file_and_split_files(spark, scratch):
    source = f"{scratch}/taxi_trips.parquet"
    deliver(trips(spark, 10), source)
    run_cube_stream(spark, [source], f"{scratch}/store", f"{scratch}/checkpoint")
    deliver(trips(spark, 7), source)  # more rows of the same delivered file, in a later batch
    run_cube_stream(spark, [source], f"{scratch}/store", f"{scratch}/checkpoint")
    store = CubeStore(spark, f"{scratch}/store")
    assert store.current().agg(F.sum("count")).first()[0] == 17
    version = store.merge(trips(spark, 7), batch=f"{scratch}/checkpoint#1")  # a replayed batch counts once
    assert version == store.version() and store.current().agg(F.sum("count")).first()[0] == 17


def test_stages_follow_new_input(spark, scratch):
    for table in ("taxi_trips", "taxi_trips_early"):
        deliver(trips(spark, 4), f"{scratch}/{table}.parquet")
    assert queries.cube(spark, scratch).agg(F.sum("count")).first()[0] == 8
    deliver(trips(spark, 5), f"{scratch}/taxi_trips.parquet")
    assert queries.cube(spark, scratch).agg(F.sum("count")).first()[0] == 13


def test_hour_windows_keep_wall_clock_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # this hour was skipped when the clocks changed
        found = hourly_pickups(trips(spark, 1, start=dt.datetime(2024, 3, 10, 2, 30, 15, 7))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found.window_start == dt.datetime(2024, 3, 10, 2)


def test_hub_stability_of_one_shared_zone(spark):
    members = spark.createDataFrame([("morning_rush", 1, 0), ("late_morning", 1, 3), ("late_morning", 2, 0)],
                                    "time_period string, PULocationID int, cluster_id int")
    assert [r.adjusted_rand_index for r in hub_stability(members).collect()] == [1.0]


def test_geojson_polygons_and_multipolygons(spark, scratch):
    square = [[0, 0], [0, 2], [2, 2], [2, 0], [0, 0]]
    hole = [[1, 1], [1, 1.5], [1.5, 1], [1, 1]]
    shapes = [("Polygon", [square, hole]), ("MultiPolygon", [[square], [square]])]
    with open(f"{scratch}/zones.geojson", "w") as f:
        json.dump({"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"LocationID": i + 1}, "geometry": {"type": kind, "coordinates": c}}
            for i, (kind, c) in enumerate(shapes)]}, f)
    rows = scan_zone_shapes(spark, f"{scratch}/zones.geojson").collect()
    assert sorted((r.LocationID, r.ring, r.is_hole) for r in rows if r.seq == 0) == [
        (1, 0, False), (1, 1, True), (2, 0, False), (2, 10000, False)]
    assert [(r.x, r.y) for r in rows if (r.LocationID, r.ring) == (1, 1)] == [tuple(map(float, p)) for p in hole]


def test_geojson_in_degrees_and_in_a_stated_system(spark, scratch):
    square = [[-73.5, 40.5], [-73.5, 40.7], [-73.3, 40.7], [-73.3, 40.5], [-73.5, 40.5]]
    feet = [[980000.0, 190000.0], [980000.0, 191000.0], [981000.0, 191000.0], [981000.0, 190000.0], [980000.0, 190000.0]]
    for name, ring, extra in (("degrees", square, {}), ("feet", feet, {"crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::2263"}}})):
        with open(f"{scratch}/{name}.geojson", "w") as f:
            json.dump({"features": [{"geometry": {"coordinates": [ring], "type": "Polygon"}, "properties": {"LocationID": 5}}], **extra}, f)
    (found,) = zone_outlines(scan_zone_shapes(spark, f"{scratch}/degrees.geojson")).collect()
    assert (found.longitude, found.outer_rings, found.holes) == (pytest.approx(-73.4), 1, 0)
    assert found.latitude == pytest.approx(40.6, abs=1e-3)
    (found,) = zone_outlines(scan_zone_shapes(spark, f"{scratch}/feet.geojson")).collect()
    table = spark.createDataFrame([(1, 5, 0, False, i, x, y) for i, (x, y) in enumerate(feet)],
                                  "feature_id int, LocationID int, ring int, is_hole boolean, seq int, x double, y double")
    (same,) = zone_outlines(table).collect()
    assert found == same
    with pytest.raises(Exception, match="unknown coordinate system: EPSG:9"):
        zone_outlines(scan_zone_shapes(spark, f"{scratch}/feet.geojson", crs="EPSG:9")).collect()


def test_features_of_several_files_stay_apart(spark, scratch):
    for i in range(2):
        with open(f"{scratch}/part{i}.txt", "w") as f:
            for zone in (10 * i + 1, 10 * i + 2):
                ring = [[zone, 0], [zone, 1], [zone + 1, 1], [zone, 0]]
                print(json.dumps({"type": "Feature", "properties": {"LocationID": zone}, "geometry": {"type": "Polygon", "coordinates": [ring]}}), file=f)
    Path(f"{scratch}/zones.geojsonl").mkdir()
    for i in range(2):
        Path(f"{scratch}/part{i}.txt").rename(f"{scratch}/zones.geojsonl/part{i}.txt")
    found = zone_outlines(scan_zone_shapes(spark, f"{scratch}/zones.geojsonl")).collect()
    assert {r.LocationID: round(r.longitude, 6) for r in found} == {z: round(z + 1 / 3, 6) for z in (1, 2, 11, 12)}


def test_numbers_with_nan_and_times_as_text(spark, scratch):
    """A made-up file whose ids are floating-point numbers and whose times are text."""
    nan = float("nan")
    rows = [("2024-03-10 02:30:00.000000", "2024-03-10 02:50:00.000000", 1.0, 2.0, 10.0, 1.0, 1.0), ("2024-03-10 02:30:00.000000", "2024-03-10 02:50:00.000000", nan, 2.0, 10.0, 1.0, 1.0),
            ("2024-03-10 02:30:00.000000", "2024-03-10 02:50:00.000000", 1.0, 2.0, 10.0, 1.0, nan)]
    names = [c.split()[0] for c in SCHEMA.split(", ")][:7]
    deliver(spark.createDataFrame(rows, names), f"{scratch}/in")
    deliver(trips(spark, 4), f"{scratch}/in")
    cells = trip_cube(scan_trips(spark, f"{scratch}/in")).collect()
    assert sorted((r.trip_date.month, r.pickup_hour, r["count"]) for r in cells) == [(1, 8, 1), (1, 8, 1), (1, 8, 2), (3, 2, 1)]


def test_incomplete_files_are_set_aside(spark, scratch):
    deliver(trips(spark, 5, "a.parquet"), f"{scratch}/main")
    deliver(trips(spark, 3, "b.parquet").drop("trip_distance", "fare_amount"), f"{scratch}/main")
    deliver(trips(spark, 2, "c.parquet").withColumn("passenger_count", F.lit(None).cast("double")), f"{scratch}/main")
    deliver(trips(spark, 6, "a.parquet").withColumn("PULocationID", F.col("PULocationID").cast("long")), f"{scratch}/early")
    report = take_in_deliveries(spark, {"main": f"{scratch}/main", "early": f"{scratch}/early"}, f"{scratch}/out")
    assert sorted(map(tuple, report.collect())) == [
        ("early", "a.parquet", 6, "", 6), ("main", "a.parquet", 5, "", 5), ("main", "b.parquet", 3, "fare_amount,trip_distance", None),
        ("main", "c.parquet", 2, "", 0)]
    assert ResultFolder(spark, f"{scratch}/out").read("trip_cube").agg(F.sum("count")).first()[0] == 11
