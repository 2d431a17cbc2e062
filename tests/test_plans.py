"""Physical plans: filters reach the scan, only needed columns are read, small
tables are broadcast, and no Python runs per row."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from odflow.operators.cube import trip_cube
from odflow.operators.flows import cluster_flows
from odflow.plans import queries
from odflow.sources.published import ResultFolder
from odflow.sources.trips import scan_trips


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cube_scan_is_pruned_and_filtered(spark, small_dir):
    trips = scan_trips(spark, [f"{small_dir}/taxi_trips.parquet"])
    plan = plan_of(trip_cube(trips))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2026-01-01T00:00)" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "tip_amount" not in scan and "fare_amount" in scan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_cluster_labels_are_broadcast(spark, small_dir):
    trips = scan_trips(spark, [f"{small_dir}/taxi_trips.parquet"])
    cube = trip_cube(trips)
    labels = spark.range(1, 266).selectExpr("CAST(id AS INT) AS LocationID", "CAST(id % 15 AS INT) AS cluster")
    centres = spark.range(15).selectExpr("CAST(id AS INT) AS cluster", "40.6 + id * 0.01 AS center_lat",
                                         "-74.05 + id * 0.01 AS center_lon")
    plan = plan_of(cluster_flows(cube, labels, labels, centres, centres, "kmeans"))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_result_tables_replace_those_of_an_earlier_run(spark, small_dir, scratch):
    first = {r.table_name: r for r in queries.write_results(spark, small_dir, f"{scratch}/results").collect()}
    results = ResultFolder(spark, f"{scratch}/results")
    before = results.tables()
    assert len(first) == 10 and set(before) == set(first)
    located = first["od_network"].trips
    assert 0 < located == first["od_profile"].trips == first["cluster_flows"].trips <= first["trip_cube"].trips
    assert 0 < first["hub_routes"].trips == first["hub_strength"].trips == first["hub_members"].trips <= first["trip_cube"].trips
    assert first["hub_centers"].trips is None and first["hub_centers"].rows == first["hub_strength"].rows > 0

    stopped = ResultFolder(spark, f"{scratch}/results")
    stopped.write("trip_cube", queries.cube(spark, small_dir).limit(1))  # a run that ends before it publishes
    assert results.tables() == before and results.read("trip_cube").count() == first["trip_cube"].rows

    assert {r.table_name: r for r in queries.write_results(spark, small_dir, f"{scratch}/results").collect()} == first
    assert not set(results.tables().values()) & set(before.values())
    with pytest.raises(ValueError, match="no table zones"):
        results.read("zones")
