import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from odflow.operators import explore, network

SLICE = ("trip_date date, pickup_hour int, pickup int, dropoff int, is_public_holiday boolean, count long, "
         "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double")


def slice_rows(spark, rows):
    full = [(d, h, p, q, hol, c, 40.0 + p, -74.0 + p, 40.0 + q, -74.0 + q) for d, h, p, q, hol, c in rows]
    return spark.createDataFrame(full, SLICE)


def test_coverage_curve_relative_to_returned_pairs(spark):
    s = slice_rows(spark, [(dt.date(2024, 1, 2), 8, 1, 1, False, 50), (dt.date(2024, 1, 2), 8, 2, 2, False, 30),
                           (dt.date(2024, 1, 2), 8, 3, 3, False, 20)])
    got = [r["cumulative_share"] for r in explore.coverage_curve(s, n=2).orderBy("rank").collect()]
    assert got == pytest.approx([0.625, 1.0])


def test_rescale_and_equal_counts(spark):
    def top(counts):
        rows = [(dt.date(2024, 1, 2), 8, i, i, False, c) for i, c in enumerate(counts)]
        return explore.top_routes(explore.route_totals(slice_rows(spark, rows)), n=10)
    got = sorted((r["count"], r["width"], r["alpha"]) for r in explore.rescale_flows(top([10, 20, 30])).collect())
    assert [(w, a) for _, w, a in got] == [(1.0, 60), (9.5, 145), (18.0, 230)]
    got = [r["width"] for r in explore.rescale_flows(top([7, 7])).collect()]
    assert got == [18.0, 18.0]


def test_exact_percentile_threshold(spark):
    rows = [(dt.date(2024, 1, 2), 8, i, i, False, c) for i, c in enumerate([1, 2, 4, 10])]
    routes = explore.route_totals(slice_rows(spark, rows))
    assert [r["count"] for r in explore.routes_above_percentile(routes, 85).collect()] == [10]
    assert explore.routes_above_percentile(routes.limit(0), 85).count() == 0


def test_slice_swaps_reversed_bounds_and_kpis(spark):
    rows = [(dt.date(2024, 1, 1), 3, 0, 0, True, 10), (dt.date(2024, 1, 3), 22, 0, 0, False, 5),
            (dt.date(2024, 1, 3), 23, 0, 0, False, 4)]
    flows = slice_rows(spark, rows)
    s = explore.slice_flows(flows, dates=("2024-01-10", "2024-01-01"), hours=(22, 2), method=None)
    assert sorted(r["pickup_hour"] for r in s.collect()) == [3, 22]
    k = explore.flow_kpis(s, dates=("2024-01-01", "2024-01-10")).first()
    assert (k["total_trips"], k["mean_trips_per_day"], k["span_days"]) == (15, 7, 10)
    hol = explore.slice_flows(flows, holiday_only=True, method=None)
    assert [r["count"] for r in hol.collect()] == [10]
    empty = explore.flow_kpis(s.limit(0), dates=("2024-01-01", "2024-01-10")).first()
    assert (empty["total_trips"], empty["mean_trips_per_day"]) == (0, 0)


def test_flow_graph_numbering(spark):
    net = spark.createDataFrame([(2, 1, 30, 0, 0, 0, 30), (1, 1, 20, 0, 0, 0, 20), (2, 0, 10, 0, 0, 0, 10)],
                                "pickup int, dropoff int, morning long, midday long, evening long, night long, "
                                "total_trips long")
    edges = network.top_daypart_edges(net, "morning", 10)
    nodes = {r["node_index"]: r["node"] for r in network.flow_graph_nodes(edges).collect()}
    assert nodes == {0: "Origin 2", 1: "Origin 1", 2: "Dest 1", 3: "Dest 0"}
    links = sorted(tuple(r) for r in network.flow_graph_links(edges, network.flow_graph_nodes(edges)).collect())
    assert links == [(1, 0, 2, 30), (2, 1, 2, 20), (3, 0, 3, 10)]
    zero = spark.createDataFrame([(1, 1, 0, 5, 0, 0, 5)], net.schema)
    assert network.top_daypart_edges(zero, "morning", 10).count() == 0


def test_weekday_grid_nulls_and_order(spark):
    rows = [(dt.date(2024, 1, 1), 5, 0, 0, False, 3), (dt.date(2024, 1, 2), 7, 0, 0, False, 4)]
    grid = explore.weekday_hour_grid(slice_rows(spark, rows)).collect()
    assert [r["pickup_day"] for r in grid] == ["Monday", "Tuesday"]
    assert grid[0]["h5"] == 3 and grid[0]["h7"] is None


def test_explorer_rows_hold_the_values_of_every_view(spark):
    flows = slice_rows(spark, [(dt.date(2024, 1, 2), 8, 1, 2, False, 60), (dt.date(2024, 1, 9), 8, 1, 2, False, 40),
                               (dt.date(2024, 1, 3), 9, 2, 1, False, 70)]).withColumn("Clustering", F.lit("kmeans"))
    views = explore.explorer_views(flows, dates=("2024-01-01", "2024-01-10"))
    rows = explore.explorer_rows(views).collect()
    found = {name: [json.loads(r["row"]) for r in rows if r["view"] == name] for name in views if name != "slice"}
    assert found["kpis"] == [{"total_trips": 170, "mean_trips_per_day": 56, "span_days": 10}]
    assert sorted(r["count"] for r in found["daily_demand"]) == [40, 60, 70]
    assert {(r["pickup_hour"], r["count"]) for r in found["hourly_demand"]} == {(8, 100), (9, 70)}
    assert [(r["rank"], r["pickup"], r["count"]) for r in sorted(found["top_routes"], key=lambda r: r["rank"])] == [(1, 1, 100), (2, 2, 70)]
    assert {r["pickup_day"]: (r["h8"], r["h9"]) for r in found["weekday_hour_grid"]} == {"Tuesday": (100, None), "Wednesday": (None, 70)}
    assert found["route_filter_domain"] == [{"clusters": [1, 2], "max_count": 70}]
    assert all(found.values())
