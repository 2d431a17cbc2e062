import math

import pytest
from pyspark.sql import functions as F

from odflow.functions.projection import NY_LONG_ISLAND_FTUS, lambert_to_geographic
from odflow.operators.geometry import ring_moments, zone_centroids


def forward_conic(lon, lat, c=NY_LONG_ISLAND_FTUS):
    """Forward Lambert conic in plain Python, to check the Spark inverse against."""
    n, a_f, rho0 = c.constants
    e = c.e
    phi = math.radians(lat)
    s = e * math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)
    rho = a_f * t ** n
    theta = n * math.radians(lon - c.lon0)
    x = rho * math.sin(theta) + c.false_easting_m
    y = rho0 - rho * math.cos(theta) + c.false_northing_m
    return x / c.unit_m, y / c.unit_m


def test_origin_maps_to_projection_origin(spark):
    df = spark.createDataFrame([(984250.0, 0.0)], "x double, y double")
    lon, lat = lambert_to_geographic("x", "y")
    r = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert r["lon"] == pytest.approx(-74.0, abs=1e-12)
    assert r["lat"] == pytest.approx(40 + 10 / 60, abs=1e-12)


def test_inverse_undoes_forward(spark):
    pts = [(-74.25 + 0.05 * i, 40.5 + 0.04 * j) for i in range(10) for j in range(10)]
    rows = [(lon, lat, *forward_conic(lon, lat)) for lon, lat in pts]
    df = spark.createDataFrame(rows, "lon0 double, lat0 double, x double, y double")
    lon, lat = lambert_to_geographic("x", "y")
    for r in df.select("lon0", "lat0", lon.alias("lon"), lat.alias("lat")).collect():
        assert r["lon"] == pytest.approx(r["lon0"], abs=1e-9)
        assert r["lat"] == pytest.approx(r["lat0"], abs=1e-9)


def _planar(spark, rings):
    rows = []
    for fid, ring, hole, pts in rings:
        closed = list(pts) + [pts[0]]
        rows += [(1, fid, ring, hole, i, float(x), float(y)) for i, (x, y) in enumerate(closed)]
    return spark.createDataFrame(rows, "LocationID int, feature_id int, ring int, is_hole boolean, "
                                       "seq int, merc_x double, merc_y double")


def _zone(spark, rings):
    r = ring_moments(_planar(spark, rings)).where(F.abs("area") > 0)
    z = r.agg(F.sum("area").alias("a"), (F.sum(F.col("area") * F.col("cx")) / F.sum("area")).alias("x"),
              (F.sum(F.col("area") * F.col("cy")) / F.sum("area")).alias("y")).first()
    return z["a"], z["x"], z["y"]


def test_square_with_hole(spark):
    shell = [(0, 0), (4, 0), (4, 4), (0, 4)]
    hole = [(0.5, 0.5), (0.5, 1.5), (1.5, 1.5), (1.5, 0.5)]   # wound the same way as the shell
    a, x, y = _zone(spark, [(1, 0, False, shell), (1, 1, True, hole)])
    assert a == pytest.approx(15) and x == pytest.approx(31 / 15) and y == pytest.approx(31 / 15)


def test_two_parts_wound_oppositely(spark):
    a, x, y = _zone(spark, [(1, 0, False, [(0, 0), (2, 0), (2, 2), (0, 2)]),
                            (2, 0, False, [(4, 0), (4, 1), (5, 1), (5, 0)])])
    assert a == pytest.approx(5) and x == pytest.approx(1.7) and y == pytest.approx(0.9)


def test_concave_shape(spark):
    a, x, y = _zone(spark, [(1, 0, False, [(0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2)])])
    assert a == pytest.approx(3) and x == pytest.approx(5 / 6) and y == pytest.approx(5 / 6)


@pytest.mark.parametrize("side", [0.01, 1e-7])
def test_boundaries_in_degrees_of_any_size(spark, side):
    # A box of 1e-7 degrees covers about a square centimetre; zone 2 is a line there and back.
    west, south = -74.0, 40.7
    box = [(west, south), (west + side, south), (west + side, south + side), (west, south + side), (west, south)]
    line = [(west, south), (west + side, south), (west + 2 * side, south), (west + side, south), (west, south)]
    rows = [(zone, zone, 0, False, i, x, y) for zone, ring in ((1, box), (2, line)) for i, (x, y) in enumerate(ring)]
    df = spark.createDataFrame(rows, "feature_id int, LocationID int, ring int, is_hole boolean, "
                                     "seq int, x double, y double")
    (found,) = zone_centroids(df, conic=None).collect()
    assert found["LocationID"] == 1
    assert found["longitude"] == pytest.approx(west + side / 2, abs=side / 100)
    assert found["latitude"] == pytest.approx(south + side / 2, abs=side / 100)


def test_zero_area_zone_and_copies(spark):
    # Zone 7 is a sliver with no area; zone 8's vertex rows are all given twice.
    square = [(990000.0, 190000.0), (991000.0, 190000.0), (991000.0, 191000.0), (990000.0, 191000.0)]
    rows = []
    for i, (x, y) in enumerate(square + [square[0]]):
        rows += [(8, 8, 0, False, i, x, y)] * 2
    for i, (x, y) in enumerate([(995000.0, 195000.0), (996000.0, 195000.0), (995000.0, 195000.0)]):
        rows.append((7, 7, 0, False, i, x, y))
    df = spark.createDataFrame(rows, "feature_id int, LocationID int, ring int, is_hole boolean, "
                                     "seq int, x double, y double")
    got = {r["LocationID"]: r for r in zone_centroids(df).collect()}
    assert set(got) == {8}
    lon, lat = lambert_to_geographic("x", "y")
    mid = spark.createDataFrame([(990500.0, 190500.0)], "x double, y double").select(
        lon.alias("lon"), lat.alias("lat")).first()
    assert got[8]["latitude"] == pytest.approx(mid["lat"], abs=1e-6)
    assert got[8]["longitude"] == pytest.approx(mid["lon"], abs=1e-6)
