import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from odflow.operators import clustering
from odflow.operators.clustering import _lloyd, dbscan, kmeans, kmeans_counts, outer_points, standardize


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(i, float(v), 5.0) for i, v in enumerate([1, 2, 3])],
                               "LocationID int, latitude double, longitude double")
    rows = sorted(standardize(df).select("z_lat", "z_lon").collect())
    assert [r["z_lat"] for r in rows] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert all(r["z_lon"] == 0.0 for r in rows)  # constant axis: scale 1


def test_weighted_kmeans_hand_case(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 1.0), (2, 1.0, 0.0, 3.0), (3, 100.0, 0.0, 1.0),
                                (4, 101.0, 0.0, 1.0)], "LocationID int, x double, y double, w double")
    got = kmeans(df, k=2, x="x", y="y", weight="w", n_init=3)
    centres = sorted({(r["cluster"], r["cx"]) for r in got.collect()})
    assert [c for _, c in centres] == pytest.approx([0.75, 100.5])


def _blobs(seed, groups=("a", "b")):
    rnd = random.Random(seed)
    rows = []
    for g in groups:
        for b in range(4):
            cx, cy = rnd.uniform(-5, 5), rnd.uniform(-5, 5)
            for i in range(15):
                rows.append((g, b * 100 + i, cx + rnd.gauss(0, 0.3), cy + rnd.gauss(0, 0.3),
                             float(rnd.randint(1, 9))))
    return rows


def test_kmeans_is_a_converged_weighted_solution(spark):
    rows = _blobs(7)
    df = spark.createDataFrame(rows, "g string, LocationID int, x double, y double, w double")
    got = kmeans(df, k=4, x="x", y="y", weight="w", by=["g"], n_init=4).collect()
    for g in ("a", "b"):
        pts = [r for r in got if r["g"] == g]
        centres = {}
        for r in pts:
            centres[r["cluster"]] = (r["cx"], r["cy"])
        assert sorted(centres) == [0, 1, 2, 3]
        for label, (cx, cy) in centres.items():
            mem = [r for r in pts if r["cluster"] == label]
            w = sum(r["w"] for r in mem)
            assert cx == pytest.approx(sum(r["w"] * r["x"] for r in mem) / w, abs=1e-9)
            assert cy == pytest.approx(sum(r["w"] * r["y"] for r in mem) / w, abs=1e-9)
        for r in pts:
            d = {l: (r["x"] - c[0]) ** 2 + (r["y"] - c[1]) ** 2 for l, c in centres.items()}
            assert d[r["cluster"]] <= min(d.values()) + 1e-12
        # Four well separated blobs: the fit recovers them.
        blob_of = {r["LocationID"]: r["LocationID"] // 100 for r in pts}
        for b in range(4):
            assert len({r["cluster"] for r in pts if blob_of[r["LocationID"]] == b}) == 1


def test_kmeans_equal_groups_get_equal_clusters_and_repeat(spark):
    rows = [r for r in _blobs(3, groups=("a",))]
    both = rows + [("b",) + r[1:] for r in rows]
    df = spark.createDataFrame(both, "g string, LocationID int, x double, y double, w double")
    got = kmeans(df, k=4, x="x", y="y", weight="w", by=["g"], n_init=3)
    first = {(r["g"], r["LocationID"]): r["cluster"] for r in got.collect()}
    assert all(first[("a", i)] == first[("b", i)] for _, i, *_ in rows)
    again = {(r["g"], r["LocationID"]): r["cluster"]
             for r in kmeans(df, k=4, x="x", y="y", weight="w", by=["g"], n_init=3).collect()}
    assert again == first


def test_kmeans_rejects_a_single_point(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "LocationID int, x double, y double")
    with pytest.raises(ValueError):
        kmeans(df, k=3, x="x", y="y")


def test_hub_counts(spark):
    rows = [(n, i) for n in (2, 3, 11, 12, 39, 40, 263) for i in range(n)]
    df = spark.createDataFrame(rows, "time_period int, i int")
    got = {r["time_period"]: r["k"] for r in kmeans_counts(df).collect()}
    assert got == {3: 2, 11: 2, 12: 3, 39: 9, 40: 10, 263: 10}


def brute_dbscan(pts, eps, min_samples):
    """All-pairs DBSCAN in numpy: labels numbered by smallest core id, noise absent."""
    ids = np.array([p[0] for p in pts])
    xy = np.array([(p[1], p[2]) for p in pts])
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    near = d2 <= eps * eps
    core = near.sum(1) >= min_samples
    comp = {}
    for i in np.argsort(ids):
        if not core[i] or i in comp:
            continue
        stack, members = [i], []
        comp[i] = None
        while stack:
            j = stack.pop()
            members.append(j)
            for k in np.nonzero(near[j] & core)[0]:
                if k not in comp:
                    comp[k] = None
                    stack.append(k)
        for j in members:
            comp[j] = min(ids[m] for m in members)
    order = sorted(set(comp.values()))
    label = {i: order.index(c) for i, c in comp.items()}
    out = {int(ids[i]): label[i] for i in label}
    for i in range(len(pts)):
        if not core[i]:
            nb = [label[k] for k in np.nonzero(near[i] & core)[0]]
            if nb:
                out[int(ids[i])] = min(nb)
    return out


@pytest.mark.parametrize("seed,eps,min_samples", [(1, 0.05, 6), (2, 0.05, 6), (3, 0.05, 6),
                                                  (4, 0.15, 12), (5, 0.25, 30)])
def test_dbscan_matches_all_pairs(spark, seed, eps, min_samples):
    rnd = random.Random(seed)
    pts = []
    for b in range(3):
        cx, cy = rnd.uniform(0, 1), rnd.uniform(0, 1)
        pts += [(len(pts) + i + 1, cx + rnd.gauss(0, 0.03), cy + rnd.gauss(0, 0.03)) for i in range(25)]
    pts += [(len(pts) + i + 1, rnd.uniform(0, 1), rnd.uniform(0, 1)) for i in range(40)]
    pts += [(500 + i, pts[i][1], pts[i][2]) for i in range(5)]  # repeated positions
    df = spark.createDataFrame(pts, "LocationID int, x double, y double")
    got = {r["LocationID"]: r["cluster"]
           for r in dbscan(df, eps=eps, min_samples=min_samples, x="x", y="y").collect()}
    assert got == brute_dbscan(pts, eps, min_samples)
    assert len(got) > 0


def test_dbscan_all_noise_gives_no_rows(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 0.0)], "LocationID int, x double, y double")
    assert dbscan(df, eps=0.08, min_samples=10, x="x", y="y").count() == 0


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_dbscan_dense_cells_match_all_pairs(spark, seed):
    # Tight blobs fill whole grid cells (every point there is core without
    # counting), two of them close enough to touch across a cell border, with
    # sparse points around them that become border points or noise.
    rnd = random.Random(seed)
    eps, min_samples = 0.05, 8
    pts = []
    centres = [(0.3, 0.3), (0.3 + 0.055, 0.3 + rnd.uniform(-0.01, 0.01)), (0.7, 0.6)]
    for cx, cy in centres:
        pts += [(len(pts) + i + 1, cx + rnd.gauss(0, 0.006), cy + rnd.gauss(0, 0.006))
                for i in range(60)]
    pts += [(len(pts) + i + 1, rnd.uniform(0.2, 0.8), rnd.uniform(0.2, 0.7)) for i in range(80)]
    df = spark.createDataFrame(pts, "LocationID int, x double, y double")
    got = {r["LocationID"]: r["cluster"]
           for r in dbscan(df, eps=eps, min_samples=min_samples, x="x", y="y").collect()}
    assert got == brute_dbscan(pts, eps, min_samples)


@pytest.mark.parametrize("to", [(1, 0), (2, 0), (0, -1), (1, 1), (-2, 1), (-1, -2)])
def test_crowded_cells_touch_exactly_when_their_nearest_points_do(spark, to):
    side, rng = 0.1, np.random.default_rng(abs(hash(to)))
    clouds = np.concatenate([rng.random((400, 2)) * side * 0.999 + side * np.array(cell) for cell in ((5, 5), (5 + to[0], 5 + to[1]))])
    rows = [(i, *map(float, p), int(p[0] // side), int(p[1] // side)) for i, p in enumerate(clouds)]
    points = spark.createDataFrame([("", *row) for row in rows], "__g string, rep long, __x double, __y double, cx long, cy long")
    found = outer_points(points, side).collect()
    sign = np.sign(to)
    ours, theirs = ([r.rep for r in found if (r.to_x, r.to_y) == tuple(way) and (r.rep < 400) == first] for way, first in ((sign, True), (-sign, False)))
    gap = np.sqrt(((clouds[:400, None] - clouds[400:]) ** 2).sum(axis=2)).min()
    assert np.sqrt(((clouds[ours][:, None] - clouds[theirs]) ** 2).sum(axis=2)).min() == gap
    assert len(ours) + len(theirs) < 100


def test_two_cells_with_100000_points(spark):
    side, rng = 0.1, np.random.default_rng(9)
    eps = side * math.sqrt(2)
    clouds = [rng.random((50_000, 2)) * side * 0.999 + side * np.array(cell) for cell in ((5, 5), (7, 5))]
    table = pa.table({"LocationID": np.arange(100_000), "x": np.concatenate(clouds)[:, 0], "y": np.concatenate(clouds)[:, 1]})
    points = spark.createDataFrame(table)
    cells = points.select(F.lit("").alias("__g"), F.col("LocationID").alias("rep"), F.col("x").alias("__x"), F.col("y").alias("__y"),
                          F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"))
    assert outer_points(cells, side).count() < 10_000  # for eight sides of two cells
    assert dbscan(points, eps=eps, min_samples=10, x="x", y="y").select("cluster").distinct().count() == 1


def test_kmeans_has_no_more_clusters_than_positions(spark):
    df = spark.createDataFrame([(i, float(i % 3), 0.0, 1.0) for i in range(12)], "LocationID int, x double, y double, w double")
    got = kmeans(df, k=5, x="x", y="y", weight="w", n_init=3, max_iter=20).collect()
    assert {(r["cluster"], r["cx"]) for r in got} == {(0, 0.0), (1, 1.0), (2, 2.0)}


def test_the_summary_leaves_little_to_do_for_the_rounds_over_all_points(spark, monkeypatch):
    rng = np.random.default_rng(2)
    places = rng.standard_normal((6, 2))[rng.integers(0, 6, 900)] * 4 + rng.standard_normal((900, 2))
    df = spark.createDataFrame([(i, float(x), float(y), float(i % 5), i % 2) for i, (x, y) in enumerate(places)],
                               "LocationID int, x double, y double, w double, side int")
    rounds, settle = [], clustering._with_nearest
    monkeypatch.setattr(clustering, "_with_nearest", lambda *given: rounds.append(1) or settle(*given))
    for size, most in ((250_000, 10), (900, 40)):  # a cell per position, then several in most cells
        monkeypatch.setattr(clustering, "SUMMARY_POINTS", size)
        rounds.clear()
        got = kmeans(df, k=6, x="x", y="y", weight="w", by=["side"], n_init=4).collect()
        assert len(rounds) <= most
        centres = {(r.side, r.cluster): (r.cx, r.cy) for r in got}
        for r in got:
            mine = (r.x - r.cx) ** 2 + (r.y - r.cy) ** 2
            assert mine <= min((r.x - x) ** 2 + (r.y - y) ** 2 for (side, _), (x, y) in centres.items() if side == r.side) + 1e-9
        for key, centre in centres.items():
            own = np.array([(r.x, r.y, r.w) for r in got if (r.side, r.cluster) == key])
            assert centre == pytest.approx(np.average(own[:, :2], axis=0, weights=own[:, 2]), abs=1e-5)


def test_kmeans_tells_when_it_does_not_converge(spark):
    df = spark.createDataFrame([(i, float(i * i % 37), float(i % 7), 1.0) for i in range(60)],
                               "LocationID int, x double, y double, w double")
    with pytest.raises(RuntimeError, match="still move"):
        kmeans(df, k=6, x="x", y="y", weight="w", n_init=2, max_iter=1)


def test_empty_clusters_move_to_different_positions(spark):
    rows = spark.createDataFrame([("", 0, i, float(i), 0.0, 1.0) for i in range(5)],
                                 "__g string, __r int, __id int, __x double, __y double, __w double")
    centres = {("", 0): [(0.0, 0.0)] * 3}
    found, _ = _lloyd(rows, centres, max_iter=20, tol=1e-12)
    assert len(set(found[("", 0)])) == 3
