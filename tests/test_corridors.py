import pytest

from odflow.functions.calendar import TIME_PERIOD_NAMES
from odflow.operators.corridors import (corridor_profile, corridor_stats, ranked_routes,
                                        top_corridors, variable_corridors,
                                        variable_corridors_by_share)

ROUTE_SCHEMA = "time_period string, cluster_id int, DOLocationID int, num_trips long"

# Volumes of one corridor over the seven periods, with the expected outcome in
# the default mode and with idle periods skipped: (kept, ratio) or None.
CASES = [
    ([6000] + [2000] * 6, (True, 3.0), (True, 3.0)),
    ([5000] + [1000] * 6, (True, 5.0), (True, 5.0)),
    ([4999] + [1000] * 6, None, None),
    ([5999] + [2000] * 6, None, None),
    ([9000, 1000] + [0] * 5, None, (True, 9.0)),
    ([9000] + [0] * 6, None, None),
]


def routes_for(spark, volumes_by_dest):
    rows = []
    for dest, vols in volumes_by_dest.items():
        rows += [(p, 1, dest, v) for p, v in zip(TIME_PERIOD_NAMES, vols) if v > 0]
    return spark.createDataFrame(rows, ROUTE_SCHEMA)


def test_thresholds_in_both_modes(spark):
    routes = routes_for(spark, {i: c[0] for i, c in enumerate(CASES)})
    for mode, idx in ((True, 1), (False, 2)):
        got = {r["DOLocationID"]: r["volume_ratio"]
               for r in variable_corridors(corridor_stats(routes, require_all_periods=mode)).collect()}
        want = {i: c[idx][1] for i, c in enumerate(CASES) if c[idx]}
        assert got == pytest.approx(want)


def test_idle_periods_void_the_ratio_only_when_the_period_exists(spark):
    alone = routes_for(spark, {1: [9000, 1000] + [0] * 5})
    got = variable_corridors(corridor_stats(alone)).collect()
    assert [r["volume_ratio"] for r in got] == [9.0]
    stats = corridor_stats(routes_for(spark, {1: [9000, 1000] + [0] * 5, 2: [1] * 7})).collect()
    row = [r for r in stats if r["DOLocationID"] == 1][0]
    assert row["min_nonzero_volume"] is None and row["volume_ratio"] is None
    assert row["periods_with_flow"] == 2 and row["max_volume"] == 9000 and row["night"] == 0


def test_dense_rank_then_threshold(spark):
    routes = spark.createDataFrame([("lunch", 1, d, v) for d, v in ((1, 9000), (2, 9000), (3, 5000), (4, 4999))],
                                   ROUTE_SCHEMA)
    centres = spark.createDataFrame([("lunch", 1, 40.7, -73.9)],
                                    "time_period string, cluster_id int, center_lat double, center_lon double")
    got = {r["DOLocationID"]: (r["rank"], r["origin_cluster"], r["center_lat"])
           for r in ranked_routes(routes, centres).collect()}
    assert got == {1: (1, 1, 40.7), 2: (1, 1, 40.7), 3: (2, 1, 40.7)}


def test_top_corridors_ties_and_profile(spark):
    routes = routes_for(spark, {5: [6000] + [2000] * 6, 3: [6000] + [2000] * 6, 9: [10000] + [2000] * 6})
    v = variable_corridors(corridor_stats(routes))
    top = [(r["rank"], r["DOLocationID"]) for r in top_corridors(v, n=5).collect()]
    assert top == [(1, 9), (2, 3), (3, 5)]
    prof = [(r["position"], r["time_period"], r["volume"]) for r in corridor_profile(v, 1, 9).collect()]
    assert prof[0] == (1, "morning_rush", 10000)
    assert [p for _, p, _ in prof[1:]] == sorted(TIME_PERIOD_NAMES[1:])
    assert corridor_profile(v, 1, 77).count() == 0


def test_peak_threshold_scales_with_all_trips(spark):
    vols = {1: [60] + [20] * 6, 2: [59] + [10] * 6, 3: [40] + [20] * 6, 4: [90] + [50] * 6}
    routes = routes_for(spark, vols)
    total = sum(sum(v) for v in vols.values())
    stats = corridor_stats(routes)
    for share in (0.0, 0.05, 0.1, 0.2):
        threshold = -(-total * share // 1)
        got = {r["DOLocationID"]: r["peak_threshold"]
               for r in variable_corridors_by_share(stats, peak_share=share).collect()}
        want = {d for d, v in vols.items()
                if max(v) / min(x for x in v if x) >= 3.0 and max(v) >= threshold}
        assert set(got) == want
        assert all(t == threshold for t in got.values())
    with pytest.raises(ValueError):
        variable_corridors_by_share(stats, peak_share=1.5)
