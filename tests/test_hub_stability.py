import itertools
import random

import pytest

from odflow.operators.hubs import hub_stability, match_hubs

MEMBER_SCHEMA = "time_period string, PULocationID int, cluster_id int"
PERIODS = ("a", "b", "c")


def brute(members, periods=PERIODS):
    """Pair-counting definitions over every pair of zones."""
    hub = {(p, z): h for p, z, h in members}
    out = {}
    for i, p in enumerate(periods):
        q = periods[(i + 1) % len(periods)]
        zones = sorted(z for (pp, z) in hub if pp == p and (q, z) in hub)
        if not zones:
            continue
        n = len(zones)
        both = same_a = same_b = 0
        for x, y in itertools.combinations(zones, 2):
            sa, sb = hub[(p, x)] == hub[(p, y)], hub[(q, x)] == hub[(q, y)]
            both += sa and sb
            same_a += sa
            same_b += sb
        pairs = n * (n - 1) / 2
        expected = same_a * same_b / pairs if pairs else 0.0
        best = (same_a + same_b) / 2
        ari = 1.0 if best == expected else (both - expected) / (best - expected)
        jac = []
        for z in zones:
            mates_a = {y for y in zones if hub[(p, y)] == hub[(p, z)]}
            mates_b = {y for y in zones if hub[(q, y)] == hub[(q, z)]}
            jac.append(len(mates_a & mates_b) / len(mates_a | mates_b))
        same = sum(hub[(p, z)] == hub[(q, z)] for z in zones) / n
        out[(p, q)] = (n, ari, sum(jac) / n, same)
    return out


def check(spark, members):
    df = spark.createDataFrame(members, MEMBER_SCHEMA)
    got = {(r["from_period"], r["to_period"]):
           (r["zones"], r["adjusted_rand_index"], r["mean_jaccard"], r["same_hub_share"])
           for r in hub_stability(df, PERIODS).collect()}
    want = brute(members)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == v[0]
        assert got[k][1:] == pytest.approx(v[1:], abs=1e-12)


def test_identical_and_relabelled_hubs_agree_fully(spark):
    base = [(z, z % 3) for z in range(1, 13)]
    members = ([("a", z, h) for z, h in base] + [("b", z, (h + 1) % 3) for z, h in base]
               + [("c", z, h) for z, h in base])
    check(spark, members)
    rows = {(r["from_period"], r["to_period"]): r
            for r in hub_stability(spark.createDataFrame(members, MEMBER_SCHEMA), PERIODS).collect()}
    assert rows[("a", "b")]["adjusted_rand_index"] == pytest.approx(1.0)
    assert rows[("a", "b")]["same_hub_share"] == 0.0
    assert rows[("c", "a")]["same_hub_share"] == 1.0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_hubs_match_pair_counting(spark, seed):
    rnd = random.Random(seed)
    members = []
    for p in PERIODS:
        # Zones drop in and out of periods; a zone may sit alone in a hub.
        for z in rnd.sample(range(1, 40), 30):
            members.append((p, z, rnd.randint(0, 4)))
    check(spark, members)


def test_trivial_partitions_count_as_agreeing(spark):
    members = [(p, z, 0) for p in PERIODS for z in (1, 2, 3)]
    check(spark, members)


def test_matched_hubs_ignore_how_a_period_numbers_them(spark):
    schema = "time_period string, PULocationID int, cluster_id int"
    rows = [("morning_rush", z, z // 5) for z in range(1, 15)] + [("lunch", z, (z + 1) // 5) for z in range(1, 18)]
    again = [(p, z, 9 - c if p == "lunch" else c) for p, z, c in rows]
    found, renumbered = ({(r.time_period, r.hub): r.hub_zones for r in match_hubs(spark.createDataFrame(x, schema)).collect()}
                         for x in (rows, again))
    assert found == renumbered
    assert found["morning_rush", 0] == [1, 2, 3, 4] and found["lunch", 0] == [1, 2, 3]
    assert found["lunch", 2] == [9, 10, 11, 12, 13] and found["lunch", 3] == [14, 15, 16, 17]
