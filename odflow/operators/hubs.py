"""Time-of-day hubs: members, centres, strength and the routes leaving them.

A hub assignment is a table (time_period, PULocationID, total_pickups,
cluster_id, latitude, longitude) -- one row per located pickup zone active in
a period, whichever clustering produced it.  A hub's centre is the unweighted
mean position of its member zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.calendar import TIME_PERIOD_NAMES
from odflow.session import broadcast_checked

HUB_KEY = ("time_period", "cluster_id")


def hub_centers(assignments: DataFrame) -> DataFrame:
    """Centre of every (time_period, cluster_id): mean member latitude and longitude."""
    return (assignments.groupBy(*HUB_KEY)
            .agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon")))


def hub_members(assignments: DataFrame) -> DataFrame:
    """Each member zone with its hub's centre.

    The centre comes from a window over the hub instead of a join back, so the
    members are shuffled once.
    """
    w = Window.partitionBy(*HUB_KEY)
    return assignments.select(
        "time_period", "PULocationID", F.col("total_pickups").cast("long").alias("total_pickups"),
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.avg("latitude").over(w).alias("center_lat"),
        F.avg("longitude").over(w).alias("center_lon"),
    )


def sorted_hub_members(members: DataFrame) -> DataFrame:
    """Members in stored order: period, hub, pickups descending, zone."""
    return members.orderBy(F.col("time_period").asc(), F.col("cluster_id").asc(),
                           F.col("total_pickups").desc(), F.col("PULocationID").asc())


def hub_strength(members: DataFrame) -> DataFrame:
    """Pickups per (time_period, cluster_id) with the hub centre."""
    return (members.groupBy(*HUB_KEY)
            .agg(F.sum("total_pickups").cast("long").alias("total_pickups"),
                 F.first("center_lat").alias("center_lat"),
                 F.first("center_lon").alias("center_lon"))
            .select("time_period", "cluster_id", "total_pickups", "center_lat", "center_lon"))


def _member_keys(members: DataFrame) -> DataFrame:
    return broadcast_checked(
        members.select("time_period", F.col("PULocationID").alias("__zone"), "cluster_id").distinct())


def assign_hubs(cube: DataFrame, members: DataFrame) -> DataFrame:
    """Give each cube row its pickup zone's hub in that period; unmatched rows drop.

    The member table has at most one row per period and zone, so it is
    broadcast and the cube is never shuffled for this join.
    """
    keys = _member_keys(members)
    return (cube.join(keys, (cube["time_period"] == keys["time_period"])
                      & (cube["PULocationID"] == keys["__zone"]), "inner")
            .drop(keys["time_period"]).drop("__zone"))


def hub_routes(cube: DataFrame, members: DataFrame) -> DataFrame:
    """Trips per (time_period, cluster_id, DOLocationID) as num_trips."""
    return (assign_hubs(cube, members)
            .groupBy("time_period", "cluster_id", "DOLocationID")
            .agg(F.sum("count").cast("long").alias("num_trips")))


def unassigned_demand(cube: DataFrame, members: DataFrame) -> DataFrame:
    """Cube rows and trips whose (period, pickup zone) has no hub: one row."""
    keys = _member_keys(members).select("time_period", "__zone")
    lost = cube.join(keys, (cube["time_period"] == keys["time_period"])
                     & (cube["PULocationID"] == keys["__zone"]), "left_anti")
    return lost.agg(F.count(F.lit(1)).cast("long").alias("cube_rows"),
                    F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("trips"))


def _pairs_of(n: F.Column) -> F.Column:
    return n * (n - 1) / 2


def hub_stability(members: DataFrame, periods=TIME_PERIOD_NAMES) -> DataFrame:
    """How much the hubs of each period agree with those of the next one.

    Hubs are fitted per period, so hub 3 at lunch and hub 3 in the afternoon
    are the same place only if the two clusterings agree.  For every pair of
    consecutive periods (``periods`` in daily order, the last followed by
    the first), over the zones active in both, this gives the adjusted Rand
    index of the two assignments (Hubert and Arabie, 1985), the mean Jaccard
    overlap of each zone's hub members in the two periods, and the share of
    zones that keep their hub number.

    Everything comes from the contingency table of (hub before, hub after)
    zone counts, so no pair of zones is ever formed; the tables are bounded
    by periods x hubs^2.
    """
    names = list(periods)
    follow = F.create_map(*[x for i, p in enumerate(names)
                            for x in (F.lit(p), F.lit(names[(i + 1) % len(names)]))])
    m = members.select("time_period", "PULocationID", "cluster_id").distinct()
    before = m.select(F.col("time_period").alias("from_period"), "PULocationID",
                      F.col("cluster_id").alias("from_hub"),
                      follow[F.col("time_period")].alias("to_period"))
    after = m.select(F.col("time_period").alias("to_period"), "PULocationID",
                     F.col("cluster_id").alias("to_hub"))
    pair = ["from_period", "to_period"]
    cells = (before.where(F.col("to_period").isNotNull())
             .join(after, ["to_period", "PULocationID"])
             .groupBy(*pair, "from_hub", "to_hub").agg(F.count(F.lit(1)).alias("n")))
    rows = cells.groupBy(*pair, "from_hub").agg(F.sum("n").alias("a"))
    cols = cells.groupBy(*pair, "to_hub").agg(F.sum("n").alias("b"))
    per_pair = (cells.join(rows, [*pair, "from_hub"]).join(cols, [*pair, "to_hub"])
                .groupBy(*pair)
                .agg(F.sum("n").alias("zones"),
                     F.sum(_pairs_of(F.col("n"))).alias("index"),
                     F.sum(F.col("n") * F.col("n") / (F.col("a") + F.col("b") - F.col("n")))
                     .alias("jaccard_sum"),
                     F.sum(F.when(F.col("from_hub") == F.col("to_hub"), F.col("n")).otherwise(0))
                     .alias("same_hub")))
    sa = rows.groupBy(*pair).agg(F.sum(_pairs_of(F.col("a"))).alias("sa"))
    sb = cols.groupBy(*pair).agg(F.sum(_pairs_of(F.col("b"))).alias("sb"))
    t = per_pair.join(sa, pair).join(sb, pair)
    # A single shared zone makes no pair: the two periods agree trivially.
    expected = F.coalesce(F.try_divide(F.col("sa") * F.col("sb"), _pairs_of(F.col("zones"))), F.lit(0.0))
    best = (F.col("sa") + F.col("sb")) / 2
    # Identical trivial partitions (all in one hub, or every zone alone)
    # agree perfectly; the formula is 0/0 there.
    ari = F.when(best == expected, F.lit(1.0)).otherwise(
        F.try_divide(F.col("index") - expected, best - expected))
    order = F.create_map(*[x for i, p in enumerate(names) for x in (F.lit(p), F.lit(i))])
    return (t.select(*pair, F.col("zones").cast("long").alias("zones"),
                     ari.alias("adjusted_rand_index"),
                     (F.col("jaccard_sum") / F.col("zones")).alias("mean_jaccard"),
                     (F.col("same_hub") / F.col("zones")).alias("same_hub_share"))
            .orderBy(order[F.col("from_period")]))


# Zones times periods stay far below this.
MATCHED_ROWS = 1_000_000


def match_hubs(members: DataFrame, names=TIME_PERIOD_NAMES) -> DataFrame:
    """Number the hubs alike in all periods: (time_period, cluster_id, hub, hub_zones).

    Hub numbers of a fit mean nothing outside their period.  Going through the
    day, the pair of hubs from neighbouring periods that shares most zones gets
    one number, then the next such pair, and hubs left over get new numbers;
    the lowest zone breaks ties.  The member table has at most one row per
    period and zone, so it is matched where the job starts; a table of more
    than ``MATCHED_ROWS`` is an error.
    """
    zones: dict[str, dict[int, set[int]]] = {}
    found = members.select("time_period", "cluster_id", "PULocationID").distinct().limit(MATCHED_ROWS + 1).collect()
    if len(found) > MATCHED_ROWS:
        raise ValueError(f"more than {MATCHED_ROWS} hub members to match")
    for r in found:
        zones.setdefault(r.time_period, {}).setdefault(r.cluster_id, set()).add(r.PULocationID)
    rows, before, unused = [], {}, 0
    for period in (n for n in names if n in zones):
        here = zones[period]
        pairs = sorted((-len(old & new), min(old), min(new), hub, cluster)
                       for hub, old in before.items() for cluster, new in here.items() if old & new)
        number: dict[int, int] = {}
        for *_, hub, cluster in pairs:
            if cluster not in number and hub not in number.values():
                number[cluster] = hub
        for cluster in sorted(here.keys() - number.keys(), key=lambda c: min(here[c])):
            number[cluster] = unused
            unused += 1
        before = {number[c]: found for c, found in here.items()}
        rows += [(period, c, number[c], sorted(found)) for c, found in here.items()]
    return members.sparkSession.createDataFrame(rows, "time_period string, cluster_id int, hub int, hub_zones array<int>")
