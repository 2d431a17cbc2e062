"""Distributed clustering of weighted points: z-scores, k-means and DBSCAN.

Points are rows (group, id, x, y, weight).  Every algorithm here runs as
Spark jobs over the point table; only cluster centres and seeding candidates
(at most groups x restarts x (1 + 2 x 2k) small rows) ever reach the driver,
so the point table can be of any size.

* ``standardize`` -- z-scores per axis with the population deviation, per
  group, scale 1 for a constant axis.
* ``kmeans``      -- weighted Lloyd iterations with k-means|| seeding
  (Bahmani et al., 2012), for all groups and restarts at once: a few
  oversampling rounds over the point table, then k-means++ (Arthur and
  Vassilvitskii, 2007) over the small candidate set.  Random numbers are
  hashes of (seed, restart, step, id), so a fit is deterministic and two
  groups holding the same points get the same clusters.
* ``dbscan``      -- density clustering (Ester et al., 1996) on a grid of
  cells of side eps / sqrt(2), with identical positions collapsed: a cell
  with min_samples points is all core, only points of sparser cells probe
  their neighbours, and connected components of core points come from
  min-label propagation with pointer jumping, checkpointing every round.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.session import DEFAULT_BROADCAST_ROWS, broadcast_checked, cut_lineage, sized_partitions

GROUP = "__g"


def _group_col(cols: Sequence[str]) -> F.Column:
    if not cols:
        return F.lit("").alias(GROUP)
    if len(cols) == 1:
        return F.col(cols[0]).cast("string").alias(GROUP)
    return F.to_json(F.struct(*cols)).alias(GROUP)


def standardize(points: DataFrame, cols: Sequence[str] = ("latitude", "longitude"),
                by: Sequence[str] = (), out: Sequence[str] = ("z_lat", "z_lon"),
                max_groups: int | None = None) -> DataFrame:
    """Add z-scores of ``cols`` per group of ``by`` (or globally).

    Unweighted mean and population deviation; an axis with deviation 0 (or a
    single point) uses scale 1.  The means and scales are kept as
    ``<col>_mean`` and ``<col>_scale`` so centres can be mapped back.  The
    statistics are one row per group, broadcast back on the group key so the
    points are never shuffled by group (a large group would land in one
    task).  ``max_groups`` is the number of groups when the caller's columns
    fix it (two sides, seven periods); without it, and with ``by`` given,
    the statistics are counted before they are broadcast, at the cost of one
    more pass over ``points``.
    """
    keyed = points.withColumn(GROUP, _group_col(by))
    aggs = []
    for c in cols:
        sd = F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"{c}_mean"),
                 F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias(f"{c}_scale")]
    stats = keyed.groupBy(GROUP).agg(*aggs)
    if not by or (max_groups is not None and max_groups <= DEFAULT_BROADCAST_ROWS):
        stats = F.broadcast(stats)
    else:
        stats = broadcast_checked(stats)
    joined = keyed.join(stats, GROUP, "inner")
    for c, o in zip(cols, out):
        joined = joined.withColumn(o, (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_scale"))
    return joined.drop(GROUP)


# ---------------------------------------------------------------------------
# k-means
# ---------------------------------------------------------------------------

def _uniform(seed: int, restart: F.Column, step: int, ident: F.Column) -> F.Column:
    """A deterministic uniform number in (0, 1) from a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), restart, F.lit(step), ident)
    bits = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") + 0.5) / float(1 << 53)


Centres = dict[tuple[str, int], list[tuple[float, float]]]


def _centres_col(centres: Centres) -> F.Column:
    """The row's centres, array<array<double>> indexed by label, or null.

    The centres travel inside the plan as one JSON literal that Catalyst folds
    into a constant map keyed by group and restart, so a round needs no join
    and no broadcast stage.
    """
    by_group: dict[str, dict[str, list[list[float]]]] = {}
    for (g, r), cs in centres.items():
        by_group.setdefault(g, {})[str(r)] = [[float(cx), float(cy)] for cx, cy in cs]
    table = F.from_json(F.lit(json.dumps(by_group)),
                        "map<string,map<string,array<array<double>>>>")
    return F.element_at(F.element_at(table, F.col(GROUP)), F.col("__r").cast("string"))


def _nearest(cents: F.Column) -> F.Column:
    """struct(d, l) of the nearest centre; ties go to the lower label."""
    return F.array_min(F.transform(cents, lambda c, i: F.struct(
        ((F.col("__x") - c[0]) * (F.col("__x") - c[0])
         + (F.col("__y") - c[1]) * (F.col("__y") - c[1])).alias("d"),
        i.alias("l"))))


def _with_nearest(pr: DataFrame, centres: Centres, near: F.Column | None = None) -> DataFrame:
    """Rows with their centres (``__c``) and nearest centre (``__n``).

    ``near`` is ``_nearest(F.col("__c"))`` built once by the caller: it does
    not depend on the centres, and building the higher-order expression
    costs as much as a small job, so iterative callers reuse it every round.
    """
    near = _nearest(F.col("__c")) if near is None else near
    return (pr.withColumn("__c", _centres_col(centres)).where(F.col("__c").isNotNull())
            .withColumn("__n", near))


def _draw_by_weight(df: DataFrame, prob: F.Column, u: F.Column, n: int,
                    keep_zero: bool = False) -> list:
    """Up to ``n`` rows per (group, restart), drawn without replacement with
    probability proportional to ``prob`` (Efraimidis and Spirakis, 2006).

    Each row gets the key ln(u) / prob and the ``n`` largest keys win.  Rows
    with zero probability never win, unless ``keep_zero`` lets them fill the
    draw after all others (so a group of zero weights still yields a point).
    The rank filter is planned as a partial top-n inside every task before
    the shuffle, so a group of any size sends at most ``n`` rows per task.
    """
    key = F.when(prob > 0, F.log(u) / prob)
    if keep_zero:
        key = F.coalesce(key, F.lit(-math.inf))
    w = Window.partitionBy(GROUP, "__r").orderBy(F.col("__key").desc(), F.col("__id").asc())
    return (df.withColumn("__key", key).where(F.col("__key").isNotNull())
            .withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") <= n)
            .select(GROUP, "__r", "__x", "__y")
            .collect())


def _local_kmeanspp(pos: np.ndarray, wt: np.ndarray, k: int, rng: np.random.Generator,
                    iters: int = 30) -> list[tuple[float, float]]:
    """Weighted k-means++ and a few Lloyd rounds over a small candidate set.

    ``pos`` is an (m, 2) array of candidate positions and ``wt`` their weights.
    With fewer than k distinct candidates the remaining centres repeat the
    last one; the distributed rounds then move such empty clusters.
    """
    m = len(pos)
    p = wt / wt.sum() if wt.sum() > 0 else np.full(m, 1.0 / m)
    centres = [pos[rng.choice(m, p=p)]]
    d2 = ((pos - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k:
        mass = wt * d2
        if mass.sum() <= 0:
            centres.append(centres[-1])
            continue
        c = pos[rng.choice(m, p=mass / mass.sum())]
        centres.append(c)
        d2 = np.minimum(d2, ((pos - c) ** 2).sum(axis=1))
    cs = np.array(centres, dtype=float)
    for _ in range(iters):
        lab = ((pos[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        moved = cs.copy()
        for j in range(k):
            mine = lab == j
            if wt[mine].sum() > 0:
                moved[j] = (pos[mine] * wt[mine, None]).sum(axis=0) / wt[mine].sum()
        if np.array_equal(moved, cs):
            break
        cs = moved
    return [(float(a), float(b)) for a, b in cs]


def _kmeans_parallel(pr: DataFrame, ks: dict[str, int], seed: int, rounds: int = 2,
                     oversample: float = 2.0, near: F.Column | None = None) -> Centres:
    """k-means|| seeding (Bahmani et al., 2012) for every (group, restart).

    One point is drawn by weight, then each of ``rounds`` rounds adds
    ``oversample * k`` points drawn by weight x D^2 from the candidates so far.
    Each candidate is weighted by the points nearest to it, and weighted
    k-means++ with a few local Lloyd rounds reduces the candidates to k
    centres.  Only candidates (groups x restarts x (1 + rounds x l) rows)
    reach the driver, and the whole seeding costs ``rounds + 2`` jobs
    whatever k is.
    """
    def take(rows, into):
        for row in rows:
            into.setdefault((row[GROUP], int(row["__r"])), []).append((row["__x"], row["__y"]))

    cands: Centres = {}
    take(_draw_by_weight(pr, F.col("__w"), _uniform(seed, F.col("__r"), 0, F.col("__id")), 1,
                         keep_zero=True), cands)
    n_draw = int(math.ceil(oversample * max(ks.values())))
    for step in range(1, rounds + 1):
        assigned = _with_nearest(pr, cands, near)
        take(_draw_by_weight(assigned, F.col("__w") * F.col("__n.d"),
                             _uniform(seed, F.col("__r"), step, F.col("__id")), n_draw), cands)
    # Candidates in a fixed order (by position), so exact ties in distance
    # resolve the same way in every run and in every group holding the same
    # points.
    cands = {key: sorted(cs) for key, cs in cands.items()}
    weights = (_with_nearest(pr, cands, near)
               .groupBy(GROUP, "__r", F.col("__n.l").alias("l"))
               .agg(F.sum("__w").alias("w"))
               .collect())
    mass: dict[tuple[str, int], dict[int, float]] = {}
    for row in weights:
        mass.setdefault((row[GROUP], int(row["__r"])), {})[int(row["l"])] = float(row["w"])
    chosen: Centres = {}
    for key, cs in cands.items():
        wt = np.array([mass.get(key, {}).get(i, 0.0) for i in range(len(cs))])
        # A generator seeded by (seed, restart) only: equal point sets give
        # equal centres in every group.
        rng = np.random.default_rng([seed, key[1]])
        chosen[key] = _local_kmeanspp(np.array(cs, dtype=float), wt, ks[key[0]], rng)
    return chosen


# A group is summed up by at most this many weighted points, one per cell of a grid.
SUMMARY_POINTS = 250_000


def _settled_on_summary(points: DataFrame, bounds: DataFrame, centres: Centres, max_iter: int) -> Centres:
    """Centres after Lloyd rounds over a summary of each group, all of them in one job.

    ``bounds`` has the corners of each group.  Where no two positions share a
    cell of the grid the summary is the group itself, so the rounds over all
    points that follow only confirm the result.
    """
    cells = int(math.sqrt(SUMMARY_POINTS))

    def cell(at: str) -> Column:
        low, high = F.col(f"{at}_low"), F.col(f"{at}_high")
        return F.coalesce(F.floor(F.try_divide(F.col(f"__{at}") - low, high - low) * (cells - 1)), F.lit(0)).alias(f"{at}_cell")

    summary = (points.join(F.broadcast(bounds), GROUP)  # one row per group
               .groupBy(GROUP, cell("x"), cell("y"))
               .agg(F.sum("__w").alias("w"), *(
                   F.coalesce(F.try_divide(F.sum(F.col("__w") * F.col(f"__{at}")), F.sum("__w")), F.avg(f"__{at}")).alias(at) for at in ("x", "y")))
               .withColumn("__r", F.explode(F.array(*map(F.lit, sorted({r for _, r in centres}))))))

    def rounds(table: pa.Table) -> pa.Table:
        group, restart = table[GROUP][0].as_py(), table["__r"][0].as_py()
        now = np.array(centres[group, restart], dtype=float)
        places, weights = np.stack([table["x"].to_numpy(), table["y"].to_numpy()], axis=1), table["w"].to_numpy()
        for _ in range(max_iter):
            label = ((places[:, None] - now) ** 2).sum(axis=2).argmin(axis=1)
            mass, *moments = (np.bincount(label, weights * side, len(now)) for side in (1, places[:, 0], places[:, 1]))
            moved = np.where(mass[:, None] > 0, np.stack(moments, axis=1) / np.maximum(mass, 1e-300)[:, None], now)
            if np.array_equal(moved, now):
                break
            now = moved
        return pa.table({GROUP: [group], "__r": pa.array([restart], pa.int32()), "at": [now.tolist()]})

    found = summary.groupBy(GROUP, "__r").applyInArrow(rounds, f"{GROUP} string, __r int, at array<array<double>>")
    return {(group, restart): [tuple(centre) for centre in at] for group, restart, at in found.collect()}


def _lloyd(pr: DataFrame, centres: Centres, max_iter: int, tol: float,
           near: F.Column | None = None):
    """Weighted Lloyd rounds until no centre moves more than ``tol`` (squared).

    ``pr`` holds every point once per restart; only the restarts named in
    ``centres`` take part, and each (group, restart) stops on its own once
    its centres hold still.  Returns the centres and, per (group, restart),
    the weighted cost of its last assignment; raises an error if some centres
    still move after ``max_iter`` rounds.
    """
    cost: dict[tuple[str, int], float] = {}
    near = _nearest(F.col("__c")) if near is None else near
    keys = [F.col(GROUP), F.col("__r"), F.col("__n.l").alias("l")]
    sums_of = [F.sum(F.col("__w") * F.col("__x")).alias("sx"),
               F.sum(F.col("__w") * F.col("__y")).alias("sy"),
               F.sum("__w").alias("sw"),
               F.sum(F.col("__w") * F.col("__n.d")).alias("cost")]
    # A (group, restart) whose centres stopped moving would recompute the
    # same centres every round, so it leaves the rounds: its rows are dropped
    # right after the centre lookup, before any distance is computed.
    done: Centres = {}
    active = dict(centres)
    for _ in range(max_iter):
        if not active:
            break
        assigned = _with_nearest(pr, active, near)
        sums = assigned.groupBy(*keys).agg(*sums_of).collect()
        new = {key: list(cs) for key, cs in active.items()}
        seen: dict[tuple[str, int], set[int]] = {key: set() for key in active}
        for key in active:
            cost[key] = 0.0
        for row in sums:
            key = (row[GROUP], int(row["__r"]))
            seen[key].add(int(row["l"]))
            cost[key] += row["cost"]
            if row["sw"] and row["sw"] > 0:
                new[key][int(row["l"])] = (row["sx"] / row["sw"], row["sy"] / row["sw"])
        empties = {key: [i for i in range(len(cs)) if i not in seen[key]]
                   for key, cs in new.items()}
        empties = {k: v for k, v in empties.items() if v}
        if empties:
            new = _reseed_empty(assigned, new, empties)
        moving: Centres = {}
        for key, cs in new.items():
            shift = max((cx - ox) ** 2 + (cy - oy) ** 2
                        for (cx, cy), (ox, oy) in zip(cs, active[key]))
            if shift <= tol and key not in empties:
                done[key] = cs
            else:
                moving[key] = cs
        active = moving
    if active:
        raise RuntimeError(f"k-means centres still move after {max_iter} rounds")
    return done, cost


def _reseed_empty(assigned: DataFrame, centres: Centres, empties) -> Centres:
    """Move each empty cluster to a position of its own, the costliest ones first."""
    costliest = Window.partitionBy(GROUP, "__r").orderBy(F.desc("cost"), F.desc("d"), "__x", "__y")
    far = (assigned.groupBy(GROUP, "__r", "__x", "__y")
           .agg(F.sum(F.col("__n.d") * F.col("__w")).alias("cost"), F.max("__n.d").alias("d"))
           .withColumn("rank", F.row_number().over(costliest))
           .where(F.col("rank") <= max(map(len, empties.values())))
           .collect())
    for row in far:
        key = (row[GROUP], int(row["__r"]))
        if row["rank"] <= len(empties.get(key, [])):
            centres[key][empties[key][row["rank"] - 1]] = (row["__x"], row["__y"])
    return centres


def kmeans(points: DataFrame, k: int | str = 15, x: str = "z_lat", y: str = "z_lon",
           weight: str | None = None, id_col: str = "LocationID", by: Sequence[str] = (),
           seed: int = 42, n_init: int = 10, max_iter: int = 300, tol: float = 1e-12) -> DataFrame:
    """Weighted k-means per group; returns the points with ``cluster`` and centre (cx, cy).

    ``k`` is a number or the name of a per-group column; each group uses
    max(2, min(k, n)) clusters, but no more than it has distinct positions,
    and needs at least two points.  All groups and
    ``n_init`` restarts are fitted together; each group keeps the restart with
    the lowest weighted within-cluster sum of squares.  Clusters are numbered
    by centre (x, then y), and a final round of assignments runs under that
    numbering so ties go to the lower number.
    """
    kcol = F.col(k) if isinstance(k, str) else F.lit(int(k))
    base = points.select("*", _group_col(by),
                         F.col(id_col).alias("__id"), F.col(x).alias("__x"), F.col(y).alias("__y"),
                         (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("__w"),
                         kcol.alias("__kreq"))
    sizes = (base.groupBy(GROUP, "__x", "__y").agg(F.count(F.lit(1)).alias("n"), F.max("__kreq").alias("k"))
             .groupBy(GROUP).agg(F.sum("n").alias("__n_pts"), F.max("k").alias("__kmax"), F.count(F.lit(1)).alias("__places"),
                                 *(edge(f"__{at}").alias(f"{at}_{name}") for at in ("x", "y") for name, edge in (("low", F.min), ("high", F.max)))))
    sizes = cut_lineage(sizes)
    # One row per group (bounded by the number of groups): the driver learns
    # each group's k, and fails early on a group too small to split.
    ks: dict[str, int] = {}
    size_rows = sizes.collect()
    for row in size_rows:
        if row["__n_pts"] < 2:
            raise ValueError("k-means needs at least two points in every group")
        ks[row[GROUP]] = min(max(2, int(row["__kmax"])), int(row["__places"]))
    if not ks:
        return points.limit(0).withColumn("cluster", F.lit(None).cast("int")) \
            .withColumn("cx", F.lit(None).cast("double")).withColumn("cy", F.lit(None).cast("double"))
    n_points = sum(int(r["__n_pts"]) for r in size_rows)
    pts = cut_lineage(sized_partitions(base, n_points))
    restarts = F.explode(F.sequence(F.lit(0), F.lit(n_init - 1))).alias("__r")
    # Every point once per restart, stored once, so each round is a single
    # map-side aggregation over it.
    pr = cut_lineage(sized_partitions(pts.select(GROUP, "__id", "__x", "__y", "__w", restarts),
                                      n_points * n_init))
    near = _nearest(F.col("__c"))
    centres = _kmeans_parallel(pr, ks, seed, near=near)
    centres = _settled_on_summary(pts, sizes, centres, max_iter)
    centres, cost = _lloyd(pr, centres, max_iter, tol, near)
    best: dict[str, tuple[float, int]] = {}
    for (g, r), c in cost.items():
        cand = (round(c, 9), r)
        if g not in best or cand < best[g]:
            best[g] = cand
    final = {(g, 0): sorted(centres[(g, r)]) for g, (_, r) in best.items()}
    final, _ = _lloyd(pr, final, max_iter, tol, near)
    final = {key: sorted(cs) for key, cs in final.items()}
    labelled = _with_nearest(pts.withColumn("__r", F.lit(0)), final, near)
    lab = F.col("__n.l")
    return (labelled.withColumn("cluster", lab.cast("int"))
            .withColumn("cx", F.element_at("__c", lab + 1)[0])
            .withColumn("cy", F.element_at("__c", lab + 1)[1])
            .drop(GROUP, "__id", "__x", "__y", "__w", "__kreq", "__r", "__c", "__n"))


def kmeans_counts(points: DataFrame, by: str = "time_period", k_max: int = 10,
                  min_points: int = 3, per_cluster: int = 4) -> DataFrame:
    """Points per group and the number of hubs each gets.

    Groups with fewer than ``min_points`` points are skipped; the rest get
    k = max(2, min(k_max, n // per_cluster)).
    """
    counts = points.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    k = F.greatest(F.lit(2), F.least(F.lit(k_max), F.floor(F.col("n") / per_cluster))).cast("int")
    return counts.where(F.col("n") >= min_points).withColumn("k", k)


# ---------------------------------------------------------------------------
# DBSCAN
# ---------------------------------------------------------------------------

def _components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Connected components: (node, label) with label = smallest node id in its component.

    Min-label propagation along edges followed by pointer jumping each round;
    every round is checkpointed so the plan stays short.
    """
    labels = cut_lineage(nodes.select(F.col("node"), F.col("node").alias("label")))
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    both = cut_lineage(both)
    for _ in range(max_rounds):
        via = (both.join(labels.withColumnRenamed("node", "src"), "src")
               .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl")))
        step = (labels.join(via, "node", "left")
                .select("node", F.col("label").alias("old"),
                        F.least("label", F.coalesce("nl", "label")).alias("label")))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        # The previous label rides along, so the change test below is a scan
        # of the stored round, not another join.
        jumped = cut_lineage(step.join(parent, "label", "left")
                             .select("node", "old",
                                     F.least("label", F.coalesce("pl", "label")).alias("label")))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if not changed:
            return labels
    raise RuntimeError("connected components did not converge")


# Parts of a crowded cell whose outer points are found apart, before those of the whole.
OUTER_PARTS = 32
# The sides of a cell: towards its right (1), left (-1) or neither, and up, down or neither.
SIDES = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) != (0, 0)]


def outer_points(points: DataFrame, side: float) -> DataFrame:
    """The points of each grid cell that can be nearest to a point beyond one of its sides.

    ``points`` have a cell (``cx``, ``cy``) of width ``side`` and a place in it;
    the result has one row per remaining point and side (``to_x``, ``to_y``).
    Beyond a corner, a point is out of question if another one lies further out
    in both directions.  Beyond an edge, it is if another one is nearer to both
    ends of the edge.  Distances that differ by rounding alone rule out nothing,
    so whether two cells have points within reach of each other stays exact.
    """
    x, y = F.col("__x") - F.col("cx") * side, F.col("__y") - F.col("cy") * side

    def ranks(i: int, j: int) -> tuple[Column, Column]:
        if i and j:
            return x * -i / side, y * -j / side
        ends = [(max(i, 0), 0), (max(i, 0), 1)] if i else [(0, max(j, 0)), (1, max(j, 0))]
        first, second = (((x / side - a) ** 2 + (y / side - b) ** 2) for a, b in ends)
        return first, second

    ranked = points.withColumn("__side", F.explode(F.array(*(
        F.struct(F.lit(i).alias("to_x"), F.lit(j).alias("to_y"), *(F.floor(r * 1e9).alias(n) for r, n in zip(ranks(i, j), ("r1", "r2"))))
        for i, j in SIDES)))).select("*", "__side.*").drop("__side")
    cell = [GROUP, "cx", "cy", "to_x", "to_y"]
    for key in ([*cell, F.pmod(F.xxhash64("rep"), F.lit(OUTER_PARTS))], cell):
        nearer = Window.partitionBy(*key).orderBy("r1").rangeBetween(Window.unboundedPreceding, -2)
        ranked = ranked.withColumn("__best", F.min("r2").over(nearer)).where("__best is null or __best > r2 - 2").drop("__best")
    return ranked.drop("r1", "r2")


def dbscan(points: DataFrame, eps: float = 0.08, min_samples: int = 10,
           x: str = "z_lat", y: str = "z_lon", id_col: str = "LocationID",
           by: Sequence[str] = ()) -> DataFrame:
    """Label points by density; noise points are left out.

    Neighbours are within distance <= eps, a point counting itself; core
    points have >= min_samples neighbours.  Clusters are connected core points
    plus border points in reach, numbered 0, 1, ... within each group by their
    smallest core id; a border point near several clusters takes the lowest
    number.  Returns the input columns plus ``cluster``.
    """
    base = points.select("*", _group_col(by), F.col(id_col).cast("long").alias("__id"),
                         F.col(x).alias("__x"), F.col(y).alias("__y"))
    base = cut_lineage(sized_partitions(base, points.count()))
    # Identical positions share every neighbour: keep one representative each.
    reps = (base.groupBy(GROUP, "__x", "__y")
            .agg(F.min("__id").alias("rep"), F.count(F.lit(1)).alias("mult")))
    side = eps / math.sqrt(2.0)
    reps = (reps.withColumn("cx", F.floor(F.col("__x") / side))
            .withColumn("cy", F.floor(F.col("__y") / side)))
    reps = cut_lineage(sized_partitions(reps, reps.count()))
    cell = [GROUP, "cx", "cy"]
    # A cell's diagonal is eps, so all points of one cell are neighbours:
    # in-cell neighbours are counted from the cell's total, never as pairs,
    # and every point of a cell holding min_samples points is core.
    in_cell = reps.groupBy(*cell).agg(F.sum("mult").alias("cell_mult"))
    reps = cut_lineage(reps.join(in_cell, cell)
                       .withColumn("dense", F.col("cell_mult") >= min_samples))
    # Pairs are only formed across cells, probing the 24 cells around each one.
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                     for i in range(-2, 3) for j in range(-2, 3) if (i, j) != (0, 0)])

    def probe(src: DataFrame, *more: str) -> DataFrame:
        return (src.select(*more, GROUP, F.col("rep").alias("a"), F.col("__x").alias("ax"),
                           F.col("__y").alias("ay"), F.explode(offs).alias("o"),
                           F.col("cx").alias("acx"), F.col("cy").alias("acy"))
                .select(*more, GROUP, "a", "ax", "ay", "acx", "acy",
                        (F.col("acx") + F.col("o.i")).alias("ncx"),
                        (F.col("acy") + F.col("o.j")).alias("ncy")))

    def targets(dst: DataFrame, *more: str) -> DataFrame:
        return dst.select(*more, GROUP, F.col("rep").alias("b"), F.col("__x").alias("bx"),
                          F.col("__y").alias("by_"), F.col("mult").alias("bm"),
                          F.col("dense").alias("b_dense"),
                          F.col("cx").alias("ncx"), F.col("cy").alias("ncy"))

    d2 = (F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by_")) ** 2
    # Points of sparse cells (fewer than min_samples each) probe every
    # neighbouring point: these pairs give their counts, their core links and
    # border assignments, and number under min_samples x 24 per probed point.
    sparse = reps.where(~F.col("dense"))
    pairs = (probe(sparse).join(targets(reps), [GROUP, "ncx", "ncy"])
             .where(d2 <= eps * eps)
             .select(GROUP, "a", "b", "bm", "b_dense"))
    pairs = cut_lineage(pairs)
    pairs = cut_lineage(sized_partitions(pairs, pairs.count()))
    across = pairs.groupBy(GROUP, "a").agg(F.sum("bm").alias("across"))
    counts = (sparse.join(across.withColumnRenamed("a", "rep"), [GROUP, "rep"], "left")
              .select(*cell, "rep", (F.col("cell_mult") + F.coalesce("across", F.lit(0))).alias("nbrs")))
    core = cut_lineage(counts.where(F.col("nbrs") >= min_samples).select(*cell, "rep")
                       .unionByName(reps.where(F.col("dense")).select(*cell, "rep"))
                       .withColumn("node", F.struct(GROUP, "rep")))
    # Node keys are (group, id) structs, so the smallest key of a component is
    # its smallest core id and groups never mix.
    sparse_edges = (pairs.join(core.select(GROUP, F.col("rep").alias("a")), [GROUP, "a"])
                    .join(core.select(GROUP, F.col("rep").alias("b")), [GROUP, "b"])
                    .select(F.struct(GROUP, F.least("a", "b").alias("rep")).alias("a"),
                            F.struct(GROUP, F.greatest("a", "b").alias("rep")).alias("b"))
                    .distinct())
    # Two neighbouring dense cells are one component as soon as any pair of
    # their points is within eps, and the nearest pair is one of outer points;
    # one edge per cell pair is kept.
    outer = cut_lineage(outer_points(reps.where(F.col("dense")), side))
    facing = [F.signum(F.col("acx") - F.col("ncx")) == F.col("to_x"), F.signum(F.col("acy") - F.col("ncy")) == F.col("to_y")]
    away = probe(outer, "to_x", "to_y").where((F.signum(F.col("ncx") - F.col("acx")) == F.col("to_x"))
                                              & (F.signum(F.col("ncy") - F.col("acy")) == F.col("to_y"))).drop("to_x", "to_y")
    dense_edges = (away.join(targets(outer, "to_x", "to_y"), [GROUP, "ncx", "ncy"])
                   .where(facing[0] & facing[1] & (d2 <= eps * eps))
                   .groupBy(GROUP, "acx", "acy", "ncx", "ncy")
                   .agg(F.min("a").alias("a"), F.min("b").alias("b"))
                   .select(F.struct(GROUP, F.col("a").alias("rep")).alias("a"),
                           F.struct(GROUP, F.col("b").alias("rep")).alias("b")))
    # Core points sharing a cell form a star around the cell's smallest one.
    hub = core.groupBy(*cell).agg(F.min("rep").alias("first"))
    cell_edges = (core.join(hub, cell).where(F.col("rep") != F.col("first"))
                  .select(F.struct(GROUP, F.col("first").alias("rep")).alias("a"),
                          F.struct(GROUP, F.col("rep").alias("rep")).alias("b")))
    comp = _components(sparse_edges.unionByName(dense_edges).unionByName(cell_edges),
                       core.select("node"))
    # Clusters are numbered by ranking the distinct labels (one row per
    # cluster), never a window over all points of a group.
    ranks = (comp.select("label").distinct()
             .withColumn(GROUP, F.col("label")[GROUP])
             .withColumn("cluster", (F.row_number().over(Window.partitionBy(GROUP).orderBy("label")) - 1)
                         .cast("int"))
             .drop(GROUP))
    numbered = comp.join(ranks, "label").join(core, "node")
    core_lab = numbered.select(GROUP, "rep", "cluster")
    # Border points: not core, with a core neighbour in another cell or in
    # their own cell; they take the lowest neighbouring cluster.
    not_core = reps.select(*cell, "rep").join(core.select(GROUP, "rep"), [GROUP, "rep"], "left_anti")
    via_pairs = (pairs.join(core_lab.select(GROUP, F.col("rep").alias("b"), "cluster"), [GROUP, "b"])
                 .join(not_core.select(GROUP, F.col("rep").alias("a")), [GROUP, "a"])
                 .select(GROUP, F.col("a").alias("rep"), "cluster"))
    cell_cluster = (numbered.groupBy(*cell).agg(F.min("cluster").alias("cluster")))
    via_cell = not_core.join(cell_cluster, cell).select(GROUP, "rep", "cluster")
    border = (via_pairs.unionByName(via_cell)
              .groupBy(GROUP, "rep").agg(F.min("cluster").alias("cluster")))
    rep_lab = core_lab.unionByName(border)
    rep_pos = reps.select(GROUP, "__x", "__y", "rep")
    # One row per distinct position, stored once; broadcast when small, so
    # many copies of one position never meet in a single shuffle task.
    lab_pos = broadcast_checked(cut_lineage(rep_pos.join(rep_lab, [GROUP, "rep"])))
    return (base.join(lab_pos, [GROUP, "__x", "__y"])
            .drop(GROUP, "__id", "__x", "__y", "rep"))
