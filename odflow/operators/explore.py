"""The flow explorer: a slice of cluster flows and every view computed from it.

A slice cuts the cluster flows to inclusive date and hour ranges, one
clustering method and optionally holidays only.  Each view is a small
aggregate of the slice.  Views over a bounded result (top-n lists, the
cluster-pair matrix) use scalar subqueries or windows over those few rows; no
view collects the slice itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.calendar import weekday_name
from odflow.operators.flows import flows_for_method
from odflow.session import cut_lineage

DEFAULT_DATES = ("2023-01-01", "2025-09-30")
DEFAULT_HOURS = (0, 23)
COORDS = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
ROUTE_COLUMNS = ("pickup", "dropoff", *COORDS, "count")


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def ordered_pair(pair):
    lo, hi = pair
    return (hi, lo) if hi < lo else (lo, hi)


def slice_flows(flows: DataFrame, dates=DEFAULT_DATES, hours=DEFAULT_HOURS,
                method: str | None = "kmeans", holiday_only: bool = False) -> DataFrame:
    """Cut flows to inclusive date and hour ranges, one method, optionally holidays.

    Reversed bounds are swapped, so an hour range never wraps past midnight.
    The Clustering column is dropped once a single method is chosen.
    """
    d0, d1 = ordered_pair((_as_date(dates[0]), _as_date(dates[1])))
    h0, h1 = ordered_pair((int(hours[0]), int(hours[1])))
    f = flows if method is None else flows_for_method(flows, method)
    cond = F.col("trip_date").between(F.lit(d0), F.lit(d1)) & F.col("pickup_hour").between(h0, h1)
    if holiday_only:
        cond = cond & F.col("is_public_holiday")
    out = f.where(cond)
    if method is not None and "Clustering" in out.columns:
        out = out.drop("Clustering")
    return out


def flow_extent(flows: DataFrame) -> DataFrame:
    """Rows and first and last date of the stored flows, across methods."""
    return flows.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                     F.min("trip_date").alias("first_date"), F.max("trip_date").alias("last_date"))


def flow_kpis(slice_df: DataFrame, dates=DEFAULT_DATES) -> DataFrame:
    """Total trips, truncated mean trips per active day, inclusive span of the requested dates."""
    d0, d1 = ordered_pair((_as_date(dates[0]), _as_date(dates[1])))
    daily = slice_df.groupBy("trip_date").agg(F.sum("count").alias("day_trips"))
    return daily.agg(
        F.coalesce(F.sum("day_trips"), F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce(F.floor(F.avg("day_trips")), F.lit(0)).cast("long").alias("mean_trips_per_day"),
        F.lit((d1 - d0).days + 1).cast("int").alias("span_days"))


def daily_demand(slice_df: DataFrame) -> DataFrame:
    """Trips per date; dates without trips have no row."""
    return slice_df.groupBy("trip_date").agg(F.sum("count").cast("long").alias("count"))


def hourly_demand(slice_df: DataFrame) -> DataFrame:
    """Trips per pickup hour."""
    return slice_df.groupBy("pickup_hour").agg(F.sum("count").cast("long").alias("count"))


def od_matrix(slice_df: DataFrame) -> DataFrame:
    """Trips per cluster pair, long form."""
    return slice_df.groupBy("pickup", "dropoff").agg(F.sum("count").cast("long").alias("count"))


def share_of_peak(counts: DataFrame, value: str = "count", out: str = "share") -> DataFrame:
    """Each value divided by the largest one (a scalar subquery)."""
    peak = counts.agg(F.max(value)).scalar()
    return counts.withColumn(out, F.try_divide(F.col(value).cast("double"), peak.cast("double")))


def route_totals(slice_df: DataFrame) -> DataFrame:
    """Trips per cluster pair with the four endpoint coordinates; unlocated rows drop."""
    located = slice_df.dropna(subset=list(COORDS))
    return (located.groupBy("pickup", "dropoff")
            .agg(*[F.first(c).alias(c) for c in COORDS],
                 F.sum("count").cast("long").alias("count"))
            .select(*ROUTE_COLUMNS))


def route_filter_domain(slice_df: DataFrame) -> DataFrame:
    """Sorted distinct pickup clusters and the largest single-row count."""
    return slice_df.agg(F.sort_array(F.collect_set(F.col("pickup").cast("int"))).alias("clusters"),
                        F.max("count").cast("long").alias("max_count"))


def filter_routes(routes: DataFrame, origins: Sequence[int] | None = None,
                  min_count: int = 50) -> DataFrame:
    """Routes from the chosen pickup clusters (default all) with count >= min_count."""
    cond = F.col("count") >= min_count
    if origins is not None:
        cond = cond & F.col("pickup").isin([int(o) for o in origins])
    return routes.where(cond)


def routes_above_percentile(routes: DataFrame, pct: float = 85) -> DataFrame:
    """Routes whose count reaches the exact, linearly interpolated percentile.

    The percentile is a scalar subquery over the route counts (one row per
    cluster pair, so the exact aggregate's buffer stays small).  An empty
    input has a null threshold and keeps nothing.
    """
    if not 0 <= pct <= 100:
        raise ValueError("pct must lie in 0..100")
    threshold = routes.agg(F.percentile(F.col("count").cast("double"), pct / 100.0)).scalar()
    return routes.where(F.col("count") >= threshold)


def approx_routes_above_percentile(routes: DataFrame, pct: float = 85,
                                   accuracy: int = 10_000) -> DataFrame:
    """The percentile filter with a streaming quantile sketch for the threshold.

    ``percentile_approx`` returns a count of the data whose rank is within
    ``n / accuracy`` of the exact position, in bounded memory at any size;
    rows are then filtered exactly by that threshold.
    """
    threshold = routes.agg(F.percentile_approx("count", pct / 100.0, accuracy)).scalar()
    return routes.where(F.col("count") >= threshold)


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_routes(routes: DataFrame, n: int = 150) -> DataFrame:
    """The n busiest routes, ties by pickup then dropoff, ranked 1..n."""
    order = [F.col("count").desc(), F.col("pickup").asc(), F.col("dropoff").asc()]
    return _ranked(routes, order, n).select("rank", *ROUTE_COLUMNS)


def _unit_scale(df: DataFrame, value: str = "count") -> F.Column:
    """(v - lo) / (hi - lo) over the rows of a bounded table; 1 when all equal."""
    w = Window.partitionBy(F.lit(0))
    lo = F.min(value).over(w)
    hi = F.max(value).over(w)
    return F.when(hi == lo, F.lit(1.0)).otherwise(
        (F.col(value) - lo).cast("double") / (hi - lo).cast("double"))


def rescale_flows(top: DataFrame, width=(1.0, 18.0), alpha=(60, 230)) -> DataFrame:
    """Line width and truncated opacity of each top route, min-max scaled by count."""
    f = _unit_scale(top)
    return top.select(
        "pickup", "dropoff", "count",
        (F.lit(width[0]) + (width[1] - width[0]) * f).alias("width"),
        (F.lit(alpha[0]) + (alpha[1] - alpha[0]) * f).cast("int").alias("alpha"))


def route_endpoints(top: DataFrame, radius=(80.0, 350.0)) -> DataFrame:
    """A 'Pickup' and a 'Dropoff' point per route, sized by the route's count."""
    f = _unit_scale(top)
    r = F.lit(radius[0]) + (radius[1] - radius[0]) * f
    sized = top.withColumn("__r", r)
    return sized.select(
        "pickup", "dropoff",
        F.inline(F.array(
            F.struct(F.lit("Pickup").alias("role"), F.col("pickup_latitude").alias("lat"),
                     F.col("pickup_longitude").alias("lon")),
            F.struct(F.lit("Dropoff").alias("role"), F.col("dropoff_latitude").alias("lat"),
                     F.col("dropoff_longitude").alias("lon")))),
        "count", F.col("__r").alias("radius"))


def route_paths(top: DataFrame) -> DataFrame:
    """Each route as [[pickup lon, lat], [dropoff lon, lat]]."""
    path = F.array(F.array("pickup_longitude", "pickup_latitude"),
                   F.array("dropoff_longitude", "dropoff_latitude"))
    return top.select("pickup", "dropoff", "count", path.alias("path"))


def route_midpoints(top: DataFrame, n: int = 40) -> DataFrame:
    """Label points at the middle of the n busiest routes: '<count> trips'."""
    return top.where(F.col("rank") <= n).select(
        "rank", "pickup", "dropoff",
        ((F.col("pickup_latitude") + F.col("dropoff_latitude")) / 2).alias("lat"),
        ((F.col("pickup_longitude") + F.col("dropoff_longitude")) / 2).alias("lon"),
        F.concat(F.col("count").cast("string"), F.lit(" trips")).alias("label"))


def weekday_hour_grid(slice_df: DataFrame) -> DataFrame:
    """Trips by weekday name x hour, one column per hour, null for empty cells."""
    hours = list(range(24))
    grid = (slice_df.groupBy(weekday_name("trip_date").alias("pickup_day"))
            .pivot("pickup_hour", hours).agg(F.sum("count")))
    return grid.select("pickup_day", *[F.col(str(h)).cast("long").alias(f"h{h}") for h in hours]) \
               .orderBy("pickup_day")


def top_od_pairs(slice_df: DataFrame, n: int = 15) -> DataFrame:
    """The n busiest cluster pairs, labelled 'a → b'."""
    order = [F.col("count").desc(), F.col("pickup").asc(), F.col("dropoff").asc()]
    return _ranked(od_matrix(slice_df), order, n).select(
        "rank", "pickup", "dropoff", "count",
        F.concat_ws(" → ", F.col("pickup").cast("string"), F.col("dropoff").cast("string"))
        .alias("label"))


def coverage_curve(slice_df: DataFrame, n: int = 15) -> DataFrame:
    """Running share of trips across the top pairs, relative to those pairs' total."""
    top = top_od_pairs(slice_df, n)
    run = F.sum("count").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return top.select("rank", "pickup", "dropoff", "count",
                      (run.cast("double") / total.cast("double")).alias("cumulative_share"))


def top_hourly_flows(slice_df: DataFrame, n: int = 800) -> DataFrame:
    """The n busiest (pickup, dropoff, hour) cells of a slice."""
    cells = (slice_df.groupBy("pickup", "dropoff", "pickup_hour")
             .agg(F.sum("count").cast("long").alias("count")))
    order = [F.col("count").desc(), F.col("pickup").asc(), F.col("dropoff").asc(),
             F.col("pickup_hour").asc()]
    return _ranked(cells, order, n).select("rank", "pickup", "dropoff", "pickup_hour", "count")


def cluster_presence(slice_df: DataFrame, min_radius: float = 120.0, scale: float = 440.0) -> DataFrame:
    """Trips at each pickup and dropoff cluster centre, with a map radius.

    Both roles come from one pass over the slice: every row is expanded into
    its two ends before a single aggregation.
    """
    ends = slice_df.select(F.inline(F.array(
        F.struct(F.lit("Pickup cluster").alias("role"), F.col("pickup").alias("cluster"),
                 F.col("pickup_latitude").alias("lat"), F.col("pickup_longitude").alias("lon"),
                 F.col("count").alias("count")),
        F.struct(F.lit("Dropoff cluster").alias("role"), F.col("dropoff").alias("cluster"),
                 F.col("dropoff_latitude").alias("lat"), F.col("dropoff_longitude").alias("lon"),
                 F.col("count").alias("count")))))
    per = (ends.groupBy("role", "cluster")
           .agg(F.first("lat", ignorenulls=True).alias("lat"),
                F.first("lon", ignorenulls=True).alias("lon"),
                F.sum("count").cast("long").alias("count")))
    peak = F.max("count").over(Window.partitionBy(F.lit(0)))
    return per.select(
        "role", F.col("cluster").cast("int").alias("cluster"), "lat", "lon", "count",
        F.concat(F.lit("Cluster "), F.col("cluster").cast("string")).alias("cluster_label"),
        F.greatest(F.lit(min_radius), F.col("count") * scale / peak).cast("double").alias("radius"))


def explorer_views(flows: DataFrame, dates=DEFAULT_DATES, hours=DEFAULT_HOURS,
                   method: str = "kmeans", holiday_only: bool = False,
                   origins: Sequence[int] | None = None, min_count: int = 50,
                   top_n: int = 150, pct: float | None = None) -> dict[str, DataFrame]:
    """Every view of the explorer for one setting.

    Only the views by date read the slice itself.  The others start from its
    trips per cluster pair, hour and weekday, which are stored first: at most
    168 rows per pair, however long the slice is.
    """
    s = slice_flows(flows, dates, hours, method, holiday_only)
    week = cut_lineage(s.groupBy("pickup", "dropoff", *COORDS, "pickup_hour", F.weekday("trip_date").alias("weekday"))
                       .agg(F.min("trip_date").alias("trip_date"), F.sum("count").alias("count")))
    routes = filter_routes(route_totals(week), origins, min_count)
    chosen = routes_above_percentile(routes, pct) if pct is not None else routes
    top = top_routes(chosen, top_n)
    return {
        "slice": s,
        "kpis": flow_kpis(s, dates),
        "daily_demand": daily_demand(s),
        "hourly_demand": hourly_demand(week),
        "od_matrix": od_matrix(week),
        "share_of_peak": share_of_peak(od_matrix(week)),
        "weekday_hour_grid": weekday_hour_grid(week),
        "top_od_pairs": top_od_pairs(week),
        "coverage_curve": coverage_curve(week),
        "top_hourly_flows": top_hourly_flows(week),
        "route_filter_domain": route_filter_domain(s),
        "top_routes": top,
        "rescale_flows": rescale_flows(top),
        "route_endpoints": route_endpoints(top),
        "route_paths": route_paths(top),
        "route_midpoints": route_midpoints(top),
        "cluster_presence": cluster_presence(week),
    }


def explorer_rows(views: dict[str, DataFrame]) -> DataFrame:
    """The rows of all views but the slice: (view, row), each row a JSON object with every column."""
    parts = [df.select(F.lit(name).alias("view"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in views.items() if name != "slice"]
    return reduce(DataFrame.unionByName, parts)
