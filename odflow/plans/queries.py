"""Query entry points over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame.  They wire the operators to the inputs of one folder with the
default parameters of each view, so a scheduler, a notebook or a test can run
any view by name.  Shared stages (the cube, the centroids, clustering fits)
are stored once per application and folder, see ``odflow.plans.stages``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from hashlib import md5
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.calendar import DAYPART_NAMES, TIME_PERIOD_NAMES
from odflow.operators import clustering, corridors, explore, fleet, forecast, geometry, hubs, network, volumes
from odflow.operators.cube import trip_cube
from odflow.operators.flows import cluster_flows, stack_methods
from odflow.plans import stages
from odflow.session import checkpoint_root, scratch_path
from odflow.sources.published import ResultFolder
from odflow.sources.tables import read_table, write_table
from odflow.sources.trips import file_layouts, scan_trips
from odflow.sources.zones import scan_zone_shapes, zone_coordinates

TRIP_CUBE_SQL = (Path(__file__).parent / "sql" / "trip_cube.sql").read_text()


# ---------------------------------------------------------------------------
# Stages
# ---------------------------------------------------------------------------

def cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trip cube of the folder (built once per application)."""
    return stages.stored_stage(
        spark, tables_dir, "trip_cube",
        lambda: trip_cube(stages.trips(spark, tables_dir)), "trip_cube")


def shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_zone_shapes(spark, stages.table_path(tables_dir, stages.SHAPES_TABLE))


def centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored zone centroids of the folder, in degrees."""
    return stages.stored_stage(
        spark, tables_dir, "zone_centroids",
        lambda: geometry.zone_centroids(shapes(spark, tables_dir)), "zone_centroids")


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.read_input(spark, tables_dir, stages.LOOKUP_TABLE)


# ---------------------------------------------------------------------------
# Cleaning and the cube
# ---------------------------------------------------------------------------

def trip_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read both trip layouts, clean, count per date/hour/zone pair and store the cube.

    The cube is published as Parquet in place of the one of an earlier run and
    returned as read back.  A run that stops midway leaves the earlier one.
    """
    results = ResultFolder(spark, results_of(spark, tables_dir, "trip-cube"))
    results.write("trip_cube", cube(spark, tables_dir))
    results.publish()
    return results.read("trip_cube")


def vehicles_in_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips underway at once in every clock hour."""
    return fleet.vehicles_in_service(scan_trips(spark, stages.trip_paths(tables_dir), copies=False))


def unusual_demand_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a zone's pickups break with the weeks around them."""
    return fleet.unusual_days(cube(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 9, 3)) -> DataFrame:
    """Expected hourly pickups per zone for four weeks, beside what happened."""
    return forecast.demand_forecast(cube(spark, tables_dir), first_day)


# ---------------------------------------------------------------------------
# Zones and geometry
# ---------------------------------------------------------------------------

def zone_lookup_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's map position from the lookup, or its borough centre."""
    return zone_coordinates(lookup(spark, tables_dir))


def reproject_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary vertices in degrees and Web Mercator metres."""
    v = geometry.reproject_vertices(geometry.dedupe_vertices(shapes(spark, tables_dir)))
    return v.select("feature_id", "ring", "seq", "LocationID", "longitude", "latitude",
                    "merc_x", "merc_y")


def zone_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One area centroid per zone in degrees, written as Parquet and read back."""
    return centroids(spark, tables_dir)


# ---------------------------------------------------------------------------
# Volumes and points
# ---------------------------------------------------------------------------

def zone_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and per dropoff zone."""
    return volumes.zone_volumes(cube(spark, tables_dir))


def period_zone_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per time period and pickup zone."""
    return volumes.period_zone_volumes(cube(spark, tables_dir))


def located_zone_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone volumes with centroids; unlocated zones dropped."""
    return volumes.located_zone_volumes(cube(spark, tables_dir), centroids(spark, tables_dir))


def zone_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located zones of both sides, standardised within each side, stored once."""
    def build():
        pts = volumes.located_zone_volumes(cube(spark, tables_dir), centroids(spark, tables_dir))
        # Two groups by construction: the pickup and the dropoff side.
        return clustering.standardize(pts, by=["side"], max_groups=2)
    return stages.stored_stage(spark, tables_dir, "zone_points", build)


def side_points(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    """Standardised located zones of one side (pickup or dropoff)."""
    return zone_points(spark, tables_dir).where(F.col("side") == side)


def standardize_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of located pickup zones, as the clustering sees them."""
    return side_points(spark, tables_dir, "pickup").select("LocationID", "z_lat", "z_lon")


# ---------------------------------------------------------------------------
# Zone clusters
# ---------------------------------------------------------------------------

def _in_degrees(fit: DataFrame) -> DataFrame:
    return (fit.withColumn("center_lat", F.col("cx") * F.col("latitude_scale") + F.col("latitude_mean"))
            .withColumn("center_lon", F.col("cy") * F.col("longitude_scale") + F.col("longitude_mean")))


def zone_kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 15,
                    n_init: int = 10) -> DataFrame:
    """Volume-weighted k-means of the located zones, each side its own fit (stored once).

    Both sides run in the same jobs, keyed by side, so their label spaces stay
    separate while the rounds are shared.
    """
    def build():
        fit = clustering.kmeans(zone_points(spark, tables_dir), k=k, weight="volume",
                                by=["side"], n_init=n_init)
        return _in_degrees(fit).select("side", "LocationID", "cluster", "center_lat", "center_lon")
    return stages.stored_stage(spark, tables_dir, f"kmeans_{k}_{n_init}", build)


def side_kmeans(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    """One side's k-means clusters: LocationID, cluster, center_lat, center_lon."""
    return (zone_kmeans_fit(spark, tables_dir).where(F.col("side") == side)
            .select("LocationID", "cluster", "center_lat", "center_lon"))


def zone_dbscan_fit(spark: SparkSession, tables_dir: str, eps: float = 0.08,
                    min_samples: int = 10) -> DataFrame:
    """Density clusters of the located zones of both sides (stored once)."""
    def build():
        return zone_density_clusters(zone_points(spark, tables_dir), eps, min_samples, by="side")
    return stages.stored_stage(spark, tables_dir, f"dbscan_{eps}_{min_samples}", build)


def side_dbscan(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    """One side's density clusters: LocationID, cluster, center_lat, center_lon."""
    return (zone_dbscan_fit(spark, tables_dir).where(F.col("side") == side)
            .select("LocationID", "cluster", "center_lat", "center_lon"))


def zone_density_clusters(pts: DataFrame, eps: float = 0.08, min_samples: int = 10,
                          by: str = "side") -> DataFrame:
    """DBSCAN labels per group with volume-weighted centres.

    A group where every point is noise falls back to a single cluster 0 of
    all its points, centred at their unweighted mean position.
    """
    labelled = clustering.dbscan(pts, eps=eps, min_samples=min_samples, by=[by])
    weighted = (labelled.groupBy(by, "cluster")
                .agg(F.try_divide(F.sum(F.col("volume") * F.col("latitude")), F.sum("volume"))
                     .alias("center_lat"),
                     F.try_divide(F.sum(F.col("volume") * F.col("longitude")), F.sum("volume"))
                     .alias("center_lon")))
    found = labelled.join(weighted, [by, "cluster"]).select(
        by, "LocationID", "cluster", "center_lat", "center_lon")
    # Groups without any clustered point: one row per group, bounded.
    clustered = labelled.select(by).distinct()
    empty = (pts.groupBy(by).agg(F.avg("latitude").alias("center_lat"),
                                 F.avg("longitude").alias("center_lon"))
             .join(clustered, by, "left_anti"))
    fallback = pts.select(by, "LocationID").join(empty, by).select(
        by, "LocationID", F.lit(0).alias("cluster"), "center_lat", "center_lon")
    return found.unionByName(fallback)


def zone_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located pickup zones in 15 volume-weighted k-means clusters."""
    return side_kmeans(spark, tables_dir, "pickup")


def dropoff_zone_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located dropoff zones in 15 volume-weighted k-means clusters (own label space)."""
    return side_kmeans(spark, tables_dir, "dropoff")


def zone_dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located pickup zones by density clustering, noise dropped."""
    return side_dbscan(spark, tables_dir, "pickup")


def dropoff_zone_dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located dropoff zones by density clustering, noise dropped."""
    return side_dbscan(spark, tables_dir, "dropoff")


def _labels(fit: DataFrame) -> tuple[DataFrame, DataFrame]:
    lab = fit.select("LocationID", "cluster")
    cen = fit.select("cluster", "center_lat", "center_lon").dropDuplicates(["cluster"])
    return lab, cen


def cluster_flows_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster-to-cluster flows of the k-means and density clusterings, stacked."""
    c = cube(spark, tables_dir)
    parts = []
    for method, fit in (("kmeans", side_kmeans), ("dbscan", side_dbscan)):
        ol, oc = _labels(fit(spark, tables_dir, "pickup"))
        dl, dc = _labels(fit(spark, tables_dir, "dropoff"))
        parts.append(cluster_flows(c, ol, dl, oc, dc, method))
    return stack_methods(*parts)


def zone_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both clusterings on both sides and write the stacked cluster flows."""
    return stored_cluster_flows(spark, tables_dir)


def stored_cluster_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked cluster flows, stored once per application and folder.

    Stored partitioned by method, so a slice of one method reads only that
    method's files, and sorted by date and hour within each file, so a slice
    of a few days skips the other row groups.
    """
    return stages.stored_stage(spark, tables_dir, "cluster_flows",
                               lambda: cluster_flows_both(spark, tables_dir), "cluster_flows",
                               partition_by=["Clustering"], sort_within=["trip_date", "pickup_hour"])


def clustered_od_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per daypart between the fitted zone clusters, with the zones of each.

    Publishes the network (``od_network``) and its six-hour profile
    (``od_profile``) in place of those of an earlier run.
    """
    results = ResultFolder(spark, results_of(spark, tables_dir, "clustered-network"))
    flows = stored_cluster_flows(spark, tables_dir)
    results.write("od_profile", network.od_profile(flows))
    net = results.write("od_network", network.od_network(flows))
    results.publish()
    for side in ("pickup", "dropoff"):
        zones = (side_kmeans(spark, tables_dir, side).groupBy(F.col("cluster").alias(side))
                 .agg(F.sort_array(F.collect_list("LocationID")).alias(f"{side}_zones")))
        net = net.join(F.broadcast(zones), side)  # one row per cluster
    return net.select("pickup", "dropoff", "pickup_zones", "dropoff_zones", *DAYPART_NAMES, "total_trips")


def flow_explorer_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every explorer view for the default setting, over the real cluster flows.

    Returns the rows of all views; ``explore.explorer_views`` gives the views
    as tables of their own.
    """
    return explore.explorer_rows(explore.explorer_views(stored_cluster_flows(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Time-of-day hubs
# ---------------------------------------------------------------------------

def period_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located active pickup zones per period, standardised within the period."""
    def build():
        pts = volumes.located_period_volumes(cube(spark, tables_dir), centroids(spark, tables_dir))
        ks = clustering.kmeans_counts(pts)
        eligible = pts.join(F.broadcast(ks.select("time_period", "k")), "time_period")
        # One group per named time period of the day.
        return clustering.standardize(eligible, by=["time_period"],
                                      max_groups=len(TIME_PERIOD_NAMES))
    return stages.stored_stage(spark, tables_dir, "period_points", build)


def period_hub_kmeans(spark: SparkSession, tables_dir: str, n_init: int = 10) -> DataFrame:
    """Per period, unweighted k-means hubs of active located pickup zones."""
    def build():
        pts = period_points(spark, tables_dir)
        fit = clustering.kmeans(pts, k="k", id_col="PULocationID", by=["time_period"],
                                n_init=n_init)
        members = hubs.hub_members(fit.withColumn("cluster_id", F.col("cluster")))
        return members.select("time_period", "PULocationID", "total_pickups", "cluster_id",
                              "center_lat", "center_lon")
    return stages.stored_stage(spark, tables_dir, f"period_hubs_{n_init}", build, "hub_members")


def hub_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre of every (time period, hub) of the k-means hubs, in degrees."""
    return (period_hub_kmeans(spark, tables_dir)
            .select("time_period", "cluster_id", "center_lat", "center_lon")
            .dropDuplicates(["time_period", "cluster_id"]))


def period_hubs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the hubs and write members (stored order), centres and strength.

    Returns the hub strength table as written.
    """
    members = period_hub_kmeans(spark, tables_dir)
    root = scratch_path(spark, "period-hubs")
    write_table(hubs.sorted_hub_members(members), f"{root}/hub_members")
    write_table(hub_centers(spark, tables_dir), f"{root}/hub_centers")
    write_table(hubs.hub_strength(members), f"{root}/hub_strength")
    return read_table(spark, f"{root}/hub_strength", "hub_strength")


# ---------------------------------------------------------------------------
# Corridors over the k-means hubs
# ---------------------------------------------------------------------------

def hub_routes_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per period, k-means hub and destination zone."""
    return hubs.hub_routes(cube(spark, tables_dir), period_hub_kmeans(spark, tables_dir))


def variable_corridors_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub-to-zone corridors over the k-means hubs whose volume swings threefold or more."""
    return corridors.variable_corridors(corridors.corridor_stats(hub_routes_kmeans(spark, tables_dir)))


def top_variable_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 variable corridors with the highest swing, over the k-means hubs.

    The corridor question the pipeline answers.  Thresholds scale with the
    data: at the default 5000 trips a small sample has no corridor, so this
    view ranks every corridor active in all periods by its swing instead.
    """
    stats = corridors.corridor_stats(hub_routes_kmeans(spark, tables_dir))
    return corridors.top_corridors(corridors.variable_corridors(stats, min_peak=0))


def variable_corridors_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable corridors over the k-means hubs with the peak threshold scaled to the data.

    The peak must reach a fixed share of all hub-route trips instead of a
    fixed count, so the filter means the same on a month, a sample or the
    whole history.
    """
    stats = corridors.corridor_stats(hub_routes_kmeans(spark, tables_dir))
    return corridors.variable_corridors_by_share(stats)


def hub_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the k-means hubs of each period with those of the next period."""
    return hubs.hub_stability(period_hub_kmeans(spark, tables_dir))


def matched_hub_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per period from each hub to each zone, with hubs matched across periods.

    A corridor keeps its origin through the day, so its swing is one of demand
    and not of how the fits numbered their hubs.
    """
    matched = F.broadcast(hubs.match_hubs(period_hub_kmeans(spark, tables_dir)))
    routes = (hub_routes_kmeans(spark, tables_dir).join(matched, ["time_period", "cluster_id"])
              .select("time_period", F.col("hub").alias("cluster_id"), "DOLocationID", "num_trips", "hub_zones"))
    root = scratch_path(spark, "matched-routes")
    write_table(routes, root)
    routes = read_table(spark, root)
    stats = corridors.corridor_stats(routes.drop("hub_zones"))
    key = ["cluster_id", "DOLocationID"]
    passing = corridors.variable_corridors(stats).select(*key, F.lit(True).alias("passes"))
    measures = ["max_volume", "min_nonzero_volume", "volume_ratio", "periods_with_flow"]
    return (routes.join(stats.select(*key, *measures), key).join(passing, key, "left")
            .select("time_period", F.col("cluster_id").alias("hub"), "DOLocationID", "hub_zones",
                    F.col("num_trips").alias("trips"), *measures, F.coalesce("passes", F.lit(False)).alias("is_variable")))


# ---------------------------------------------------------------------------
# All result tables in one folder
# ---------------------------------------------------------------------------

# What the trips of each table add up to, where a table accounts for trips.
RESULT_TRIPS = {
    "trip_cube": "coalesce(sum(count), 0)",
    "cluster_flows": "coalesce(sum(count) filter (where Clustering = 'kmeans'), 0)",
    "hub_members": "coalesce(sum(total_pickups), 0)",
    "hub_centers": "null",
    "hub_strength": "coalesce(sum(total_pickups), 0)",
    "od_network": "coalesce(sum(total_trips), 0)",
    "od_profile": "coalesce(sum(trip_count), 0)",
    "hub_routes": "coalesce(sum(num_trips), 0)",
    "variable_corridors": "null",
    "ranked_routes": "null",
}


def write_results(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Publish the ten result tables in ``out_dir``, in place of those of an earlier run.

    Everything runs over the fitted clusters and hubs.  Later applications read
    the tables with ``ResultFolder(spark, out_dir).read(name)``.  Returns one
    row per table: table_name, rows, and the trips that it accounts for.
    """
    results = ResultFolder(spark, out_dir)
    flows, members = stored_cluster_flows(spark, tables_dir), period_hub_kmeans(spark, tables_dir)
    results.write("trip_cube", cube(spark, tables_dir))
    results.write("cluster_flows", flows, partition_by=["Clustering"], sort_within=["trip_date", "pickup_hour"])
    results.write("hub_members", hubs.sorted_hub_members(members))
    results.write("hub_centers", hub_centers(spark, tables_dir))
    strength = results.write("hub_strength", hubs.hub_strength(members))
    results.write("od_network", network.od_network(flows))
    results.write("od_profile", network.od_profile(flows))
    routes = results.write("hub_routes", hub_routes_kmeans(spark, tables_dir))
    results.write("variable_corridors", corridors.variable_corridors(corridors.corridor_stats(routes)))
    results.write("ranked_routes", corridors.ranked_routes(routes, strength))
    results.publish()
    return result_summary(results)


def result_summary(results: ResultFolder) -> DataFrame:
    """Rows and trips of each published table."""
    parts = [results.read(name).agg(F.count("*").alias("rows"), F.expr(trips).cast("long").alias("trips"))
             .select(F.lit(name).alias("table_name"), "rows", "trips") for name, trips in RESULT_TRIPS.items()]
    return reduce(DataFrame.unionByName, parts)


def results_of(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder where a job keeps its results for these inputs, from one run to the next."""
    return f"{checkpoint_root(spark)}/odflow-results/{job}-{md5(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def publish_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole analysis and publish its ten tables where later applications find them."""
    return write_results(spark, tables_dir, results_of(spark, tables_dir, "analysis"))
