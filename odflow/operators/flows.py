"""Cluster-to-cluster flows: the trip cube rolled up to zone-cluster pairs.

Pickup and dropoff zones are clustered separately, so the two ends carry
labels from two label spaces -- equal numbers are not a round trip.  The
label and centre tables have one row per zone or cluster, so they are
broadcast after a size check and the cube is never shuffled to meet them.  The
roll-up aggregates before the centres are attached, which keeps the shuffled
rows narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.session import broadcast_checked

FLOW_COLUMNS = (
    "trip_date", "pickup_hour", "pickup", "dropoff", "is_public_holiday", "count",
    "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "Clustering",
)


def label_endpoints(cube: DataFrame, origin_labels: DataFrame, dest_labels: DataFrame) -> DataFrame:
    """Label both ends of every cube row; rows missing either label drop out.

    Label tables are (LocationID, cluster).  Zones a clustering marked as
    noise have no label, so their trips leave the flows.
    """
    o = broadcast_checked(origin_labels.select(F.col("LocationID").alias("__pz"),
                                               F.col("cluster").cast("int").alias("pickup")))
    d = broadcast_checked(dest_labels.select(F.col("LocationID").alias("__dz"),
                                             F.col("cluster").cast("int").alias("dropoff")))
    return (cube.join(o, cube["PULocationID"] == o["__pz"], "inner")
            .join(d, cube["DOLocationID"] == d["__dz"], "inner")
            .drop("__pz", "__dz"))


def cluster_flows(cube: DataFrame, origin_labels: DataFrame, dest_labels: DataFrame,
                  origin_centers: DataFrame, dest_centers: DataFrame, method: str) -> DataFrame:
    """Trips per (date, hour, pickup cluster, dropoff cluster) with both centres.

    Centre tables are (cluster, center_lat, center_lon) in degrees.
    """
    labelled = label_endpoints(cube, origin_labels, dest_labels)
    rolled = (labelled.groupBy("trip_date", "pickup_hour", "pickup", "dropoff")
              .agg(F.bool_or("is_public_holiday").alias("is_public_holiday"),
                   F.sum("count").cast("long").alias("count")))
    oc = broadcast_checked(origin_centers.select(
        F.col("cluster").cast("int").alias("pickup"),
        F.col("center_lat").alias("pickup_latitude"), F.col("center_lon").alias("pickup_longitude")))
    dc = broadcast_checked(dest_centers.select(
        F.col("cluster").cast("int").alias("dropoff"),
        F.col("center_lat").alias("dropoff_latitude"), F.col("center_lon").alias("dropoff_longitude")))
    return (rolled.join(oc, "pickup", "left").join(dc, "dropoff", "left")
            .withColumn("Clustering", F.lit(method))
            .select(*FLOW_COLUMNS))


def stack_methods(*flows: DataFrame) -> DataFrame:
    """Stack the flows of several clusterings; each trip appears once per method."""
    out = flows[0]
    for f in flows[1:]:
        out = out.unionByName(f)
    return out


def flows_for_method(flows: DataFrame, method: str = "kmeans") -> DataFrame:
    """One clustering's flows, so each trip counts once.

    Flows without a Clustering column are taken to hold a single method.
    """
    if "Clustering" not in flows.columns:
        return flows
    return flows.where(F.col("Clustering") == method)
