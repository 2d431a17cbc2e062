"""Zone volumes: the weighted points the clustering reads.

All of these are sums over the trip cube; Spark's partial aggregation combines
each zone's rows inside every task before the shuffle, so even a zone holding
a large share of all trips sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.session import broadcast_checked

SIDES = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


def zone_volumes(cube: DataFrame, side: str | None = None) -> DataFrame:
    """Trips per zone as (side, LocationID, volume).

    ``side`` is 'pickup', 'dropoff', or None for both in one pass: each cube
    row is expanded into its two ends before a single aggregation.
    """
    if side is not None:
        zone = SIDES[side]
        return (cube.groupBy(F.col(zone).alias("LocationID"))
                .agg(F.sum("count").cast("long").alias("volume"))
                .select(F.lit(side).alias("side"), "LocationID", "volume"))
    ends = cube.select(
        F.inline(F.array(
            F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("LocationID"),
                     F.col("count").alias("count")),
            F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("LocationID"),
                     F.col("count").alias("count")),
        )))
    return (ends.groupBy("side", "LocationID")
            .agg(F.sum("count").cast("long").alias("volume")))


def period_zone_volumes(cube: DataFrame) -> DataFrame:
    """Pickups per time period and pickup zone, as total_pickups."""
    return (cube.groupBy("time_period", "PULocationID")
            .agg(F.sum("count").cast("long").alias("total_pickups")))


def attach_centroids(volumes: DataFrame, centroids: DataFrame, zone_col: str = "LocationID",
                     how: str = "inner") -> DataFrame:
    """Add latitude and longitude of each zone.

    ``how="inner"`` keeps only located zones (the clustering input);
    ``how="left"`` keeps every zone with null coordinates when unknown.  The
    centroid table has one row per zone of the map, so it is broadcast after a
    size check.
    """
    cents = centroids.select(F.col("LocationID").alias("__zone"), "latitude", "longitude")
    out = volumes.join(broadcast_checked(cents), F.col(zone_col) == F.col("__zone"), how)
    return out.drop("__zone")


def located_zone_volumes(cube: DataFrame, centroids: DataFrame) -> DataFrame:
    """Zone volumes of both sides with centroids; zones without a position drop out."""
    return (attach_centroids(zone_volumes(cube), centroids)
            .select("side", "LocationID", "volume", "latitude", "longitude"))


def located_period_volumes(cube: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per-period pickup volumes with centroids: the points of the period hubs."""
    return (attach_centroids(period_zone_volumes(cube), centroids, "PULocationID")
            .select("time_period", "PULocationID", "total_pickups", "latitude", "longitude"))
