"""Zone geometry: projecting boundary vertices and area centroids per zone.

Boundaries are vertex tables (one row per vertex of a closed ring), so the
centroid is an aggregate: each ring's signed shoelace sums come from pairs of
consecutive vertices (``lead`` over the ring), rings add up per zone with
shells positive and holes negative whatever their winding, and the zone's
centroid is the area-weighted mean of its ring centroids.  Sums are taken
relative to each ring's first vertex, because products of Web Mercator
coordinates (millions of metres) would otherwise cancel catastrophically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.projection import (
    COORDINATE_SYSTEMS,
    NY_LONG_ISLAND_FTUS,
    LambertConic,
    geographic_to_mercator,
    lambert_to_geographic,
    mercator_to_geographic,
)

VERTEX_KEY = ("feature_id", "ring", "seq")
# Relative rounding error of a projected coordinate, with a margin for the
# trigonometric steps of the projection.
COORDINATE_ERROR = 2.0 ** -48


def dedupe_vertices(vertices: DataFrame) -> DataFrame:
    """Keep one row per (feature, ring, vertex); repeated rows are copies."""
    return vertices.dropDuplicates(list(VERTEX_KEY))


def reproject_vertices(vertices: DataFrame, conic: LambertConic | None = NY_LONG_ISLAND_FTUS) -> DataFrame:
    """Add geographic degrees and Web Mercator metres to the vertices.

    ``x`` and ``y`` are in the coordinate system that the column ``crs`` names.
    Tables without it are in the projection ``conic``, or hold longitude and
    latitude in degrees when that is None.  An unknown system is an error.
    """
    def degrees(system: LambertConic | None) -> Column:
        return F.struct(*(c.alias(n) for c, n in zip(lambert_to_geographic("x", "y", system) if system else (F.col("x"), F.col("y")),
                                                     ("lon", "lat"))))

    if "crs" in vertices.columns:
        place = F.when(F.lit(False), degrees(None))
        for name, system in COORDINATE_SYSTEMS.items():
            place = place.when(F.col("crs") == name, degrees(system))
        place = place.otherwise(F.raise_error(F.concat(F.lit("unknown coordinate system: "), F.coalesce("crs", F.lit("none")))))
    else:
        place = degrees(conic)
    v = (vertices.withColumn("__place", place).withColumn("longitude", F.col("__place.lon")).withColumn("latitude", F.col("__place.lat"))
         .drop("__place"))
    mx, my = geographic_to_mercator("longitude", "latitude")
    return v.withColumn("merc_x", mx).withColumn("merc_y", my)


def ring_moments(projected: DataFrame, x: str = "merc_x", y: str = "merc_y") -> DataFrame:
    """Signed area and centroid of every ring, from consecutive vertex pairs.

    Returns LocationID, feature_id, ring, is_hole, area (signed by role:
    shells positive, holes negative), cx, cy, and area_error: how far rounded
    coordinates alone can move the area.
    """
    w = Window.partitionBy("feature_id", "ring").orderBy("seq")
    first_x = F.first(x).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_y = F.first(y).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    v = (projected
         .withColumn("ox", first_x).withColumn("oy", first_y)
         .withColumn("px", F.col(x) - F.col("ox")).withColumn("py", F.col(y) - F.col("oy")))
    # The ring closes on itself; an unclosed ring is closed implicitly.
    v = (v.withColumn("qx", F.coalesce(F.lead("px").over(w), F.lit(0.0)))
          .withColumn("qy", F.coalesce(F.lead("py").over(w), F.lit(0.0))))
    cross = F.col("px") * F.col("qy") - F.col("qx") * F.col("py")
    rings = (v.groupBy("LocationID", "feature_id", "ring")
             .agg(F.sum(cross).alias("a2"),
                  F.sum((F.col("px") + F.col("qx")) * cross).alias("mx"),
                  F.sum((F.col("py") + F.col("qy")) * cross).alias("my"),
                  F.sum(F.abs("px") + F.abs("py") + F.abs("qx") + F.abs("qy")).alias("reach"),
                  F.bool_or("is_hole").alias("is_hole"),
                  F.first("ox").alias("ox"), F.first("oy").alias("oy")))
    area = F.abs(F.col("a2")) / 2
    return rings.select(
        "LocationID", "feature_id", "ring", "is_hole",
        F.when(F.col("is_hole"), -area).otherwise(area).alias("area"),
        (F.col("ox") + F.try_divide(F.col("mx"), F.col("a2") * 3)).alias("cx"),
        (F.col("oy") + F.try_divide(F.col("my"), F.col("a2") * 3)).alias("cy"),
        ((F.abs("ox") + F.abs("oy")) * F.col("reach") * COORDINATE_ERROR).alias("area_error"),
    )


def zone_outlines(vertices: DataFrame, conic: LambertConic | None = NY_LONG_ISLAND_FTUS,
                  out: str = "degrees") -> DataFrame:
    """Area centroid and rings of every zone: LocationID, latitude, longitude, outer_rings, holes.

    All rings of all features of a zone form one shape, however small they
    are.  Zones whose total area is zero, up to the rounding of their
    coordinates, have no row.  ``conic`` is the projection of tables that do
    not name their coordinate system, see ``reproject_vertices``.
    ``out="mercator"`` returns Web Mercator metres in the same two columns
    instead of degrees.
    """
    rings = ring_moments(reproject_vertices(dedupe_vertices(vertices), conic))
    zones = (rings.groupBy("LocationID")
             .agg(F.sum("area").alias("area"), F.sum("area_error").alias("area_error"),
                  F.sum(F.col("area") * F.col("cx")).alias("wx"),
                  F.sum(F.col("area") * F.col("cy")).alias("wy"),
                  F.count_if(~F.col("is_hole")).cast("int").alias("outer_rings"),
                  F.count_if("is_hole").cast("int").alias("holes"))
             .where(F.col("area") > F.col("area_error")))
    x, y = F.col("wx") / F.col("area"), F.col("wy") / F.col("area")
    lon, lat = (x, y) if out == "mercator" else mercator_to_geographic(x, y)
    return zones.select(F.col("LocationID").cast("int").alias("LocationID"), lat.alias("latitude"), lon.alias("longitude"),
                        "outer_rings", "holes")


def zone_centroids(vertices: DataFrame, conic: LambertConic | None = NY_LONG_ISLAND_FTUS,
                   out: str = "degrees") -> DataFrame:
    """One area centroid per zone: LocationID, latitude, longitude (see ``zone_outlines``)."""
    return zone_outlines(vertices, conic, out).select("LocationID", "latitude", "longitude")
