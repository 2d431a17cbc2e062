"""Zone lookup and zone boundary inputs.

The lookup maps a zone id to its borough, name and service zone, and may
carry coordinates.  Column names are matched ignoring case, with the usual
alternative spellings.  When the lookup has no coordinates each zone takes its
borough's centre, matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.projection import DEGREES
from odflow.session import broadcast_checked

# Accepted spellings (lower case) of each lookup column.
LOOKUP_ALIASES: dict[str, tuple[str, ...]] = {
    "LocationID": ("locationid", "location_id"),
    "Borough": ("borough",),
    "lat": ("lat", "latitude"),
    "lon": ("lon", "longitude", "lng"),
}

# Map positions (latitude, longitude) used when the lookup has no coordinates.
BOROUGH_CENTERS: dict[str, tuple[float, float]] = {
    "Manhattan": (40.7831, -73.9712),
    "Brooklyn": (40.6782, -73.9442),
    "Queens": (40.7282, -73.7949),
    "Bronx": (40.8448, -73.8648),
    "Staten Island": (40.5795, -74.1502),
    "EWR": (40.6895, -74.1745),
}


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup from CSV (with a header) or Parquet."""
    if path.lower().endswith(".csv"):
        return spark.read.option("header", True).csv(path)
    return spark.read.parquet(path)


def resolve_lookup_columns(lookup: DataFrame) -> dict[str, str]:
    """Map each canonical lookup column to the actual column name, if present."""
    by_lower = {c.lower(): c for c in lookup.columns}
    found = {}
    for canon, aliases in LOOKUP_ALIASES.items():
        for a in aliases:
            if a in by_lower:
                found[canon] = by_lower[a]
                break
    return found


def zone_coordinates(lookup: DataFrame, centers: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Each zone's map position: LocationID, lat, lon, Borough.

    Uses the lookup's own coordinates when both columns exist (a choice for the
    whole table), otherwise the borough centre; rows left without a position
    are dropped.  Raises when the id column is missing, or when neither
    coordinates nor a borough column exist.
    """
    cols = resolve_lookup_columns(lookup)
    if "LocationID" not in cols:
        raise ValueError("zone lookup has no LocationID column")
    zid = F.col(cols["LocationID"]).cast("int").alias("LocationID")
    borough = (F.col(cols["Borough"]).cast("string") if "Borough" in cols
               else F.lit(None).cast("string")).alias("Borough")
    if "lat" in cols and "lon" in cols:
        out = lookup.select(zid, F.col(cols["lat"]).cast("double").alias("lat"),
                            F.col(cols["lon"]).cast("double").alias("lon"), borough)
    else:
        if "Borough" not in cols:
            raise ValueError("zone lookup has neither coordinates nor a borough column")
        table = centers or BOROUGH_CENTERS
        spark = lookup.sparkSession
        cdf = spark.createDataFrame([(b, la, lo) for b, (la, lo) in table.items()],
                                    "__b string, lat double, lon double")
        out = (lookup.select(zid, borough)
               .join(broadcast_checked(cdf), F.col("Borough") == F.col("__b"), "inner")
               .select("LocationID", "lat", "lon", "Borough"))
    return out.dropna(subset=["LocationID", "lat", "lon"]).dropDuplicates(["LocationID"])


# Coordinates nest one level deeper in a MultiPolygon, so they are read as text first.
FEATURE_SCHEMA = "struct<properties: struct<LocationID: string>, geometry: struct<type: string, coordinates: string>>"
COLLECTION_SCHEMA = f"crs struct<properties: struct<name: string>>, features array<{FEATURE_SCHEMA}>"
# Files with one feature a line, which Spark reads in parts.
FEATURE_LINES = (".geojsonl", ".geojsonseq", ".ndjson")


def _named_crs(name: Column) -> Column:
    """"EPSG:<code>" from the ways in which boundary files write a coordinate system."""
    return (F.when(name.isNull() | name.contains("CRS84"), DEGREES)
            .otherwise(F.concat(F.lit("EPSG:"), F.regexp_extract(name, r"(\d+)$", 1))))


def scan_zone_shapes(spark: SparkSession, path: str, crs: str | None = None) -> DataFrame:
    """Read boundary vertices: feature_id, LocationID, ring, is_hole, seq, x, y, crs.

    Parquet vertex tables are read as they are; ``crs`` adds their coordinate
    system where they do not state one.  GeoJSON features of type Polygon or
    MultiPolygon (property ``LocationID``) become the same vertex rows, with
    the first ring of each polygon as its shell.  They come as collections
    (``.json``, ``.geojson``) or one a line (``.geojsonl``), and hold longitude
    and latitude in degrees unless ``crs`` or the file says otherwise.
    """
    kind = path.rstrip("/").lower()
    if kind.endswith(FEATURE_LINES):
        lines = spark.read.text(path).select(F.from_json("value", FEATURE_SCHEMA).alias("f"))
        features = lines.select("f", F.lit(crs or DEGREES).alias("crs"))
    elif kind.endswith((".json", ".geojson")):
        raw = spark.read.option("multiLine", True).schema(COLLECTION_SCHEMA).json(path)
        stated = F.lit(crs) if crs else _named_crs(F.col("crs.properties.name"))
        features = raw.select(stated.alias("crs"), F.explode("features").alias("f"))
    else:
        vertices = spark.read.parquet(path)
        return vertices.withColumn("crs", F.lit(crs)) if crs else vertices
    geometry = F.col("f.geometry")
    polygons = features.select(
        # A feature is known by its content, so a repeated one counts once.
        F.xxhash64("f.properties.LocationID", geometry["type"], geometry["coordinates"]).alias("feature_id"),
        F.col("f.properties.LocationID").cast("int").alias("LocationID"), "crs",
        F.when(geometry["type"] == "Polygon", F.array(F.from_json(geometry["coordinates"], "array<array<array<double>>>")))
        .otherwise(F.from_json(geometry["coordinates"], "array<array<array<array<double>>>>")).alias("polygons"))
    key = ["feature_id", "LocationID", "crs"]
    rings = (polygons.select(*key, F.posexplode("polygons").alias("part", "rings"))
             .select(*key, "part", F.posexplode("rings").alias("place", "points")))
    return (rings.select(*key, "part", "place", F.posexplode("points").alias("seq", "point"))
            .select("feature_id", "LocationID", (F.col("part") * 10000 + F.col("place")).cast("int").alias("ring"),
                    (F.col("place") > 0).alias("is_hole"), F.col("seq").cast("int").alias("seq"),
                    F.col("point")[0].alias("x"), F.col("point")[1].alias("y"), "crs"))
