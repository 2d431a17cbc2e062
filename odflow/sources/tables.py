"""Stage tables: typed schemas, Parquet writes and reads.

Each stage writes its result as a new Parquet folder, and later stages read it back with a declared schema so a drifted
file fails loudly instead of being reinterpreted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _D, _S, _B, _DT = (T.IntegerType(), T.LongType(), T.DoubleType(),
                           T.StringType(), T.BooleanType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERIOD_COLUMNS = ("morning_rush", "late_morning", "lunch", "afternoon",
                  "evening_rush", "evening", "night")

SCHEMAS: dict[str, T.StructType] = {
    "trip_cube": _schema(("trip_date", _DT), ("pickup_hour", _I), ("PULocationID", _I),
                         ("DOLocationID", _I), ("pickup_day", _I), ("is_public_holiday", _B),
                         ("day_type", _S), ("time_period", _S), ("count", _L)),
    "zone_centroids": _schema(("LocationID", _I), ("latitude", _D), ("longitude", _D)),
    "cluster_flows": _schema(("trip_date", _DT), ("pickup_hour", _I), ("pickup", _I),
                             ("dropoff", _I), ("is_public_holiday", _B), ("count", _L),
                             ("pickup_latitude", _D), ("pickup_longitude", _D),
                             ("dropoff_latitude", _D), ("dropoff_longitude", _D),
                             ("Clustering", _S)),
    "hub_centers": _schema(("time_period", _S), ("cluster_id", _I), ("center_lat", _D),
                           ("center_lon", _D)),
    "hub_strength": _schema(("time_period", _S), ("cluster_id", _I), ("total_pickups", _L),
                            ("center_lat", _D), ("center_lon", _D)),
    "hub_members": _schema(("time_period", _S), ("PULocationID", _I), ("total_pickups", _L),
                           ("cluster_id", _I), ("center_lat", _D), ("center_lon", _D)),
    "od_network": _schema(("pickup", _I), ("dropoff", _I), ("morning", _L), ("midday", _L),
                          ("evening", _L), ("night", _L), ("total_trips", _L)),
    "od_profile": _schema(("pickup", _I), ("dropoff", _I), ("hour_bin", _S), ("trip_count", _L)),
    "hub_routes": _schema(("time_period", _S), ("cluster_id", _I), ("DOLocationID", _I),
                          ("num_trips", _L)),
    "variable_corridors": _schema(("cluster_id", _I), ("DOLocationID", _I),
                                  *[(p, _L) for p in PERIOD_COLUMNS],
                                  ("max_volume", _L), ("min_nonzero_volume", _L),
                                  ("volume_ratio", _D), ("periods_with_flow", _I)),
    "ranked_routes": _schema(("time_period", _S), ("cluster_id", _I), ("DOLocationID", _I),
                             ("total_trips", _L), ("center_lat", _D), ("center_lon", _D),
                             ("origin_cluster", _I), ("rank", _I)),
}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, which must not exist yet.

    Nothing is ever replaced, so a stored table always equals one complete
    run.  ``sort_within`` orders rows inside each output file (the stored
    order of a table that promises one).
    """
    w = df
    if sort_within:
        w = w.sortWithinPartitions(*partition_by, *sort_within)
    writer = w.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a stage table, with its declared schema when ``name`` is known."""
    reader = spark.read
    if name is not None and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)
