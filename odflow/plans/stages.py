"""Input tables of a folder and the stage results derived from them.

A folder holds the raw inputs as ``<name>.parquet``: ``taxi_trips`` and
``taxi_trips_early`` (the two delivered trip layouts), ``taxi_zones_lookup``
and ``taxi_zone_shapes``.  Stage results that many queries share (the trip
cube, zone centroids, clustering fits) are computed once per Spark
application and folder, written as Parquet below the shared checkpoint folder
and read back, so later queries start from the stored stage and a lost
executor never recomputes the stage's lineage.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from odflow.session import scratch_path
from odflow.sources.tables import read_table, write_table
from odflow.sources.trips import scan_trips

TRIP_TABLES = ("taxi_trips", "taxi_trips_early")
LOOKUP_TABLE = "taxi_zones_lookup"
SHAPES_TABLE = "taxi_zone_shapes"

_lock = threading.Lock()
_stages: dict[tuple[str, str, str], DataFrame] = {}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trip_paths(tables_dir: str) -> list[str]:
    return [table_path(tables_dir, t) for t in TRIP_TABLES]


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def trips(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Both trip layouts reconciled into one DataFrame (lazy)."""
    return scan_trips(spark, trip_paths(tables_dir), keep)


def _inputs_now(spark: SparkSession, tables_dir: str) -> str:
    """The folder with the size and time of each input, so new input means new stages."""
    marks = []
    for name in (*TRIP_TABLES, LOOKUP_TABLE, SHAPES_TABLE):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            marks.append(f"{name} {files.getContentSummary(path).getLength()} {files.getFileStatus(path).getModificationTime()}")
    return "\n".join([tables_dir.rstrip("/"), *marks])


def stored_stage(spark: SparkSession, tables_dir: str, name: str,
                 build: Callable[[], DataFrame], schema_name: str | None = None,
                 partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> DataFrame:
    """Compute a stage once per application and state of the inputs; keep it as Parquet.

    ``partition_by`` names low-cardinality columns that readers filter on, so
    their filters prune whole folders; ``sort_within`` orders the rows of each
    file (a local sort, no shuffle) so range filters on those columns skip
    row groups by their min/max statistics.
    """
    key = (spark.sparkContext.applicationId, _inputs_now(spark, tables_dir), name)
    with _lock:
        cached = _stages.get(key)
    if cached is not None:
        return cached
    path = scratch_path(spark, f"stage-{name}")
    write_table(build(), path, partition_by=partition_by, sort_within=sort_within)
    df = read_table(spark, path, schema_name)
    with _lock:
        _stages.setdefault(key, df)
        return _stages[key]


def forget_stages() -> None:
    """Drop the per-application stage registry (the stored files stay)."""
    with _lock:
        _stages.clear()
