"""The trip cube and hourly pickups kept current from a stream of delivered files.

Both trip layouts are read with Structured Streaming's file source, so each
file is picked up once and the source's progress lives in the query's
checkpoint.  Every micro-batch is cleaned and handed to ``foreachBatch``,
which sums it into a versioned store (``odflow.plans.incremental``): the
store's manifest of merged source files makes the sink idempotent, so a batch
replayed after a restart is not counted again.

No watermark is used: files can arrive in any order and a trip can be filed
months after its pickup, so no row is ever too late.  State lives in the
stored table, not in the streaming state store, and grows with the number of
cells (dates x hours x zone pairs), not with the number of trips.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.functions.calendar import DEFAULT_YEARS
from odflow.operators.cleaning import keep_rule
from odflow.plans import stages
from odflow.plans.incremental import CubeStore
from odflow.session import file_status, scratch_path
from odflow.sources.published import add_entries, read_entries
from odflow.sources.tables import write_table
from odflow.sources.trips import reconcile_trips

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("PULocationID", T.IntegerType(), True),
    T.StructField("trips", T.LongType(), True),
])
HOURLY_COMMIT_SCHEMA = "version long, batch string, level int, folder string"
# Tables of one level that are merged into one of the next.
FANOUT = 8


def trip_stream(spark: SparkSession, paths: Sequence[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of reconciled trips from every input path.

    Each path is a folder of files of one layout (or a single file); its
    schema is taken from the files already there, as a file stream needs a
    declared schema.
    """
    parts = []
    for p in paths:
        schema = spark.read.parquet(p).schema
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, name = p.rstrip("/").rsplit("/", 1)
        if file_status(spark, p).isFile():
            # A single file: watch its folder for that name only.
            reader = reader.option("pathGlobFilter", name)
            source = folder
        else:
            source = p
        parts.append(reconcile_trips(reader.parquet(source), p))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_cube_stream(spark: SparkSession, paths: Sequence[str], store_root: str,
                    checkpoint: str, available_now: bool = True, years=DEFAULT_YEARS):
    """Start (or resume) the stream that keeps the cube at ``store_root`` current.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and returns the streaming query handle.
    """
    store = CubeStore(spark, store_root, years)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch=f"{checkpoint}#{batch_id}")

    writer = (trip_stream(spark, paths).writeStream
              .foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_trip_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cube stream over the folder's trip inputs and return the stored cube."""
    root = scratch_path(spark, "cube-stream")
    run_cube_stream(spark, stages.trip_paths(tables_dir), f"{root}/store", f"{root}/checkpoint")
    return CubeStore(spark, f"{root}/store").current()


class HourlyPickupStore:
    """Trips per (pickup hour window, pickup zone), merged batch by batch.

    Each batch writes a small table of partial counts.  As soon as a level has
    ``FANOUT`` tables they are added up into one table of the next level, so
    readers open few tables and each count is rewritten a few times only.  A
    batch commits by listing all tables that are valid from then on, together
    with its own name; a batch that is replayed finds its name and changes
    nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        return read_entries(self.spark, f"{self.root}/commits", HOURLY_COMMIT_SCHEMA)

    def _live(self, commits: DataFrame) -> tuple[int, list[tuple[int, str]]]:
        """The newest version and its tables (level, folder), a few per level."""
        version = commits.agg(F.max("version")).first()[0] or 0
        return version, [tuple(row) for row in commits.where(F.col("version") == version).select("level", "folder").collect()]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], HOURLY_SCHEMA)
        parts = self.spark.read.schema(HOURLY_SCHEMA).parquet(*(f"{self.root}/counts/{folder}" for folder in folders))
        return parts.groupBy("window_start", "PULocationID").agg(F.sum("trips").alias("trips"))

    def _write(self, counts: DataFrame) -> str:
        folder = uuid.uuid4().hex[:12]
        write_table(counts, f"{self.root}/counts/{folder}")
        return folder

    def write_batch(self, partial: DataFrame, batch: str) -> None:
        """Add the counts of a batch, unless a batch of that name is in already."""
        commits = self._commits()
        if not commits.where(F.col("batch") == batch).isEmpty():
            return
        version, live = self._live(commits)
        live.append((0, self._write(partial)))
        level = 0
        while len(full := [folder for at, folder in live if at == level]) >= FANOUT:
            live = [table for table in live if table[0] != level] + [(level + 1, self._write(self._read(full)))]
            level += 1
        add_entries(self.spark, f"{self.root}/commits", [(version + 1, batch, *table) for table in live], HOURLY_COMMIT_SCHEMA)

    def current(self) -> DataFrame:
        return self._read([folder for _, folder in self._live(self._commits())[1]])


def hourly_pickups(trips: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Kept trips per (pickup hour window, pickup zone)."""
    kept = trips.where(keep_rule(years))
    # Subtracting keeps the wall-clock time; truncating would pass through the
    # session's time zone and shift hours that a clock change skips.
    hour = F.expr("tpep_pickup_datetime - make_dt_interval(0, 0, minute(tpep_pickup_datetime), "
                  "extract(second from tpep_pickup_datetime))")
    return (kept.groupBy(hour.alias("window_start"), "PULocationID")
            .agg(F.count(F.lit(1)).cast("long").alias("trips")))


def run_hourly_stream(spark: SparkSession, paths: Sequence[str], store_root: str,
                      checkpoint: str, available_now: bool = True):
    """Start (or resume) the stream of hourly pickups per zone."""
    store = HourlyPickupStore(spark, store_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(hourly_pickups(batch), f"{checkpoint}#{batch_id}")

    writer = (trip_stream(spark, paths).writeStream
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly pickup stream over the folder's trip inputs and return the table."""
    root = scratch_path(spark, "hourly-stream")
    run_hourly_stream(spark, stages.trip_paths(tables_dir), f"{root}/store", f"{root}/checkpoint")
    return HourlyPickupStore(spark, f"{root}/store").current()
