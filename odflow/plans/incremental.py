"""Keeping a stored trip cube current as trip files are delivered and corrected.

A ``CubeStore`` is a folder with three Parquet tables:

* ``cells/delivery=D``           -- trips per delivered file and cube cell, as delivery D brought them
* ``cube/delivery=D/trip_month`` -- the cube cells of the months that delivery D touched
* ``manifest``                   -- what each committed delivery did, partitioned by ``version``

Every delivery is counted once, per file and cell, and the counts are added to
the stored cells of the months it touches: its own month and the one or two
before it (late filings), so only those are rewritten, whatever the length of
the history.  Because the counts of each file are kept, a file that comes again
in corrected form takes its old counts back first.

A delivery writes to folders of its own and commits by adding its rows to the
manifest.  A stop before that leaves folders that no reader lists, so a restart
never double counts and readers always see a complete version.  Earlier folders
are kept for audit and rollback; retention is left to the owner of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.calendar import DEFAULT_YEARS
from odflow.operators.cleaning import keep_rule
from odflow.operators.cube import CUBE_COLUMNS, CUBE_KEYS, merge_cubes, pickup_keys
from odflow.session import broadcast_checked
from odflow.sources.published import add_entries, read_entries
from odflow.sources.tables import SCHEMAS

# The number of delivered files stays in the thousands; beyond this the
# manifest is joined with a shuffle instead of a broadcast.
MANIFEST_BROADCAST_ROWS = 1_000_000
# kind is file, correction, month or batch; folder names the delivery that holds
# it, and is null for a month without trips.
MANIFEST_SCHEMA = "version int, kind string, name string, folder string"
CELLS_SCHEMA = "source_file string, trip_date date, pickup_hour int, PULocationID int, DOLocationID int, count long, delivery string"


def file_cells(trips: DataFrame, years: Iterable[int] = DEFAULT_YEARS, by: Iterable[str] = ("source_file",)) -> DataFrame:
    """Trips per delivered file and cube cell, from one pass over the rows.

    Rows that fail a rule are counted under null keys, so a file without valid
    trips is known too.
    """
    keep = keep_rule(years)
    return (pickup_keys(trips).select(*by, *(F.when(keep, F.col(c)).alias(c) for c in CUBE_KEYS))
            .groupBy(*by, *CUBE_KEYS).agg(F.count("*").alias("count")))


class CubeStore:
    """A month-partitioned trip cube with a manifest of deliveries."""

    def __init__(self, spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.years = tuple(years)

    def manifest(self) -> DataFrame:
        """What has been committed."""
        return read_entries(self.spark, f"{self.root}/manifest", MANIFEST_SCHEMA)

    def version(self) -> int:
        """The latest committed version, 0 for an empty store."""
        return int(self.manifest().agg(F.max("version")).first()[0] or 0)

    def month_folders(self) -> dict[str, str]:
        """Each stored month (first day, ISO text) with the delivery that holds it.

        One row per month of history, so the map stays small.
        """
        newest = self.manifest().where("kind = 'month'").groupBy("name").agg(F.max_by("folder", "version").alias("folder"))
        return {name: folder for name, folder in newest.where("folder is not null").collect()}

    def _read_months(self, months: dict[str, str]) -> DataFrame:
        if not months:
            return self.spark.createDataFrame([], SCHEMAS["trip_cube"])
        paths = [f"{self.root}/cube/delivery={folder}/trip_month={month}" for month, folder in sorted(months.items())]
        return (self.spark.read.option("basePath", f"{self.root}/cube").schema(SCHEMAS["trip_cube"])
                .parquet(*paths).select(*CUBE_COLUMNS))

    def current(self) -> DataFrame:
        """The whole cube as of the latest committed version."""
        return self._read_months(self.month_folders())

    def merged_files(self) -> DataFrame:
        return self.manifest().where("kind = 'file'").select(F.col("name").alias("source_file")).distinct()

    def merge(self, trips: DataFrame, batch: str | None = None) -> int:
        """Merge reconciled trip rows that are new to the store; returns the new version.

        ``trips`` must carry ``source_file``.  Without ``batch``, rows of
        already merged files are ignored.  A stream names its ``batch``: all
        its rows are merged, also further rows of a known file, unless that
        very batch has been merged before.  Returns the unchanged version when
        nothing is new.
        """
        if batch is None:
            known = broadcast_checked(self.merged_files(), MANIFEST_BROADCAST_ROWS)
            return self._take_in(trips.join(known, "source_file", "left_anti"))
        if self.manifest().where((F.col("kind") == "batch") & (F.col("name") == batch)).isEmpty():
            return self._take_in(trips, batch)
        return self.version()

    def correct(self, trips: DataFrame, files: Iterable[str] = ()) -> int:
        """Merge files that replace earlier versions of themselves; returns the new version.

        All rows of a file have to come together.  Its earlier trips are taken
        back from every month they were counted in.  Files not seen before are
        added, and a correction that comes twice changes nothing.  ``files``
        names corrected files that may have no rows left.
        """
        return self._take_in(trips, replaced=files)

    def _counted(self, files: DataFrame) -> DataFrame:
        """The cells that ``files`` (source_file) have in the cube now."""
        rows = self.manifest().join(files, F.col("name") == F.col("source_file"))
        since = rows.where("kind = 'correction'").groupBy("source_file").agg(F.max("version").alias("since"))
        live = (rows.where("kind = 'file'").join(since, "source_file", "left").where("version >= coalesce(since, 0)")
                .select("source_file", F.col("folder").alias("delivery")))
        # One name per delivery that holds one of the files.
        folders = [row[0] for row in live.select("delivery").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], CELLS_SCHEMA)
        cells = (self.spark.read.option("basePath", f"{self.root}/cells").schema(CELLS_SCHEMA)
                 .parquet(*(f"{self.root}/cells/delivery={folder}" for folder in folders)))
        return cells.join(broadcast_checked(live, MANIFEST_BROADCAST_ROWS), ["source_file", "delivery"], "left_semi")

    def _take_in(self, trips: DataFrame, batch: str | None = None, replaced: Iterable[str] | None = None) -> int:
        version, delivery = self.version(), uuid.uuid4().hex[:12]
        path = f"{self.root}/cells/delivery={delivery}"
        file_cells(trips, self.years).write.parquet(path)
        cells = self.spark.read.schema(CELLS_SCHEMA).parquet(path).drop("delivery")
        # File names of one delivery are few; they become manifest rows.
        names = sorted({row[0] for row in cells.select("source_file").distinct().collect()} | set(replaced or ()))
        if not names:
            return version
        changes = cells
        if replaced is not None:
            old = self._counted(self.spark.createDataFrame([(name,) for name in names], "source_file string"))
            changes = cells.unionByName(old.drop("delivery").withColumn("count", -F.col("count")))
        changes = changes.where("trip_date is not null")
        month = F.trunc("trip_date", "month").cast("string")
        touched = [row[0] for row in changes.select(month).distinct().collect()]
        stored = self.month_folders()
        merged = merge_cubes(self._read_months({m: stored[m] for m in touched if m in stored}), changes, years=self.years)
        target = f"{self.root}/cube/delivery={delivery}"
        (merged.where("count > 0").withColumn("trip_month", month).repartition("trip_month")
         .write.partitionBy("trip_month").parquet(target))
        left = {row[0] for row in self.spark.read.schema("trip_month string").parquet(target).distinct().collect()}
        rows = [("file", name, delivery) for name in names] + [("month", m, delivery if m in left else None) for m in touched]
        rows += [("correction", name, delivery) for name in names] if replaced is not None else []
        rows += [("batch", batch, delivery)] if batch is not None else []
        self._commit([(version + 1, *row) for row in rows])
        return version + 1

    def _commit(self, rows: list[tuple]) -> None:
        add_entries(self.spark, f"{self.root}/manifest", rows, MANIFEST_SCHEMA)


def rebuild_equals(store_cube: DataFrame, full_cube: DataFrame) -> DataFrame:
    """Cells where a stored cube and a full rebuild disagree (empty when equal)."""
    a = store_cube.select(*CUBE_KEYS, F.col("count").alias("a"))
    b = full_cube.select(*CUBE_KEYS, F.col("count").alias("b"))
    return a.join(b, list(CUBE_KEYS), "full_outer").where(
        ~F.coalesce(F.col("a") == F.col("b"), F.lit(False)))
