"""Result tables that other applications read while new ones are made.

A ``ResultFolder`` holds complete sets of tables.  Each run writes its tables
under their fixed names into a set of its own and publishes the set last, by
adding one small file to the ``published`` table.  Readers follow the newest
entry there, so they see either all tables of the earlier run or all of the new
one.  A run that stops midway leaves the earlier set in place.

Applications without this library read ``published`` as Parquet and take the
folder with the highest version; below it, each table has its own name.  Earlier
sets stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from odflow.sources.tables import read_table, write_table

ENTRY_SCHEMA = "version long, folder string, table_name string"


def read_entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that commits add small files to; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_entries(spark: SparkSession, path: str, rows: Iterable[tuple], schema: str) -> None:
    """Commit rows as one file, so that a stop leaves either all of them or none."""
    spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(path)


class ResultFolder:
    """Tables under fixed names, replaced together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._next = f"tables-{uuid.uuid4().hex[:12]}"
        self._written: list[str] = []

    def _entries(self) -> DataFrame:
        return read_entries(self.spark, f"{self.root}/published", ENTRY_SCHEMA)

    def write(self, name: str, table: DataFrame, **layout) -> DataFrame:
        """Add a table to the next set and read it back; ``layout`` as in ``write_table``."""
        path = f"{self.root}/{self._next}/{name}"
        write_table(table, path, **layout)
        self._written.append(name)
        return read_table(self.spark, path, name)

    def publish(self) -> None:
        """Let readers see the tables written since the last call, in place of the set before."""
        version = (self._entries().agg(F.max("version")).first()[0] or 0) + 1
        add_entries(self.spark, f"{self.root}/published", [(version, self._next, name) for name in self._written], ENTRY_SCHEMA)
        self._next, self._written = f"tables-{uuid.uuid4().hex[:12]}", []

    def tables(self) -> dict[str, str]:
        """Names and paths of the published tables."""
        entries = self._entries()
        newest = entries.agg(F.max("version")).first()[0]
        # One row per table of the set.
        return {name: f"{self.root}/{folder}/{name}" for _, folder, name in entries.where(F.col("version") == F.lit(newest)).collect()}

    def read(self, name: str) -> DataFrame:
        paths = self.tables()
        if name not in paths:
            raise ValueError(f"no table {name} is published in {self.root}; there are {sorted(paths)}")
        return read_table(self.spark, paths[name], name)
