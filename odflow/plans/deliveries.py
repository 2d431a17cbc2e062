"""Taking in trip files of mixed quality.

Each delivered file is judged by its own columns.  Files that lack a required
column are set aside and named in the report; the trips of all others are
counted, whatever types their columns have.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.calendar import DEFAULT_YEARS
from odflow.operators.cube import merge_cubes
from odflow.plans.incremental import file_cells
from odflow.session import scratch_path
from odflow.sources.published import ResultFolder
from odflow.sources.trips import file_layouts, missing_columns, reconcile_trips, source_file

REPORT_SCHEMA = "layout string, source_file string, rows long, missing string, kept long"


def take_in_deliveries(spark: SparkSession, inputs: Mapping[str, str], out_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    """Publish the trip cube of all complete files in ``out_dir`` and report on every file.

    ``inputs`` maps the name of each layout to its folder of Parquet files.
    Returns layout, source_file, rows, missing and kept: the required columns
    that the file lacks, in alphabetical order, and the rows that reached the
    cube, which is null for files set aside.  A column full of nulls is not
    missing.  Rows are read once.
    """
    complete, reports = [], []
    for layout, path in inputs.items():
        for schema, files in file_layouts(spark, path):
            rows = spark.read.schema(schema).parquet(*files)
            missing = missing_columns(schema)
            if missing:
                reports.append(rows.groupBy(F.lit(layout).alias("layout"), source_file(rows)).agg(F.count("*").alias("rows"))
                               .select("layout", "source_file", "rows", F.lit(",".join(sorted(missing))).alias("missing"),
                                       F.lit(None).cast("long").alias("kept")))
            else:
                complete.append(reconcile_trips(rows, path).withColumn("layout", F.lit(layout)))
    results = ResultFolder(spark, out_dir)
    if complete:
        stored = scratch_path(spark, "delivered-cells")
        file_cells(reduce(DataFrame.unionByName, complete), years, by=["layout", "source_file"]).write.parquet(stored)
        cells = spark.read.parquet(stored)
        reports.append(cells.groupBy("layout", "source_file").agg(
            F.sum("count").alias("rows"), F.lit("").alias("missing"),
            F.coalesce(F.expr("sum(count) filter (where trip_date is not null)"), F.lit(0)).alias("kept")))
        results.write("trip_cube", merge_cubes(cells.where("trip_date is not null"), years=years))
        results.publish()
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], REPORT_SCHEMA)
