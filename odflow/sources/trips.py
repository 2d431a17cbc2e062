"""Reading raw trip records in either delivered file layout.

Monthly files have drifted over time: older files store zone ids, vendor and
passenger counts as 64-bit integers and spell the airport fee ``Airport_fee``.
Each input is read with its own schema, checked for the columns the jobs need,
cast to one layout and unioned by name.  Only the needed columns are selected,
so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odflow.session import equal_rows_together

# Columns every trip file must carry, with the type each is cast to.
REQUIRED_TRIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("fare_amount", "double"),
    ("trip_distance", "double"),
    ("passenger_count", "double"),
)

SOURCE_FILE = "source_file"


class MissingColumnsError(ValueError):
    """A trip input lacks required columns."""


def missing_columns(schema: StructType) -> list[str]:
    """The required columns that a trip file of this schema lacks."""
    present = {f.name.lower() for f in schema.fields}
    return [c for c, _ in REQUIRED_TRIP_COLUMNS if c.lower() not in present]


def require_columns(df: DataFrame, names: Iterable[str], where: str) -> None:
    """Raise naming the input and every required column it lacks.

    Names match ignoring case, as Spark resolves them; extra columns are fine.
    """
    present = {f.name.lower() for f in df.schema.fields}
    missing = [n for n in names if n.lower() not in present]
    if missing:
        raise MissingColumnsError(f"Missing columns in {where}: {missing}")


def source_file(df: DataFrame) -> Column:
    """The name of the delivered file: its own column, or the name of the file read."""
    for field in df.schema.fields:
        if field.name.lower() == SOURCE_FILE:
            return F.col(field.name).cast("string").alias(SOURCE_FILE)
    return F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias(SOURCE_FILE)


def reconcile_trips(df: DataFrame, where: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the required columns, cast to the common layout.

    ``source_file`` is kept when present (else filled from the input file
    name), plus any extra ``keep`` columns that exist.  A number that is NaN
    where an id belongs is a missing id; times may come as text.
    """
    require_columns(df, [c for c, _ in REQUIRED_TRIP_COLUMNS], where)
    present = {f.name.lower(): f.name for f in df.schema.fields}
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")}

    def cast(name: str, kind: str) -> Column:
        given = F.col(present[name.lower()])
        if kind == "int" and present[name.lower()] in floating:
            given = F.when(~F.isnan(given), given)
        return given.cast(kind).alias(name)

    cols = [cast(c, t) for c, t in REQUIRED_TRIP_COLUMNS]
    cols.append(source_file(df))
    for extra in keep:
        if extra.lower() in present and extra != SOURCE_FILE:
            cols.append(F.col(present[extra.lower()]).alias(extra))
    return df.select(*cols)


def file_layouts(spark: SparkSession, path: str) -> list[tuple[StructType, list[str]]]:
    """The files of an input, grouped by schema.

    Footers are read side by side, so a folder of many files takes little
    longer than one.
    """
    def read(files: Sequence[str]) -> DataFrame:
        return spark.read.option("recursiveFileLookup", "false").option("pathGlobFilter", "*.parquet").parquet(*files)

    files = sorted(read([path]).inputFiles())
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda f: read([f]).schema, files)) if len(files) > 1 else [read([path]).schema for _ in files]
    layouts: dict[str, tuple[StructType, list[str]]] = {}
    for file, schema in zip(files, schemas):
        layouts.setdefault(schema.json(), (schema, []))[1].append(file)
    return list(layouts.values())


def scan_trips(spark: SparkSession, paths: str | Sequence[str], keep: Sequence[str] = (), copies: bool = True) -> DataFrame:
    """Read every trip input and union them in one layout.

    Each path is a Parquet file, a folder of files, or a glob.  Files are read
    with their own schema, so integer and floating columns never meet in one
    reader and a column that one file lacks is not taken for null.  An error
    names every file without a required column and what it lacks.  Folders are
    read non-recursively and only their ``*.parquet`` files are taken.  Without
    ``copies``, rows of an input that are equal in all columns count once.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        raise ValueError("no trip inputs given")
    parts, faults = [], []
    for path in paths:
        for schema, files in file_layouts(spark, path):
            missing = missing_columns(schema)
            if missing:
                faults += [f"{file}: {missing}" for file in files]
            else:
                rows = spark.read.schema(schema).parquet(*files)
                if not copies:
                    rows = equal_rows_together(rows).distinct().drop("__row")
                parts.append(reconcile_trips(rows, path, keep))
    if faults:
        raise MissingColumnsError("Missing columns in " + "; ".join(faults))
    if not parts:
        raise ValueError(f"no Parquet files in {list(paths)}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_raw_trips(spark: SparkSession, paths: str | Sequence[str]) -> list[tuple[str, DataFrame]]:
    """The inputs as read, every column, one DataFrame per path (for audits)."""
    if isinstance(paths, str):
        paths = [paths]
    return [(p, spark.read.parquet(p)) for p in paths]
