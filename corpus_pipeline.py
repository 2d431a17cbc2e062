"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents that the
stage before it kept.  ``run`` writes every stage's result as Parquet and
reads it again, so a stage never recomputes an earlier one.

``docs`` has to come straight from Parquet files.  The dedup stages know a row
by its file and its place there, because ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.llm import exact_dedup, near_dedup, passage_dedup, quality, queries
from odflow.llm.tables import stored
from odflow.session import scratch_path

ROWS_PER_FILE = 1 << 40
# About fifty words: a passage this long that stands in several places goes.
PASSAGE_BYTES = 256


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, the same on each read."""
    file = F.col("_metadata.file_path").alias("__file")
    files = stored(docs.select(file).distinct().withColumn("__first", (F.row_number().over(Window.orderBy("__file")) - 1) * F.lit(ROWS_PER_FILE)),
                   "files")
    return (docs.select("*", file, F.col("_metadata.row_index").alias("__index")).join(F.broadcast(files), "__file")
            .select(*docs.columns, (F.col("__first") + F.col("__index")).alias("__row")))


def _first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The row of each group (doc_id, group) that comes first by ``order``, then by id; missing ids come last."""
    place = F.struct(*order, F.col("doc_id").isNull(), "doc_id", "__row")
    first = (rows.select("__row", place.alias("place")).join(groups.select(F.col("doc_id").alias("__row"), "group"), "__row")
             .groupBy("group").agg(F.min("place").alias("place")).select("place.__row"))
    return rows.join(first, "__row", "left_semi").drop("__row")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that the line field scores as good, learned from ``labels``."""
    field = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, field, out="__score").where(F.col("__score") >= queries.GOOD).drop("__score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for blanks."""
    rows = _numbered(docs)
    groups = exact_dedup.exact_duplicates(rows, id_col="__row").withColumn("group", F.col("keep_id"))
    return _first_of_each(rows, groups, -F.char_length(F.coalesce("text", F.lit("")))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = _numbered(docs)
    groups = near_dedup.near_duplicates(rows, id_col="__row").withColumn("group", F.col("component_id"))
    return _first_of_each(rows, groups).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that stand in several places.

    A character cut in half at the edge of a passage goes with the passage.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = passage_dedup.remove_repeats(_numbered(docs), PASSAGE_BYTES, id_col="__row", carry=rest, characters=True)
    kept = found.select(F.col("kept").cast("string").alias("text"), "carried.*")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in training sequences of 2048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
