"""Near-duplicate vectors from products of int8 tiles with error bounds.

The vectors of a group are dealt into tiles, and each pair of tiles is one
unit of work.  Rounded to 8 bits, a pair's product is off by no more than the
rounding errors of its two vectors allow.  Only pairs for which that leaves
the threshold in doubt are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import connected_components, stored

TILE_ROWS = 2048
PAIRS_AT_ONCE = 1 << 18
# Products of int8 numbers are exact in 32-bit floats for this many dimensions.
EXACT_WIDTH = 1024


class Tile:
    """Unit vectors with their 8-bit form and the norm of the rounding error."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.unit).max(axis=1) / 127
        codes = np.rint(self.unit / self.scale[:, None])
        self.error = np.sqrt(((self.unit - codes * self.scale[:, None]) ** 2).sum(axis=1))
        self.codes = codes.astype(np.int8)


def similar(a: Tile, b: Tile, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold``, as a matrix."""
    product = np.zeros((len(a.codes), len(b.codes)))
    for at in range(0, a.codes.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        product += a.codes[:, part].astype(np.float32) @ b.codes[:, part].astype(np.float32).T
    product *= a.scale[:, None] * b.scale
    bound = a.error[:, None] * (1 + b.error) + b.error + 1e-9
    found = product - bound >= threshold
    rows, cols = np.nonzero(~found & (product + bound >= threshold))
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        i, j = rows[at:at + PAIRS_AT_ONCE], cols[at:at + PAIRS_AT_ONCE]
        found[i, j] = np.einsum("ij,ij->i", a.unit[i], b.unit[j]) >= threshold
    return found


def _roots(ids: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """The smallest id that each vector of a tile pair reaches within it."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, rows, before[cols])
        np.minimum.at(root, cols, root[rows])
        if (root == before).all():
            return root


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label", tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of one non-null group and equal length are linked when their
    cosine reaches ``threshold``.  Null, empty and zero vectors, and those
    with null or non-finite components, link with nothing and stay.  Rows that
    repeat an id are never linked with each other, and their links add up.
    Every pair of a group is compared; the work grows with its square, spread
    over tile pairs of bounded size.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(group_col).alias("__group"),
                          F.col(vector_col).cast("array<double>").alias("__vector"))
    usable = rows.where(F.col("__group").isNotNull() & (F.size("__vector") > 0) & F.exists("__vector", lambda x: x != 0)
                        & F.forall("__vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    key = ["__group", "__width"]
    usable = usable.withColumn("__width", F.size("__vector"))
    tiles = stored(usable.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("__tiles")), "tiles")
    packed = stored(usable.join(tiles, key).withColumn("__tile", F.pmod(F.xxhash64("vec_id"), F.col("__tiles")).cast("int"))
                    .groupBy(*key, "__tiles", "__tile")
                    .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("__vector")).alias("values")), "packed")
    pairs = (packed.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__tiles") - 1)))
             .select(*key, F.least("__tile", "__other").alias("__a"), F.greatest("__tile", "__other").alias("__b"), "ids", "values"))

    def compare(table: pa.Table) -> pa.Table:
        sides = []
        for ids, values in zip(table.column("ids"), table.column("values")):
            ids = np.array(ids.values)
            sides.append((ids, Tile(np.array(values.values).reshape(len(ids), -1))))
        (left, a), (right, b) = sides[0], sides[-1]
        if len(sides) == 1 and table.column("__a")[0] != table.column("__b")[0]:
            return pa.table({"vec_id": left[:0], "n_links": np.zeros(0, np.int64), "root": left[:0]})
        linked = similar(a, b, threshold) & (left[:, None] != right)
        own = len(sides) == 1
        ids = left if own else np.concatenate([left, right])
        links = linked.sum(axis=1) if own else np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        i, j = np.nonzero(linked)
        root = _roots(ids, i, j if own else j + len(left))
        some = links > 0
        return pa.table({"vec_id": ids[some], "n_links": links[some].astype(np.int64), "root": root[some]})

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = stored(pairs.groupBy(*key, "__a", "__b").applyInArrow(compare, f"vec_id {kind}, n_links long, root {kind}"), "links")
    components = connected_components(found, "vec_id", "root").withColumnRenamed("id", "vec_id")
    return (rows.select("vec_id").join(found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left")
            .join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
