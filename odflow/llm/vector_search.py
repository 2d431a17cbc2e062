"""Approximate nearest neighbours with learned partitions.

Among a sample, every vector is linked to its nearest ones, and this graph is
halved again and again into parts of equal size that few links cross.  A small
classifier then learns in which parts the neighbours of a vector lie.  It deals
all vectors into the parts and sends each query to the most probable ones,
where inner products are computed in full.

How many parts a query visits follows from the wanted recall, measured on
sampled vectors that the classifier has not seen.  Where vectors have no
structure at all, that is most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.tables import stored

NEAREST = 20
RECALL = 0.97
# The index is fitted on about this many vectors, whatever the size of the table.
SAMPLE = 16_384
PARTS, SAMPLED_PER_PART = 32, 256
SPREADS, STEPS, RATE = 40, 150, 0.05
# A unit of work compares up to about this many vectors and queries.
TILE_ROWS = 4096
QUERIES_AT_ONCE, PAIRS_AT_ONCE = 256, 1 << 16


def neighbours(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` vectors with the largest inner product for each query, but not its ``own``."""
    found = []
    for at in range(0, len(queries), 128):
        product = queries[at:at + 128] @ vectors.T
        product[np.arange(len(product)), own[at:at + 128]] = -np.inf
        found.append(np.argpartition(-product, count - 1, axis=1)[:, :count].copy())
    return np.concatenate(found)


def balanced_parts(links: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal size that few links cross; ``parts`` is a power of two.

    Values spread along the links from random ones until they only vary
    between weakly linked regions; the median halves them.
    """
    random = np.random.default_rng(1)
    part = np.zeros(len(links), np.int64)
    for _ in range(parts.bit_length() - 1):
        inside = part[links] == part[:, None]
        weight = np.maximum(inside.sum(axis=1), 1)
        value = random.standard_normal(len(links))
        for _ in range(SPREADS):
            value = value + (value[links] * inside).sum(axis=1) / weight
            value -= (np.bincount(part, value) / np.bincount(part))[part]
            value /= np.abs(value).max() + 1e-300
        order = np.lexsort((value, part))
        place = np.arange(len(order)) - np.searchsorted(part[order], part[order])
        part[order] = 2 * part[order] + (2 * place >= np.bincount(part)[part[order]])
    return part


@dataclass
class Router:
    """A linear classifier of vectors into parts, and the probability a query has to cover."""

    weights: np.ndarray
    cover: float = 1.0

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        score = vectors @ self.weights[:-1] + self.weights[-1]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def before(self, vectors: np.ndarray) -> np.ndarray:
        """How probable the parts are together that come before each part."""
        chance = self.probabilities(vectors)
        order = np.argsort(-chance, axis=1, kind="stable")
        ranked = np.take_along_axis(chance, order, axis=1)
        before = np.empty_like(chance)
        np.put_along_axis(before, order, np.cumsum(ranked, axis=1) - ranked, axis=1)
        return before


def fit(sample: np.ndarray, count: int = NEAREST, recall: float = RECALL) -> Router:
    """Learn the parts from a sample; a small one gives a single part."""
    parts = min(PARTS, 1 << max(len(sample) // SAMPLED_PER_PART, 1).bit_length() - 1)
    router = Router(np.zeros((sample.shape[1] + 1, parts)))
    if parts == 1:
        return router
    links = neighbours(sample, sample, np.arange(len(sample)), count)
    part = balanced_parts(links, parts)
    wanted = np.zeros((len(sample), parts))
    np.add.at(wanted, (np.arange(len(sample))[:, None], part[links]), 1 / count)
    seen = np.arange(len(sample)) % 8 > 0
    scale = np.sqrt((sample ** 2).sum(axis=1).mean())
    rows = np.concatenate([sample[seen] / scale * np.sqrt(sample.shape[1]), np.ones((seen.sum(), 1))], axis=1)
    size = np.ones((len(rows[0]), 1))
    size[:-1] = np.sqrt(sample.shape[1]) / scale
    weights, speed, spread = np.zeros_like(router.weights), 0.0, 0.0
    for step in range(1, STEPS + 1):
        router.weights = weights * size
        slope = rows.T @ (router.probabilities(sample[seen]) - wanted[seen]) / len(rows)
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights = weights - RATE * speed / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    router.weights = weights * size
    placed = router.probabilities(sample).argmax(axis=1)
    needed = np.take_along_axis(router.before(sample[~seen]), placed[links[~seen]], axis=1)
    router.cover = float(np.quantile(needed, recall, method="higher")) + 1e-12
    return router


def _fitted(sample: DataFrame, width: int, count: int, recall: float) -> Router:
    """The router learned from a sample of bounded size, in a task of its own."""
    def run(table: pa.Table) -> pa.Table:
        router = fit(_table(table["vector"].combine_chunks().flatten(), width), count, recall)
        return pa.table({"weights": pa.array([router.weights.tobytes()], pa.binary()), "cover": [router.cover]})

    weights, cover = sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(run, "weights binary, cover double").first()
    return Router(np.frombuffer(weights).reshape(width + 1, -1), cover)


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray,
               count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of the nearest pairs, ties to smaller ids."""
    product = queries @ vectors.T
    product[query_ids[:, None] == vector_ids] = -np.inf
    least = -np.partition(-product, min(count, len(vectors)) - 1, axis=1)[:, min(count, len(vectors)) - 1:][:, :1]
    # Products of whole tables round differently from place to place, so close ones are computed again alike.
    doubt = 1e-12 * np.sqrt((queries ** 2).sum(axis=1))[:, None] * np.sqrt((vectors ** 2).sum(axis=1).max())
    rows, cols = np.nonzero((product >= least - doubt) & (product > -np.inf))
    score = np.concatenate([np.einsum("ij,ij->i", queries[rows[at:at + PAIRS_AT_ONCE]], vectors[cols[at:at + PAIRS_AT_ONCE]])
                            for at in range(0, max(len(rows), 1), PAIRS_AT_ONCE)])
    order = np.lexsort((vector_ids[cols], -score, rows))
    rows, cols, score = rows[order], cols[order], score[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return query_ids[rows[kept]], vector_ids[cols[kept]], score[kept]


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.exists("vector", lambda x: x != 0)
                      & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _table(values: pa.Array, width: int) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _tiles(rows: DataFrame, router: Router, width: int, all_parts: bool) -> DataFrame:
    """Vectors packed into tiles: part, tile, tiles of the part, ids, values."""
    shared = rows.sparkSession.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                table = _table(batch.column(1).flatten(), width)
                row, part = np.nonzero(shared.value.before(table) < (shared.value.cover if all_parts else 1e-300))
                picked = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(part)], ["vec_id", "vector", "part"])

    routed = stored(rows.mapInArrow(route, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, "
                                           f"vector {rows.schema['vector'].dataType.simpleString()}, part long"), "routed")
    sizes = routed.groupBy("part").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    return stored(routed.join(F.broadcast(sizes), "part")  # one row per part
                  .withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles")).groupBy("part", "tile", "tiles")
                  .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("vector")).alias("values")), "tiles")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEAREST, recall: float = RECALL,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest vectors of each query: query_id, rank, vec_id, score.

    ``score`` is the inner product in double precision; ties go to smaller
    ids.  A query never finds vectors with its own id.  Vectors that are null,
    empty or zero, or hold null or non-finite components, take no part, nor do
    those without an id or of another length than most.  Each query finds
    about the share ``recall`` of its true neighbours, and all of them in
    tables of a few hundred vectors.
    """
    usable, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    widths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    kind = usable.schema["vec_id"].dataType.simpleString()
    result = f"query_id {kind}, vec_id {kind}, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    width, total = widths
    usable, asked = (rows.where(F.size("vector") == width) for rows in (usable, asked))
    id_type = usable.limit(0).toArrow().schema.field("vec_id").type
    router = _fitted(usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < SAMPLE), width, count, recall)
    placed, sent = _tiles(usable, router, width, False), _tiles(asked, router, width, True)
    counts = [side.select("part", F.col("tiles").alias("others")).distinct() for side in (sent, placed)]
    work = None
    for side, others, own, other in ((placed, counts[0], "a", "b"), (sent, counts[1], "b", "a")):
        spread = (side.join(F.broadcast(others), "part").withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
                  .withColumn(own, F.col("tile")).select("part", "a", "b", F.lit(own == "b").alias("asks"), "ids", "values"))
        work = spread if work is None else work.unionByName(spread)

    def compare(table: pa.Table) -> pa.Table:
        sides = {asks.as_py(): (_table(values.values, width), np.array(ids.values))
                 for asks, ids, values in zip(table.column("asks"), table.column("ids"), table.column("values"))}
        found = ([], [], [])
        if len(sides) == 2:
            asked, asked_ids = sides[True]
            parts = [nearest_in(asked[at:at + QUERIES_AT_ONCE], asked_ids[at:at + QUERIES_AT_ONCE], *sides[False], count)
                     for at in range(0, len(asked), QUERIES_AT_ONCE)]
            found = [np.concatenate(side) for side in zip(*parts)]
        return pa.table([pa.array(side, kind) for side, kind in zip(found, (id_type, id_type, pa.float64()))], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.groupBy("part", "a", "b").applyInArrow(compare, result).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
