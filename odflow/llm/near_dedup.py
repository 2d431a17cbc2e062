"""Near duplicates by word shingles: a chosen-path set similarity join.

Documents branch into a tree by their minwise shingle, and nodes that are
still large branch again by the next one.  Documents of a small node are
compared with each other.  Similar documents take the same path through a tree
with a fixed chance, so independent trees are repeated to the wanted recall.

The comparison in a node uses short signatures and only proposes links.  Proposed
groups are then settled on the full shingle sets, each text being shipped once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import connected_components, in_slices, stored, texts

WORDS_PER_SHINGLE = 5
# Trees start with three minwise shingles: a common passage then keeps fewer
# documents together.
TREES, FIRST, DEPTH = 24, 3, 8
SIGNATURE = 128  # minwise values per document, which also choose the paths
# The path of each tree starts this many values after that of the tree before.
STRIDE = 4
# Larger nodes branch on, which parts documents that only share a passage.  What
# is still together after the last level is near copies for the most part; it is
# dealt into larger parts.
NODE_DOCUMENTS, DEALT_DOCUMENTS = 40, 1_000
# A node proposes pairs whose signatures agree this much less than the
# threshold: over four standard deviations of 128 minwise values.
SLACK = 0.17
BLOCK_SHINGLES = 4_000_000

_random = np.random.default_rng(20240229)
_ORDER = _random.integers(1, 1 << 63, WORDS_PER_SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = (_random.integers(1, 1 << 31, SIGNATURE, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 32, SIGNATURE, np.uint32)[:, None]


def shingles(text: str, width: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word sequences of ``text``.

    Words stand between ASCII blanks, with A-Z in lower case.  A text with
    fewer words than ``width`` is one sequence; without words it has none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64) if words else hashes
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total += hashes[i:len(words) - width + 1 + i] * _ORDER[i]
    return np.unique(total ^ (total >> np.uint64(29)))


def minwise(found: np.ndarray) -> bytes:
    """The smallest hash of the set under each of ``SIGNATURE`` hash functions."""
    low = (found >> np.uint64(32)).astype(np.uint32) ^ found.astype(np.uint32)
    best = np.full(SIGNATURE, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(best, (low[at:at + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=best)
    return best.tobytes()


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_shingles, digest, minwise); the last two are null for empty sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([minwise(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "minwise"])

    rows = texts(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_shingles long, digest binary, minwise binary")


def _nodes(documents: DataFrame) -> DataFrame:
    """Distinct groups of documents that meet in a leaf of some tree."""
    values = F.concat("minwise", "minwise")
    paths = documents.select("doc_id", F.posexplode(F.array(
        *(F.substring(values, 1 + 4 * STRIDE * tree, 4 * DEPTH) for tree in range(TREES)))).alias("tree", "path"))
    open_, leaves = paths.withColumn("node", F.xxhash64("tree", F.substring("path", 1, 4 * FIRST))), []
    for level in range(FIRST + 1, DEPTH + 2):
        large = stored(open_.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > NODE_DOCUMENTS), "nodes")
        leaves.append(open_.join(large, "node", "left_anti").select("node", "doc_id"))
        if large.isEmpty():
            break
        deeper = (F.xxhash64("tree", F.substring("path", 1, 4 * level)) if level <= DEPTH else
                  F.xxhash64("node", F.pmod(F.xxhash64("tree", "doc_id"), F.ceil(F.col("n") / DEALT_DOCUMENTS))))
        open_ = stored(open_.join(large, "node").withColumn("node", deeper).drop("n"), "open")
    else:  # near copies stay together on every path: deal them out, differently in each tree
        leaves.append(open_.select("node", "doc_id"))
    together = leaves[0]
    for more in leaves[1:]:
        together = together.unionByName(more)
    return (together.groupBy("node").agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
            .where(F.size("members") > 1).select("members").distinct())


def _propose(documents: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect what the signatures of a node call similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for ids, values in zip(batch.column(0), batch.column(1)):
                ids = np.array(ids.values)
                table = np.frombuffer(b"".join(values.values.to_pylist()), np.uint32).reshape(len(ids), SIGNATURE)
                links += _spread(len(ids), lambda at, rest: (table[rest] == table[at]).mean(axis=1) >= threshold - SLACK, ids)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*links)], ["a", "b"])

    nodes = _nodes(documents).withColumn("node", F.xxhash64("members"))
    members = (nodes.select("node", F.explode("members").alias("doc_id")).join(documents.select("doc_id", "minwise"), "doc_id")
               .groupBy("node").agg(F.collect_list("doc_id").alias("ids"), F.collect_list("minwise").alias("values")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return members.select("ids", "values").mapInArrow(run, f"a {kind}, b {kind}").distinct()


def _spread(n: int, linked, ids: np.ndarray) -> list[tuple]:
    """Links of a spanning forest, found breadth first.

    ``linked(at, rest)`` tells which of ``rest`` are linked with ``at``.  Only
    documents not reached yet are compared, so a group of near copies costs a
    few comparisons per document however large it is.
    """
    rest, links, reached = np.arange(n), [], []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop(0)
        if len(rest):
            found = linked(at, rest)
            if found.any():
                links += [(ids[at], ids[i]) for i in rest[found]]
                reached += rest[found].tolist()
                rest = rest[~found]
    return links


def _settle(rows: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Links (a, b) by full shingle sets among the texts of each ``keys``."""
    percent = round(100 * threshold)

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [shingles(text) for text in table.column("text").to_pylist()]
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        parts = np.split(places, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(known), bool)
        held: list = [None, None, None]

        def linked(at: int, rest: np.ndarray) -> np.ndarray:
            if held[0] is None or len(held[0]) != len(rest):
                held[:] = rest, np.concatenate([parts[i] for i in rest]), np.cumsum(sizes[rest]) - sizes[rest]
            marked[parts[at]] = True
            common = np.add.reduceat(marked[held[1]].astype(np.int64), held[2])
            marked[parts[at]] = False
            return 100 * common >= percent * (sizes[at] + sizes[rest] - common)

        links = _spread(len(ids), linked, ids)
        return pa.table({"a": pa.array([a for a, _ in links], table.column("doc_id").type),
                         "b": pa.array([b for _, b in links], table.column("doc_id").type)})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy(*keys).applyInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their sets of 5-word
    shingles reaches ``threshold``; ``component_id`` is the smallest id
    reachable by links.  Null and empty texts have no shingles and link with
    nothing.  Equal sets are represented by one document throughout.  Ids
    should be unique: rows that repeat one share its component.
    """
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    documents = stored(signed.where("n_shingles > 0").groupBy("digest")
                       .agg(F.min(F.struct("doc_id", "n_shingles", "minwise")).alias("first")).select("digest", "first.*"), "sets")
    proposed = connected_components(_propose(documents, threshold), "a", "b").withColumnRenamed("id", "doc_id")
    sized = stored(proposed.join(documents.select("doc_id", "n_shingles"), "doc_id"), "proposed")
    blocks = stored(sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")), "blocks")
    dealt = (sized.join(blocks, "component")
             .withColumn("block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).otherwise(0)))
    source = texts(docs, id_col, text_col)
    links = stored(_settle(dealt.select("doc_id", "component", "block").join(source, "doc_id"), ["component", "block"], threshold), "links")
    if not blocks.where("blocks > 1").isEmpty():
        links = _across_blocks(stored(dealt.where("blocks > 1").join(source, "doc_id"), "large"), links, threshold)
    components = connected_components(links, "a", "b").withColumnRenamed("id", "doc_id")
    by_set = stored(documents.select("digest", "doc_id").join(components, "doc_id", "left")
                    .select("digest", F.coalesce("component", "doc_id").alias("component_id")), "components")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (signed.where("n_shingles > 0").select("doc_id", "n_shingles", "digest").join(by_set, "digest")
            .select("doc_id", "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _across_blocks(large: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Add the links between blocks of groups too large for one task.

    The document with the most links in each block visits all blocks of its
    group.  What is still apart from the group's largest component afterwards
    visits them too, in parts of bounded size, so no link is missed.
    """
    def visit(guests: DataFrame) -> DataFrame:
        sizes = guests.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
        parted = guests.join(stored(sizes, "parts"), "component").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")))
        home = (large.join(parted.select("component", "part").distinct(), "component")
                .select("component", "block", "part", "doc_id", "text"))
        away = (parted.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("component", "block", "part", "doc_id", "text"))
        return _settle(home.unionByName(away).dropDuplicates(["component", "block", "part", "doc_id"]),
                       ["component", "block", "part"], threshold)

    degree = links.select(F.col("a").alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
    central = (large.join(degree, "doc_id").groupBy("component", "block").agg(F.max_by("doc_id", "degree").alias("doc_id"))
               .select("doc_id"))
    links = stored(links.unionByName(visit(large.join(stored(central, "central"), "doc_id"))), "links")
    found = connected_components(links, "a", "b").select(F.col("id").alias("doc_id"), F.col("component").alias("root"))
    settled = stored(large.select("component", "doc_id").join(found, "doc_id", "left"), "settled")
    main = (settled.where("root is not null").groupBy("component", "root").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.max_by("root", "n").alias("main")))
    apart = settled.join(stored(main, "main"), "component", "left").where("root is null or root <> main").select("doc_id")
    return stored(links.unionByName(visit(large.join(stored(apart, "apart"), "doc_id"))), "links")
