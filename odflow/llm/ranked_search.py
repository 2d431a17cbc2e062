"""Ranked lexical search for many queries at once.

Queries share words, and many share whole sets of words.  The words of a block
of queries are paired off step by step, the most shared pair first, until no
two queries have a pair in common.  That gives a graph of partial sums: each
shared set is added up once per document, and every query that holds the set
continues from there.

Documents are read once per block, to keep how often they hold each of its
words, and scored in rows of columns: one column per document, one row per word
or shared set.  Every task keeps only the best documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from odflow.llm.tables import stored

TOP = 50
# Queries answered together hold up to this many words, counting repeats.
BLOCK_WORDS = 100_000
# Words of one query that may pair with each other in one step.
PAIRED_WORDS = 64
SCORED_DOCUMENTS = 512

_TERM = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_NORMAL = bytes(range(256)).lower().translate(bytes(b if b in _TERM else 0x20 for b in range(256)))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters, A-Z in lower case."""
    return text.translate(_NORMAL).split()


@dataclass
class SharedSums:
    """A graph of sums: ``steps`` of pairs to add, then the rows that make up each query."""

    steps: list[np.ndarray]
    rows: np.ndarray
    starts: np.ndarray


def share(queries: list[set[int]], words: int) -> SharedSums:
    """Pair off the words that several queries have in common.

    Rows 0 to ``words`` - 1 are words.  Each pair of a step becomes a new row,
    numbered on from there.
    """
    held = [set(query) for query in queries]
    steps, rows = [], words
    while True:
        holders: dict[int, set[int]] = {}
        for number, query in enumerate(held):
            for row in query:
                holders.setdefault(row, set()).add(number)
        pairs: Counter = Counter()
        for query in held:
            shared = sorted((row for row in query if len(holders[row]) > 1), key=lambda row: (-len(holders[row]), row))
            for at in range(0, len(shared), PAIRED_WORDS):
                pairs.update(combinations(shared[at:at + PAIRED_WORDS], 2))
        step = []
        for (a, b), times in pairs.most_common():
            if times < 2:
                break
            both = holders[a] & holders[b]
            if len(both) > 1:
                for number in both:
                    held[number] = held[number] - {a, b} | {rows + len(step)}
                holders[a] -= both
                holders[b] -= both
                step.append((a, b))
        if not step:
            sizes = np.array([len(query) for query in held], np.int64)
            return SharedSums(steps, np.array([row for query in held for row in sorted(query)], np.int64), np.cumsum(sizes) - sizes)
        steps.append(np.array(step))
        rows += len(step)


def add_up(plan: SharedSums, words: np.ndarray) -> np.ndarray:
    """One row per query from the rows of its words, by the graph of shared sums."""
    found = words
    for step in plan.steps:
        found = np.concatenate([found, found[step[:, 0]] + found[step[:, 1]]])
    return np.add.reduceat(found[plan.rows], plan.starts)


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((doc, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < top
    return query[kept], score[order][kept], doc[order][kept]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Every document with a term: doc_id, its number of terms, and which words it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            lengths, words, times = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                lengths.append(len(found))
                counts = Counter(filter(number.__contains__, found))
                words.append(np.fromiter(map(number.__getitem__, counts), np.int32, len(counts)).tobytes())
                times.append(np.fromiter(counts.values(), np.int32, len(counts)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(words, pa.binary()),
                                              pa.array(times, pa.binary())], ["doc_id", "n", "words", "times"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, words binary, times binary").where("n > 0")


def _document_counts(postings: DataFrame, words: int) -> np.ndarray:
    """In how many documents each word stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=words)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["word", "df"])

    counts = np.zeros(words, np.int64)
    for word, df in postings.select("words").mapInArrow(run, "word long, df long").groupBy("word").agg(F.sum("df")).collect():
        counts[word] = df
    return counts


def _search_block(docs: DataFrame, block: list[tuple], kind: DataType, top: int, id_col: str, text_col: str) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    queries = [{vocabulary.setdefault(word, len(vocabulary)) for word in words} for _, words in block]
    postings = stored(_postings(docs, vocabulary, id_col, text_col), "postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in _document_counts(postings, len(vocabulary)).tolist()])
    listed = docs.sparkSession.createDataFrame([(item,) for item, _ in block], StructType([StructField("item_id", kind)]))
    items = listed.toArrow()["item_id"].combine_chunks()
    plan = docs.sparkSession.sparkContext.broadcast((share(queries, len(vocabulary)), weights, items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weight, items = plan.value
        best = None
        for part in (batch.slice(at, SCORED_DOCUMENTS) for batch in batches for at in range(0, len(batch), SCORED_DOCUMENTS)):
            doc_ids, lengths, words, times = (column.to_pylist() for column in part.columns)
            long = np.array([50 + 50 * n * n_docs // n_terms for n in lengths])
            column = np.repeat(np.arange(len(part)), [len(found) // 4 for found in words])
            word, tf = (np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in (words, times))
            table = np.zeros((len(weight), len(part)), np.int64)
            table[word, column] = weight[word] * (1_000_000_000 * tf // (1000 * tf + 20 * long[column]))
            scores = add_up(sums, table)
            query, column = np.nonzero(scores)
            found = query, scores[query, column], np.array(doc_ids)[column]
            best = _best(*(found if best is None else map(np.concatenate, zip(best, found))), top)
        if best is not None:
            query, score, doc = best
            yield pa.RecordBatch.from_arrays([items.take(pa.array(query)), pa.array(doc, part.schema.field(0).type),
                                              pa.array(score)], ["item_id", "doc_id", "score"])

    ids = postings.schema["doc_id"].dataType.simpleString()
    return postings.where("doc_id is not null").mapInArrow(run, f"item_id {kind.simpleString()}, doc_id {ids}, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of every query: item_id, rank, doc_id, score.

    A word weighs ``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` for N documents
    with terms, df of them with the word.  It adds weight times ``tf / (tf +
    length)`` to a document, in whole numbers, where length is half one and
    half the document's length over the average.  Equal scores go by document
    id.  Rows that share a query id form one query with all their words.
    Queries without words found anywhere have no rows; null texts are empty;
    documents without an id count, but can't be found.
    """
    grouped = queries.groupBy(F.col(query_id_col).alias("item_id")).agg(F.collect_list(query_text_col).alias("texts"))
    kind = grouped.schema["item_id"].dataType
    found = None

    def answer(block: list[tuple]) -> DataFrame:
        part = _search_block(docs, block, kind, top, id_col, text_col)
        return part if found is None else found.unionByName(part)

    block, size = [], 0
    for item, texts in grouped.toLocalIterator():
        words = {word for text in texts for word in terms(text.encode())}
        if words:
            block.append((item, words))
            size += len(words)
        if size > BLOCK_WORDS:
            found, block, size = answer(block), [], 0
    if block:
        found = answer(block)
    if found is None:
        ids = docs.schema[id_col].dataType.simpleString()
        found = docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, doc_id {ids}, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
