"""Shared steps: input columns, stored intermediate tables, linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.session import cut_lineage, scratch_path

# Bytes of text that a worker turns into Python objects together.
BYTES_AT_ONCE = 4 << 20


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``doc_id`` and ``text`` of ``docs``; a null text becomes empty."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def stored(df: DataFrame, tag: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Steps that read a result more than once, some of them only a few of its
    columns, start from the files; a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, tag)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliced(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts in ``column`` hold about ``size`` bytes; one longer text is a slice."""
    block = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def in_slices(batches: Iterable[pa.RecordBatch], column: int = 1, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """All ``batches`` in slices of bounded size, so that a worker never holds the Python copies of a whole batch."""
    return (part for batch in batches for part in sliced(batch, column, size))


def joined_words(split: pa.ListArray, encode: Callable[[list], Iterable[bytes]], skip: int = 0) -> list[bytes]:
    """The encoded words of each text side by side, without its first ``skip``.

    ``encode`` gets every distinct word of the batch once.
    """
    words = split.flatten().dictionary_encode()
    _, ends, data = pa.array(encode(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices).buffers()
    ends, data = np.frombuffer(ends, np.int64), memoryview(data or b"")
    bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(split), 0).to_pylist()])
    return [bytes(data[start:end]) for start, end in zip(ends[bounds[:-1] + skip].tolist(), ends[bounds[1:]].tolist())]


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 50) -> DataFrame:
    """The smallest id that each linked id reaches: rows (id, component).

    Every round points each id at its smallest neighbour, links its other
    neighbours to that one, and then follows pointers one step further, so
    long chains shorten geometrically.  ``max_rounds`` only guards against
    endless work: reaching it raises an error instead of returning a partial
    result.  Tables are checkpointed, so adaptive execution can split the
    rows of an id with very many links.
    """
    edges = cut_lineage(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                        .where("hi <> lo").distinct())
    for _ in range(max_rounds):
        lowest = cut_lineage(edges.groupBy("hi").agg(F.min("lo").alias("root"), F.count("*").alias("n")))
        ends = lowest.select(F.col("hi").alias("lo"), F.col("root").alias("next"))
        if (lowest.where("n > 1").isEmpty()
                and lowest.select(F.col("root").alias("lo")).join(ends, "lo", "left_semi").isEmpty()):
            return (lowest.select(F.col("hi").alias("id"), F.col("root").alias("component"))
                    .unionByName(lowest.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct()))
        stars = (edges.join(lowest, "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                 .unionByName(lowest.select("hi", F.col("root").alias("lo"))))
        edges = cut_lineage(stars.join(ends, "lo", "left")
                            .select("hi", F.coalesce("next", "lo").alias("lo")).where("hi <> lo").distinct())
    raise RuntimeError(f"links still change after {max_rounds} rounds")
