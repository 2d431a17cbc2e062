"""Exact duplicates by Grace hash partitioning over complete contents.

A task keeps the distinct contents it has seen in an open-addressing table.
When the table is full, records with contents it does not hold go to spill
files, split by the next bits of their hash, and each file is processed the
same way afterwards.  So any number of records fits, and a content with very
many copies takes the room of one.

The same grouping runs twice: first within each input partition, where it
leaves one row per distinct text, then over those rows, shuffled by content.
A text that makes up a third of all rows reaches the second step once per
input partition.
"""

from __future__ import annotations

import hashlib
import marshal
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import in_slices, stored, texts

# Bytes removed before two texts are compared: space and \t \n \v \f \r.
BLANKS = b" \t\n\x0b\x0c\r"
TABLE_BYTES = 128 << 20
FAN_OUT_BITS = 4
ROWS_PER_BATCH = 10_000


class ContentTable:
    """Open addressing with linear probing; equal means equal in every byte."""

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, np.int64).tolist()
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.used = 0

    def find(self, key: int, content: bytes) -> tuple[int, int]:
        """The place of ``content`` or -1, and the slot where the search ended."""
        mask = len(self.slots) - 1
        slot = key & mask
        while (at := self.slots[slot]) >= 0:
            if self.hashes[at] == key and self.contents[at] == content:
                return at, slot
            slot = (slot + 1) & mask
        return -1, slot

    def add(self, key: int, content: bytes, slot: int) -> int:
        self.slots[slot] = at = len(self.contents)
        self.hashes.append(key)
        self.contents.append(content)
        self.used += len(content) + 150
        if 2 * len(self.contents) > len(self.slots):
            mask = 2 * len(self.slots) - 1
            self.slots = [-1] * (mask + 1)
            for i, known in enumerate(self.hashes):
                place = known & mask
                while self.slots[place] >= 0:
                    place = (place + 1) & mask
                self.slots[place] = i
        return at


def group_records(records: Iterable[tuple[bytes, tuple]], start: Callable[[], list],
                  add: Callable[[list, tuple], None], table_bytes: int = TABLE_BYTES,
                  level: int = 0) -> Iterator[tuple[bytes, list]]:
    """Fold records (content, payload) with equal contents: (content, state).

    ``start`` makes the state of a new content and ``add`` folds a payload
    into it.  Spill files are anonymous files of the running task: like a
    shuffle's own spill they end with the task, and a retried task makes them
    anew.
    """
    table, states, spills = ContentTable(), [], None
    last = FAN_OUT_BITS * (level + 1) >= 60
    for content, payload in records:
        key = xxhash.xxh3_64_intdigest(content)
        at, slot = table.find(key, content)
        if at < 0:
            if table.used + len(content) > table_bytes and table.contents and not last:
                spills = spills or [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
                part = (key >> (60 - FAN_OUT_BITS * level)) & ((1 << FAN_OUT_BITS) - 1)
                marshal.dump((content, payload), spills[part])
                continue
            at = table.add(key, content, slot)
            states.append(start())
        add(states[at], payload)
    yield from zip(table.contents, states)
    del table, states
    for spill in spills or ():
        with spill:
            size = spill.tell()
            spill.seek(0)
            if size:
                yield from group_records(_read(spill, size), start, add, table_bytes, level + 1)


def _read(spill, size: int) -> Iterator[tuple[bytes, tuple]]:
    while spill.tell() < size:
        yield marshal.load(spill)


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (bytes, list)))
        if len(held) >= ROWS_PER_BATCH or size >= max_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after deleting blanks; null counts as
    empty, and empty texts equal each other.  Of equal texts the longest
    original (in code points) stays, then the smallest id; ids are numbers or
    texts, and a missing one comes last.  Rows that repeat an id each count and
    each get a result.  Extra columns are ignored.
    """
    ids = docs.select(F.col(id_col).alias("doc_id")).limit(0)
    kind, id_type = ids.schema["doc_id"].dataType.simpleString(), ids.toArrow().schema.field(0).type
    local = pa.schema([("group_id", pa.int64()), ("content", pa.binary()), ("members", pa.list_(id_type)),
                       ("longest", pa.int64()), ("keep_id", id_type)])

    def better(state: list, length: int, doc_id) -> None:
        if length > state[1] or length == state[1] and doc_id is not None and (state[2] is None or doc_id < state[2]):
            state[1:3] = length, doc_id

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 36)

        def add(state: list, payload: tuple) -> None:
            state[0].append(payload[0])
            better(state, payload[1], payload[0])

        records = ((text.translate(None, BLANKS), (doc_id, length)) for batch in in_slices(batches)
                   for doc_id, text, length in zip(*(c.to_pylist() for c in batch.columns)))
        groups = group_records(records, lambda: [[], -1, 0], add, table_bytes)
        yield from _batches(((next(numbers), content, *state) for content, state in groups), local)

    merged = pa.schema([("group_id", pa.int64()), ("keep_id", id_type), ("group_size", pa.int64()),
                        ("text_sha256", pa.string())])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add(state: list, payload: tuple) -> None:
            group_id, size, length, doc_id = payload
            state[0].append(group_id)
            state[3] += size
            better(state, length, doc_id)

        records = ((content, payload) for batch in in_slices(batches, 0)
                   for content, *payload in zip(*(c.to_pylist() for c in batch.columns)))
        groups = group_records(((c, tuple(p)) for c, p in records), lambda: [[], -1, 0, 0], add, table_bytes)
        rows = ((group_id, state[2], state[3], digest) for content, state in groups
                for digest in [hashlib.sha256(content).hexdigest()] for group_id in state[0])
        yield from _batches(rows, merged)

    rows = texts(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary"),
                                                F.char_length("text").cast("long"))
    groups = stored(rows.mapInArrow(within, f"group_id long, content binary, members array<{kind}>, longest long, keep_id {kind}"),
                    "texts")
    winners = (groups.select("content", "group_id", F.size("members").cast("long"), "longest", "keep_id")
               .repartition("content")
               .mapInArrow(across, f"group_id long, keep_id {kind}, group_size long, text_sha256 string"))
    return (groups.select("group_id", "members").join(winners, "group_id")
            .select(F.explode("members").alias("doc_id"), "keep_id", "group_size", "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
