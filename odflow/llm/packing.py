"""Documents packed into fixed-length token sequences by best-two-fit.

A sequence is filled greedily, longest fitting piece first.  Then its smallest
piece is taken out again if two unpacked pieces together fill the larger gap
more tightly.  Full-length pieces are sequences of their own.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from odflow.llm.tables import in_slices, joined_words, stored, texts

SEQUENCE_TOKENS = 2048
# Pieces packed together: enough that the last, partly filled sequences do not
# count, few enough for one task.
PIECES_PER_TASK = 200_000
REMEMBERED = 500_000
# Letters and the ASCII signs after them, which the tokenizer always parts.
_PLAIN = regex.compile(r"(\p{L}+)([!-&(-/:-@\[-`{-~]*)").fullmatch


class _Words(dict):
    """Ids of words between blanks, as little-endian 32-bit numbers.

    Words that differ only in capitals or in the signs after them share their
    letters' ids.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.parts: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        parts = self.parts
        if len(parts) > 2 * REMEMBERED:
            parts.clear()
        cuts = []
        for word in words:
            plain = None if "\u03a3" in word else _PLAIN(word)  # the case of a sigma depends on its place
            cuts.append((plain[1].lower(), plain[2]) if plain else (word, ""))
        new = list({part for cut in cuts for part in cut if part not in parts})
        for part, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            parts[part] = np.array(encoding.ids, "<u4").tobytes()
        for word, (letters, signs) in zip(words, cuts):
            self[word] = parts[letters] + parts[signs]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, looking each distinct word up once."""
        if len(self) > REMEMBERED:
            self.clear()
        return joined_words(pc.split_pattern_regex(texts, "[ \n]+"), self.known)

    def known(self, words: list[str]) -> Iterator[bytes]:
        if new := [word for word in words if word not in self]:
            self.learn(new)
        return map(self.__getitem__, words)


@lru_cache(maxsize=2)
def _words(model: str) -> _Words:
    return _Words(model)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, piece, start, length, tokens): every text cut to length.

    A text's ids end with ``end_id``; only texts longer than ``length`` are
    cut, and their last piece may be shorter.  ``tokens`` holds the ids as
    little-endian unsigned 32-bit numbers.  Null and empty texts give one
    piece with just ``end_id``.  The tokenizer must drop white space and treat
    the words between blanks independently, so that each distinct word is
    encoded once per worker.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = struct.pack("<I", end_id), 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        words = _words(model.value)
        for batch in in_slices(batches):
            rows = [(doc_id, at // step, at // 4, len(ids[at:at + step]) // 4, ids[at:at + step])
                    for doc_id, found in zip(batch.column(0).to_pylist(), words.encode(batch.column(1)))
                    for ids in [found + end] for at in range(0, len(ids), step)]
            if rows:
                doc_id, *numbers, tokens = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, batch.column(0).type), *(pa.array(n, pa.int64()) for n in numbers),
                     pa.array(tokens, pa.binary())], ["doc_id", "piece", "start", "length", "tokens"])

    rows = texts(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"doc_id {kind}, piece long, start long, length long, tokens binary")
            .withColumn("piece", F.col("piece").cast("int")))


class _Unpacked:
    """Unpacked pieces by length."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(lengths, kind="stable")
        sizes, starts = np.unique(lengths[order], return_index=True)
        self.sizes = sizes.tolist()
        self.rows = dict(zip(self.sizes, (part.tolist() for part in np.split(order, starts[1:]))))

    def largest(self, room: int) -> int:
        """The largest length of at most ``room``, or 0."""
        at = bisect_right(self.sizes, room)
        return self.sizes[at - 1] if at else 0

    def take(self, size: int) -> int:
        rows = self.rows[size]
        row = rows.pop()
        if not rows:
            del self.rows[size], self.sizes[bisect_right(self.sizes, size) - 1]
        return row

    def two(self, room: int, more_than: int) -> tuple[int, int] | None:
        """Two lengths with the largest sum up to ``room``, if above ``more_than``."""
        best, low, high = None, 0, bisect_right(self.sizes, room) - 1
        while low <= high:
            a, b = self.sizes[low], self.sizes[high]
            if a + b > room or low == high and len(self.rows[a]) < 2:
                high -= 1
                continue
            if a + b > more_than:
                best, more_than = (a, b), a + b
                if a + b == room:
                    break
            low += 1
        return best


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (all from 1 to ``capacity``)."""
    left = _Unpacked(lengths)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number in count():
        if not left.sizes:
            return sequence, offset
        held, room = [], capacity
        while size := left.largest(room):
            held.append((size, left.take(size)))
            room -= size
        if room and left.sizes and len(held) > 1:
            smallest, row = held[-1]
            if pair := left.two(room + smallest, smallest):
                held[-1:] = [(size, left.take(size)) for size in pair]
                left = _put_back(left, smallest, row)
        at = 0
        for size, row in held:
            sequence[row], offset[row] = number, at
            at += size


def _put_back(left: _Unpacked, size: int, row: int) -> _Unpacked:
    if size not in left.rows:
        left.rows[size] = []
        left.sizes.insert(bisect_right(left.sizes, size), size)
    left.rows[size].append(row)
    return left


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length",
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of lengths 1 to ``capacity``.

    The rows are stored once to count them, then dealt at random to as many
    tasks as their number asks for, and packed there.  Existing columns of
    those two names are replaced; an empty table stays empty.
    """
    rows = stored(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, round(rows.count() / pieces_per_task))
    place = rows.columns.index(length_col)
    schema = StructType([*rows.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = best_two_fit(table.column(place).to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 36
            yield from (table.append_column("sequence_id", pa.array(sequence))
                        .append_column("offset", pa.array(offset)).to_batches(50_000))

    return rows.repartition(tasks).mapInArrow(run, schema)
