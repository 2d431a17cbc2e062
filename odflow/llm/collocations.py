"""Word pairs and triples that stand together more often than by chance.

Prefix-free parsing of words: a word whose hash ends a certain way starts a new
chunk, so repeated text falls into the same chunks wherever it stands.  Each
chunk also takes the words that phrases starting in it may need from the next
one.  Chunks become a dictionary with their frequencies in the parse, and
phrases are counted once in every distinct chunk, weighted by its frequency.  A
phrase belongs to the chunk where it starts, so overlaps count once.

Counts travel between tasks as sorted blocks of phrases, which share most of
their letters, and are added up in buckets of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.tables import sliced, stored

LONGEST = 3  # words in a phrase
MIN_COUNT = 10
TOP = 2000
INSIDE_PERCENT = 50
# One word in 32 starts a chunk.
CHUNK_BITS = 5
# Text parsed or counted at once, and text whose phrases share a bucket.
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 8 << 20

_UPPER, _ENDS = bytes(range(65, 91)), b".,;:!?\x0b\x0c\r"
_NORMAL = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + b"\n" * len(_ENDS) + b" ")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Start, end and line of every word in normalised text, and the words."""
    letters = np.frombuffer(data, np.uint8)
    line = letters == 10
    gap = line | (letters == 32) | (letters == 9)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(np.flatnonzero(line), starts), _strings(letters[~gap], ends - starts)


def _strings(letters: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of the given lengths that lie side by side in ``letters``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def chunks(texts: list[bytes], longest: int = LONGEST) -> tuple[np.ndarray, list[bytes]]:
    """The chunks of all texts: number of the text, and its words.

    A tab separates a chunk's own words from those it takes from the next one.
    """
    data = b"\n".join(texts).translate(_NORMAL) + b"\n" * 8
    starts, ends, line, _ = _words(data)
    if not len(starts):
        return starts, []
    text = np.searchsorted(np.cumsum([0, *(len(t) + 1 for t in texts)]), starts, "right") - 1
    hashes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[starts] & _FIRST_BYTES[np.minimum(ends - starts, 8)]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTOR
    first = np.flatnonzero((hashes >> np.uint64(64 - CHUNK_BITS) == 0) | np.diff(text, prepend=-1).astype(bool))
    last = np.append(first[1:], len(starts)) - 1
    line = np.append(line, [-1] * longest)
    more = last + sum((line[last + ahead] == line[last]).astype(int) for ahead in range(1, longest))
    own = zip(starts[first].tolist(), ends[last].tolist(), ends[more].tolist())
    return text[first], [data[a:b] + b"\t" + data[b:c] for a, b, c in own]


def phrase_counts(found: list[bytes], copies: np.ndarray, longest: int = LONGEST) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct phrases that start in the chunks: phrase, hash, occurrences.

    The empty phrase stands for all words together.
    """
    data = b"\n".join(found)
    starts, _, line, words = _words(data)
    chunk = np.searchsorted(np.cumsum([0, *(len(c) + 1 for c in found)]), starts, "right") - 1
    own = np.flatnonzero(starts < np.flatnonzero(np.frombuffer(data, np.uint8) == 9)[chunk])
    words = words.dictionary_encode()
    ids, known = words.indices.to_numpy().astype(np.int64), words.dictionary
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known.to_pylist()), np.uint64, len(known))
    weights = copies[chunk]
    phrases, hashes, counts = [pa.array([""])], [np.zeros(1, np.uint64)], [np.array([weights[own].sum()])]
    code = np.zeros(len(ids), np.int64)
    for size in range(1, longest + 1):
        own = own[own + size <= len(ids)]
        own = own[line[own + size - 1] == line[own]]
        distinct, place = np.unique(code[own] * len(known) + ids[own + size - 1], return_inverse=True)
        code[own] = place
        head, tail = np.divmod(distinct, max(len(known), 1))
        ending = known.take(pa.array(tail))
        phrases.append(ending if size == 1 else pc.binary_join_element_wise(phrases[-1].take(pa.array(head)), ending, " "))
        mixed = (hashes[-1][head] ^ word_hashes[tail]) * _FACTOR
        hashes.append(mixed ^ (mixed >> np.uint64(29)))
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, weights[own])
        counts.append(total)
    return pa.concat_arrays(phrases), np.concatenate(hashes), np.concatenate(counts)


def _parsed(rows: DataFrame, longest: int) -> DataFrame:
    """The dictionary of chunks: lang, chunk, copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, 1, BLOCK_BYTES):
                text, found = chunks(part.column(1).to_pylist(), longest)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(found, pa.binary())], ["lang", "chunk"])

    return rows.mapInArrow(run, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("copies"))


def _blocks(dictionary: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Phrase counts of many chunks at a time, dealt by phrase: bucket, lang, phrases, counts."""
    def count(lang: str, found: list[bytes], copies: list[int]) -> pa.RecordBatch:
        phrases, hashes, counts = phrase_counts(found, np.array(copies), longest)
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, counts = bucket[order], counts[order]
        lines = pc.binary_join_element_wise(phrases.take(pa.array(order)), "", "\n").cast(pa.large_string())
        _, ends, data = lines.buffers()
        ends, data, counts = np.frombuffer(ends, np.int64), memoryview(data), memoryview(counts.tobytes())
        edges = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
        pairs = list(zip(edges, edges[1:]))
        packed = ([zstandard.compress(data[ends[a]:ends[b]], 1) for a, b in pairs],
                  [zstandard.compress(counts[8 * a:8 * b], 1) for a, b in pairs])
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[edges[:-1]]), pa.array([lang] * len(pairs)), *(pa.array(side, pa.binary()) for side in packed)],
            ["bucket", "lang", "phrases", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list, list]] = {}
        size = 0
        for batch in batches:
            for lang, chunk, copies in zip(*(column.to_pylist() for column in batch.columns)):
                found = held.setdefault(lang, ([], []))
                found[0].append(chunk)
                found[1].append(copies)
                size += len(chunk)
                if size > BLOCK_BYTES:
                    yield from (count(lang, *found) for lang, found in held.items())
                    held, size = {}, 0
        yield from (count(lang, *found) for lang, found in held.items())

    return dictionary.mapInArrow(run, "bucket long, lang string, phrases binary, counts binary")


def _frequent(table: pa.Table, min_count: int) -> pa.Table:
    """Phrases of one bucket with at least ``min_count`` occurrences, and the empty phrase."""
    parts = []
    for lang in table.column("lang").unique():
        rows = table.filter(pc.equal(table.column("lang"), lang))
        letters, counts = (b"".join(map(zstandard.decompress, rows.column(side).to_pylist())) for side in ("phrases", "counts"))
        letters = np.frombuffer(letters, np.uint8)
        end = letters == 10
        phrases = _strings(letters[~end], np.diff(np.flatnonzero(end), prepend=-1) - 1)
        total = pa.table({"phrase": phrases, "f": np.frombuffer(counts, np.int64)}).group_by("phrase", use_threads=False).aggregate([("f", "sum")])
        total = total.filter(pc.or_(pc.greater_equal(total.column("f_sum"), min_count), pc.equal(total.column("phrase"), "")))
        parts.append(pa.table({"lang": pa.array([lang.as_py()] * len(total), pa.string()), "phrase": total.column("phrase"),
                               "f": total.column("f_sum")}))
    return pa.concat_tables(parts)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT,
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rows (lang, phrase, f) of all phrases that occur ``min_count`` times or more.

    Texts are split into pieces at punctuation and line ends, and pieces into
    words at blanks, with A-Z in lower case; no phrase crosses a piece.  The
    empty phrase holds the number of words of the language.  A null language is
    ``und``; null and empty texts hold no words.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = _blocks(_parsed(rows, longest), size // BUCKET_BYTES + 1, longest)
    return blocks.groupBy("bucket").applyInArrow(lambda table: _frequent(table, min_count), "lang string, phrase string, f long")


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP,
                 inside_percent: int = INSIDE_PERCENT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` occurrences that is cut into parts with ``l`` and ``r``
    occurrences scores ``1000000 * a * a / (l * r)``, rounded down; its weakest
    cut counts.  Phrases go that mostly stand inside a longer one, which has at
    least ``inside_percent`` of their occurrences.  An empty table gives no rows.
    """
    grams = stored(frequent_phrases(docs, longest, min_count, text_col, lang_col), "phrases")
    words = F.split("phrase", " ")
    phrases = grams.where("phrase like '% %'").select("lang", "phrase", F.col("f").alias("a"), F.size(words).alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    parts = grams.where("phrase <> ''")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(1000000 * cast(a as decimal(16)) * cast(a as decimal(15))) "
                                          "div (cast(l as decimal(19)) * cast(r as decimal(18)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = [F.when(F.col("words") >= start + size, F.array_join(F.slice(words, start + 1, size), " "))
             for size in range(2, longest) for start in range(longest - size + 1)]
    inside = (phrases.where("words > 2").select("lang", F.explode(F.array(F.lit(None), *inner)).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))))
    totals = grams.where("phrase = ''").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
