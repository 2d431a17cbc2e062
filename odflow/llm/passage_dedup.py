"""Byte strings of a given length that occur more than once in a corpus.

Prefix-free parsing adapted to partitions.  A trigger is the 16-byte string
with the smallest hash within reach, so every window of the text holds one and
equal windows hold the same.  A window also holds the half window after or
before its trigger, and windows that agree in both form a phrase.  The corpus
becomes a parse (phrases per document) over a dictionary (distinct phrases),
which is small where text repeats.  Equal phrases side by side, as in a row of
dashes or a line that a text repeats over and over, are one entry of the parse.

How often a phrase occurs in the parse already settles phrases that repeat as a
whole.  Only distinct phrases with the same half window at their trigger can
share a part, and only they are suffix-sorted, trigger by trigger.

At the edges of a very common passage every text adds a phrase of its own to
the same trigger.  Where these are too many for one sort, the range of windows
around the trigger is halved: the windows of a half share a longer string, and
phrases that differ there part.  A range of one window holds equal ones only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import in_slices, stored
from odflow.session import remove_scratch, scratch_path

WINDOW = 400
TRIGGER = 16
SORTED_BYTES = 2 << 20
COMMON_PHRASES = 10_000

_A, _B, _C = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _words(data: bytes, order: str) -> np.ndarray:
    """The 8 bytes from every position as a number."""
    return np.ndarray((len(data) - 7,), f"{order}u8", data, strides=(1,))


def _hashes(data: bytes) -> np.ndarray:
    """A hash of the ``TRIGGER`` bytes from every position."""
    eight = _words(data, "<")
    hashes = eight[:-8] * _A ^ (eight[8:] * _B)
    hashes ^= hashes >> np.uint64(31)
    hashes *= _C
    return hashes & np.uint64(0xFFFFFFFF00000000)


def parse(data: bytes, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Phrases of a text: hash at the trigger, phrase hash, first window, windows, times it stands there side by side."""
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 5
    hashes = _hashes(data)
    reach, places = window - TRIGGER + 1, len(hashes)
    blocks = -(-places // reach)
    keyed = np.full(blocks * reach, np.iinfo(np.uint64).max, np.uint64)
    keyed[:places] = hashes | np.arange(places, dtype=np.uint64)
    keyed = keyed.reshape(blocks, reach)
    ahead = np.minimum.accumulate(keyed[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(keyed, axis=1).ravel()
    windows = places - reach + 1
    trigger = (np.minimum(ahead[:windows], behind[reach - 1:reach - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    half = window // 2
    after = trigger < np.arange(windows) + half
    starts = np.concatenate([[0], np.flatnonzero((trigger[1:] != trigger[:-1]) | (after[1:] != after[:-1])) + 1])
    counts = np.diff(starts, append=windows)
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    triggers = [digest(view[t:t + half]) if side else digest(view[t - half:t], 1)
                for t, side in zip(trigger[starts].tolist(), after[starts].tolist())]
    phrases = [digest(view[a:a + n + window - 1]) for a, n in zip(starts.tolist(), counts.tolist())]
    keys, phrases = (np.array(hashes, np.uint64).view(np.int64) for hashes in (triggers, phrases))
    first = np.concatenate([[0], np.flatnonzero((phrases[1:] != phrases[:-1]) | (keys[1:] != keys[:-1])) + 1])
    return keys[first], phrases[first], starts[first], counts[first], np.diff(first, append=len(phrases))


def repeated_windows(phrases: list[bytes], copies: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each phrase, which of its windows occur more than once.

    Sorts all suffixes to the depth of ``window`` by doubling: the order of
    prefixes of twice the length follows from the order of two neighbours.
    """
    data = b"".join(phrases)
    rank = np.unique(_words(data, ">"), return_inverse=True)[1]
    depth = 8
    while depth < window:
        step = min(depth, window - depth)
        pair = rank[:len(rank) - step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pair, return_inverse=True)[1]
        depth += step
    lengths = np.array([len(p) for p in phrases])
    windows = lengths - window + 1
    starts = np.cumsum(lengths) - lengths
    found = [rank[a:a + n] for a, n in zip(starts, windows)]
    times = np.bincount(np.concatenate(found), weights=np.repeat(copies, windows))
    return [times[ranks] > 1 for ranks in found]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of true values."""
    change = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1


def _parsed(rows: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            parts = [parse(data, window) for data in batch.column(1).to_pylist()]
            doc_id = batch.column(0).take(pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])))
            if len(doc_id):
                yield pa.RecordBatch.from_arrays([doc_id, *(pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts))],
                                                 ["doc_id", "trigger", "phrase", "start", "windows", "times"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, trigger long, phrase long, start long, windows long, times long")


def sorted_together(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Lists of ``rows`` with all of a trigger, which stand side by side; triggers are added up to ``size`` bytes.

    A sort takes many times the memory of its bytes, so small triggers share
    one only as far as that saves time.
    """
    held, used = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        group = list(group)
        more = sum(len(row[4]) for row in group)
        if held and used + more > size:
            yield held
            held, used = [], 0
        held += group
        used += more
    if held:
        yield held


def _partly_repeated(dictionary: DataFrame, window: int) -> DataFrame:
    """Covered bytes (doc_id, first, end) of phrases that occur once, from those sharing a trigger."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in in_slices(batches, 4) for row in zip(*(column.to_pylist() for column in batch.columns)))
        for held in sorted_together(rows, SORTED_BYTES // 8):
            yield from settle(held)

    def settle(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        found = repeated_windows([row[4] for row in held], np.array([row[1] for row in held]), window)
        spans = [(doc_id, start + a, start + b + window) for (_, copies, doc_id, start, _), flags in zip(held, found)
                 if copies == 1 and flags.any() for a, b in zip(*(side.tolist() for side in _runs(flags)))]
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*spans)], ["doc_id", "first", "end"])

    kind = dictionary.schema["doc_id"].dataType.simpleString()
    return (dictionary.select("trigger", "copies", "doc_id", "start", "content").repartition("trigger")
            .sortWithinPartitions("trigger").mapInArrow(run, f"doc_id {kind}, first long, end long"))


def halves(content: bytes, top: int, low: int, high: int, window: int = WINDOW) -> Iterator[tuple[int, ...]]:
    """The two parts of a phrase: key, hash, first window, length, ``top``, ``low``, ``high``.

    ``top`` is how far the trigger lies behind the start of the phrase; -1 if
    not known yet.  The phrase has windows with distances from ``low`` to
    ``high`` to the trigger.  Equal windows have the same distance and key.
    """
    if top < 0:
        reach, half = window - TRIGGER + 1, window // 2
        top = int(_hashes(content[:window]).argmin())
        low, high = (0, half - 1) if top < half else (half, reach - 1)
    last, middle = top - (len(content) - window), (low + high) // 2
    for a, b in ((low, middle), (middle + 1, high)):
        far, near = min(b, top), max(a, last)
        if far >= near:
            key = xxhash.xxh3_64_intdigest(content[top - a:top - b + window], b << 16 | a)
            part = content[top - far:top - near + window]
            yield key, xxhash.xxh3_64_intdigest(part), top - far, len(part), far, a, b


def _halved(phrases: DataFrame, window: int) -> DataFrame:
    """The parts of phrases without their bytes; ``whole`` is where the phrase itself starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 3):
            copies, starts, *phrase = (column.to_pylist() for column in batch.columns[1:])
            parts = [(i, key, piece, copies[i], starts[i], starts[i] + skip, *others)
                     for i, row in enumerate(zip(*phrase)) for key, piece, skip, *others in halves(*row, window)]
            if parts:
                at, key, piece, *others = zip(*parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *(pa.array(np.array(side, np.uint64).view(np.int64)) for side in (key, piece)),
                     *(pa.array(side, pa.int64()) for side in others)],
                    ["doc_id", "key", "piece", "copies", "whole", "start", "size", "top", "low", "high"])

    kind = phrases.schema["doc_id"].dataType.simpleString()
    return (phrases.select("doc_id", "copies", "start", "content", "top", "low", "high").mapInArrow(
        run, f"doc_id {kind}, key long, piece long, copies long, whole long, start long, size long, top long, low long, high long"))


def _parted(phrases: DataFrame, window: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Part the phrases of keys that are too ``large`` for one sort.

    Returns the covered bytes (doc_id, first, end) of parts that repeat as a
    whole, and a dictionary of all other phrases and parts by keys of bounded
    size.  Only parts that are still open keep their bytes, from one step to
    the next.
    """
    spark = phrases.sparkSession
    covered, dictionaries, folder = [], [], scratch_path(spark, "parted")
    columns = ["key", "copies", "doc_id", "start", "top", "low", "high", "content", "large"]
    open_ = phrases.withColumns({c: F.lit(v).cast("long") for c, v in (("top", -1), ("low", 0), ("high", 0))}).select(columns)
    step, schema = 0, open_.schema
    while True:
        open_.write.partitionBy("large").parquet(f"{folder}/{step}")
        if step:
            remove_scratch(spark, f"{folder}/{step - 1}/large=true")
        known = spark.read.schema(schema).parquet(f"{folder}/{step}")
        dictionaries.append(known.where("not large").select(F.col("key").alias("trigger"), "copies", "doc_id", "start", "content"))
        phrases = known.where("large")
        if phrases.isEmpty():
            return covered, dictionaries
        parts = stored(_halved(phrases, window), "parts")
        pieces = stored(parts.groupBy("key", "piece").agg(
            F.sum("copies").alias("total"), F.min(F.struct("doc_id", "start", "whole", "size", "top", "low", "high")).alias("place")), "pieces")
        keys = stored(pieces.groupBy("key").agg((F.sum("place.size") > SORTED_BYTES).alias("large"), (F.min("piece") < F.max("piece")).alias("differ"))
                      .where("differ").drop("differ"), "keys")
        covered.append(parts.where("copies = 1").join(pieces.where("total > 1").select("key", "piece"), ["key", "piece"])
                       .select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("end")))
        wanted = pieces.join(keys, "key").select("key", F.col("total").alias("copies"), "large", "place.*")
        open_ = (phrases.select("doc_id", F.col("start").alias("whole"), F.col("content").alias("bytes")).join(wanted, ["doc_id", "whole"])
                 .withColumn("content", F.substring("bytes", (F.col("start") - F.col("whole") + 1).cast("int"), F.col("size").cast("int")))
                 .select(columns))
        step += 1


def _whole(data: bytes, edge: int, step: int) -> int:
    """The nearest place from ``edge`` on where a character of UTF-8 text starts."""
    while 0 < edge < len(data) and data[edge] & 0xC0 == 0x80:
        edge += step
    return edge


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   carry: Sequence[str] = (), characters: bool = False) -> DataFrame:
    """Rows (doc_id, n_bytes, spans, kept, carried) for every text.

    ``spans`` lists the maximal runs (first, end) of bytes covered by a string
    of ``window`` bytes that starts at another place of the corpus too, in the
    same text or another; ``kept`` holds the other bytes.  Null texts count as
    empty.  Texts shorter than ``window`` stay whole.  Rows that share an id
    should share their text; such rows repeat each other.  ``carried`` is a
    struct with the columns named in ``carry``.  With ``characters`` a
    character that a run would cut in half goes with the run as a whole.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       F.struct(F.lit(True).alias("_"), *carry).alias("carried"))
    spark, found = docs.sparkSession, scratch_path(docs.sparkSession, "phrases")
    phrases = _parsed(rows.select("doc_id", "text"), window)
    phrases.write.parquet(found)
    phrases = spark.read.schema(phrases.schema).parquet(found)
    triggers = stored(phrases.groupBy("trigger").agg(F.sum("times").alias("n"), (F.min("phrase") == F.max("phrase")).alias("alike"))
                      .where("n > 1").drop("n"), "triggers")
    shared = stored(phrases.join(triggers, "trigger"), "shared")
    remove_scratch(spark, found)
    distinct = stored(shared.where("not alike").groupBy("trigger", "phrase")
                      .agg(F.sum("times").alias("copies"), F.count("*").alias("entries"), F.min(F.struct("doc_id", "start", "windows")).alias("place"))
                      .select("trigger", "phrase", "copies", "entries", "place.*"), "dictionary")
    large = stored(distinct.groupBy("trigger").agg(F.sum(F.col("windows") + window - 1).alias("size"))
                   .where(F.col("size") > SORTED_BYTES).select("trigger"), "large")

    wanted = (distinct.join(large.withColumn("large", F.lit(True)), "trigger", "left").groupBy("doc_id").agg(F.collect_list(
        F.struct(F.col("trigger").alias("key"), "copies", "start", "windows", F.coalesce("large", F.lit(False)).alias("large"))).alias("wanted")))
    content = F.substring("text", (F.col("w.start") + 1).cast("int"), (F.col("w.windows") + window - 1).cast("int"))
    parted, dictionaries = _parted(rows.join(wanted, "doc_id").select("doc_id", "text", F.explode("wanted").alias("w"))
                                   .select("doc_id", "w.*", content.alias("content")), window)
    # No more than ``COMMON_PHRASES`` phrases can each have a larger share of all entries than this.
    common = F.col("entries") > (shared.count() // COMMON_PHRASES + 1)
    again, key = distinct.where("copies > 1").select("trigger", "phrase", common.alias("common")), ["trigger", "phrase"]
    often = F.broadcast(again.where("common"))
    differing = shared.where("not alike")
    place = ["doc_id", "start", "windows", "times"]
    whole = (shared.where("alike").select(place)
             .unionByName(differing.join(often, key).select(place))
             .unionByName(differing.join(often, key, "left_anti").join(again.where("not common"), key).select(place))
             .select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows") * F.col("times") + window - 1).alias("end")))
    in_part = _partly_repeated(reduce(DataFrame.unionByName, dictionaries), window)
    covered = (reduce(DataFrame.unionByName, parted, whole).unionByName(in_part).groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("covered")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, spans, kept = [], [], []
            for data, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[list[int]] = []
                for span in found or ():
                    if merged and span["first"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["end"])
                    else:
                        merged.append([span["first"], span["end"]])
                if characters:
                    merged = [[_whole(data, first, -1), _whole(data, end, 1)] for first, end in merged]
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                sizes.append(len(data))
                spans.append([{"first": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            pair = pa.struct([("first", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pair)),
                                              pa.array(kept, pa.binary()), batch.column(3)],
                                             ["doc_id", "n_bytes", "spans", "kept", "carried"])

    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_bytes"),
                         F.expr("cast(null as array<struct<first: long, end: long>>)").alias("spans"),
                         F.col("text").alias("kept"), "carried").schema
    return (rows.join(covered, "doc_id", "left").select("doc_id", "text", "covered", "carried").mapInArrow(cut, schema)
            .withColumn("carried", F.col("carried").dropFields("_") if carry else F.lit(None)))
