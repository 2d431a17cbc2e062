"""Shards of equal size that keep linked documents together.

Balanced label propagation: documents start in random shards, and every group
of linked documents moves as a whole to the shard that holds most of it.
Groups move in order of size, largest first, and the room of the shards is
counted exactly: a group whose shard is full moves to one that still has room
for it.  Only a group that fits into no shard is cut, and then it fills whole
shards.  Unlinked documents take the gaps, so that the shards differ by at
most one document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.tables import stored
from odflow.session import broadcast_checked

ROWS_PER_WINDOW = 500_000


def number_rows(rows: DataFrame, by: str, last: Column, total: int, out: str = "slot") -> DataFrame:
    """Number the rows of each ``by`` from 0 without gaps, those with ``last`` true at the end.

    Rows are numbered within parts of bounded size and shifted by the sizes of
    the parts before, so that no task sees all rows of a ``by``.
    """
    parts = max(1, -(-total // ROWS_PER_WINDOW))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)) + F.when(last, parts).otherwise(0))
    before = Window.partitionBy(by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(by, "__part").agg(F.count("*").alias("__n"))
              .select(by, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(by, "__part").orderBy("doc_id")) - 1
    return (dealt.withColumn("__place", place).join(starts, [by, "__part"])
            .withColumn(out, F.col("__place") + F.col("__start")).drop("__part", "__place", "__start"))


def allot(sizes: Iterable[tuple[int, int, int]], room: list[int]) -> tuple[dict[tuple[int, int], list], list[list]]:
    """Find shards for groups, given as (size, wished shard, number of groups).

    Returns runs (number of groups, target) for every size and wish, and runs
    (documents, shard) for every group that has to be cut.  The target of the
    i-th cut group is the number of shards plus i.  A cut group leaves all its
    shards but the last one full, so there are at most as many as shards.
    """
    room = list(room)
    runs: dict[tuple[int, int], list] = defaultdict(list)
    cut: list[list] = []

    def fill(size: int, wish: int, groups: int, shard: int) -> int:
        moved = min(groups, room[shard] // size)
        if moved:
            runs[size, wish].append((moved, shard))
            room[shard] -= moved * size
        return groups - moved

    def fullest(size: int) -> int | None:
        """The shard with the least room that takes ``size`` documents."""
        return min((s for s in range(len(room)) if room[s] >= size), key=room.__getitem__, default=None)

    for size, alike in groupby(sorted(sizes, reverse=True), lambda row: row[0]):
        left = [(wish, fill(size, wish, groups, wish)) for _, wish, groups in alike]
        for wish, groups in left:
            while groups:
                if (shard := fullest(size)) is not None:
                    groups = fill(size, wish, groups, shard)
                    continue
                pieces, rest = [], size
                while rest:
                    if (shard := fullest(rest)) is None:
                        shard = max(range(len(room)), key=room.__getitem__)
                    pieces.append((min(rest, room[shard]), shard))
                    room[shard] -= pieces[-1][0]
                    rest -= pieces[-1][0]
                runs[size, wish].append((1, len(room) + len(cut)))
                cut.append(pieces)
                groups -= 1
    return runs, cut


def _dealt(rows: DataFrame, by: str, largest: int, runs: dict[int, list]) -> DataFrame:
    """``rows`` with the ``target`` that ``runs`` has for their place within ``by``."""
    table = rows.sparkSession.createDataFrame(
        [(key, list(accumulate(n for n, _ in found)), [target for _, target in found]) for key, found in runs.items()],
        f"{by} long, ends array<long>, targets array<int>")
    passed = F.size(F.filter("ends", lambda end: end <= F.col("k")))
    return (number_rows(rows, by, F.lit(False), largest, "k").join(broadcast_checked(table), by)
            .withColumn("target", F.element_at("targets", passed + 1)).drop("k", "ends", "targets"))


def _together(linked: DataFrame, quota: list[int]) -> DataFrame:
    """Rows (doc_id, shard) of all linked documents, no shard above its quota."""
    shards = len(quota)
    held = linked.groupBy("group", "n", "shard").agg(F.count("*").alias("here"))
    wishes = stored(held.groupBy("group", "n").agg(F.max_by("shard", F.struct("here", F.xxhash64("group", "shard"))).alias("wish"))
                    .select(F.col("group").alias("doc_id"), (F.col("n") * shards + F.col("wish")).alias("kind")), "wishes")
    kinds = {r.kind: r.n for r in wishes.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    runs, cut = allot([(kind // shards, kind % shards, n) for kind, n in kinds.items()], quota)
    targets = stored(_dealt(wishes, "kind", max(kinds.values()), {size * shards + wish: found for (size, wish), found in runs.items()})
                     .select(F.col("doc_id").alias("group"), "target"), "targets")
    moved = linked.select("doc_id", "group").join(targets, "group").select("doc_id", F.col("target").cast("long").alias("target"))
    if not cut:
        return moved.select("doc_id", F.col("target").cast("int").alias("shard"))
    moved = stored(moved, "moved")
    pieces = {shards + i: found for i, found in enumerate(cut)}
    spread = _dealt(moved.where(F.col("target") >= shards).withColumnRenamed("target", "part"), "part",
                    max(sum(n for n, _ in found) for found in cut), pieces)
    return (moved.where(F.col("target") < shards).select("doc_id", F.col("target").cast("int").alias("shard"))
            .unionByName(spread.select("doc_id", F.col("target").alias("shard"))))


def balanced_shards(docs: DataFrame, group_col: str, shards: int = 16,
                    id_col: str = "doc_id") -> DataFrame:
    """Rows (doc_id, shard, slot): shards from 0, numbered without gaps.

    Documents of one ``group_col`` are linked; a null group links nothing.
    Shards differ by at most one row.  A group larger than a shard fills as
    many as it needs.  Rows that repeat an id are placed one by one; other columns
    are ignored; an empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("group"),
                              F.pmod(F.xxhash64(F.col(id_col)), F.lit(shards)).cast("int").alias("shard")), "rows")
    groups = stored(rows.where("group is not null").groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    total = rows.count()
    marked = stored(rows.join(groups, "group", "left"), "marked")
    quota = [total // shards + (i < total % shards) for i in range(shards)]
    linked = marked.where("n is not null").select("doc_id", "group", "n", "shard")
    linked = linked.select("doc_id", "shard") if linked.isEmpty() else _together(linked, quota)
    single = marked.where("n is null").select("doc_id", "shard", F.lit(True).alias("free"))
    placed = stored(number_rows(linked.select("doc_id", "shard", F.lit(False).alias("free")).unionByName(single),
                                "shard", F.col("free"), total // shards), "placed")
    sizes = [0] * shards
    for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect():
        sizes[r["shard"]] = r.n
    fits = F.col("slot") < F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1)
    room = [max(0, q - n) for q, n in zip(quota, sizes)]
    ends = [0, *accumulate(room)]
    over = number_rows(placed.where(~fits).select("doc_id", F.lit(0).alias("all")), "all", F.lit(False), max(1, ends[-1]), "k")
    target, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i in reversed(range(shards)):
        target = F.when(F.col("k") < ends[i + 1], F.lit(i)).otherwise(target)
        slot = F.when(F.col("k") < ends[i + 1], F.col("k") - ends[i] + min(sizes[i], quota[i])).otherwise(slot)
    return (placed.where(fits).select("doc_id", "shard", F.col("slot").cast("long").alias("slot"))
            .unionByName(over.select("doc_id", target.alias("shard"), slot.cast("long").alias("slot"))))
