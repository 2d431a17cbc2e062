"""Exact, near and passage duplicates against brute force over small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from odflow.llm import embedding_dedup, exact_dedup, near_dedup, passage_dedup
from odflow.llm.tables import BYTES_AT_ONCE, connected_components, in_slices


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(n)]


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)}


@pytest.mark.parametrize("table_bytes", [1 << 20, 600])
def test_exact_duplicates_ignore_blanks_and_keep_the_longest(documents, table_bytes):
    texts = [(1, "a b"), (2, "ab"), (3, "a\tb "), (4, None), (5, " \n"), (6, ""), (7, "a b"), (8, "é" * 500), (9, "é" * 500)]
    texts += [(100 + i, f"text {i % 40}") for i in range(200)]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(texts), table_bytes=table_bytes).collect()}
    equal = {}
    for i, t in texts:
        equal.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    for group in equal.values():
        for _, i in group:
            assert (found[i].keep_id, found[i].group_size) == (min(group)[1], len(group))
            assert found[i].kept == (i == min(group)[1])
    assert len(found) == len(texts)


def test_exact_duplicates_of_an_empty_table(documents, spark):
    assert exact_dedup.exact_duplicates(documents([(1, "a")]).limit(0)).count() == 0


def test_exact_duplicates_with_text_ids_and_without_ids(spark):
    rows = [("b", "one two"), ("a", "onetwo"), ("c", "one two"), (None, "one two"), (None, None), ("d", "x")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).drop("text_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("a", "b", 4, False), ("b", "b", 4, True), ("c", "b", 4, False), (None, "b", 4, False), (None, None, 1, True), ("d", "d", 1, True)], key=str)


def near_table():
    base = words(1, 300)
    texts = [(0, " ".join(base))]
    for i in range(1, 60):  # copies with a few words changed: some stay above the threshold, some do not
        copy, rng = list(base), random.Random(i)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(300)] = f"new{i}"
        texts.append((i, " ".join(copy).upper() if i % 7 == 0 else " ".join(copy)))
    return texts + [(90, None), (91, ""), (92, " \t"), (93, "one two"), (94, "One  two"), (95, "two one"), (96, " ".join(words(9, 5000)))]


@pytest.mark.parametrize("block", [4_000_000, 2_000])
def test_near_duplicates_match_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    texts, sets = near_table(), {}
    for i, t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    expected = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    found = {r.doc_id: r for r in near_dedup.near_duplicates(documents(texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_near_copies_among_many_documents_that_share_half_their_text(documents):
    """Made-up documents with one common passage; every hundredth has a copy with two words changed."""
    rng, common = random.Random(8), " ".join(words(7, 60))
    texts = [(i, common + " " + " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(60))) for i in range(5000)]
    for i in range(0, 5000, 100):
        copy = texts[i][1].split()
        copy[rng.randrange(5, 55)] = copy[rng.randrange(65, 115)] = "changed"
        texts.append((10_000 + i, " ".join(copy)))
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents(texts)).collect()}
    assert found == {i: i - 10_000 if i >= 10_000 else i for i, _ in texts}


def check_passages(found, texts, window=400):
    data = {i: (t or "").encode() for i, t in texts}
    times = Counter(d[i:i + window] for d in data.values() for i in range(len(d) - window + 1))
    for r in found.collect():
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if times[d[i:i + window]] > 1:
                gone[i:i + window] = True
        assert bytes(r.kept) == bytes(np.frombuffer(d, np.uint8)[~gone]), r.doc_id
        assert sum(s["end"] - s["first"] for s in r.spans) == gone.sum()
        assert r.carried["kept"] == "x"


def test_repeated_passages_match_every_window(documents):
    shared = " ".join(words(3, 120))
    texts = [(1, " ".join(words(4, 60)) + shared + "x"), (2, shared[100:700] + " ".join(words(5, 90))), (3, "y" + shared[:399]),
             (4, "a" * 1000), (5, None), (6, ""), (7, "é" * 150), (8, "ab cd " * 100), (9, " ".join(words(6, 400)))]
    check_passages(passage_dedup.remove_repeats(documents(texts), carry=["kept"]), texts)


def test_a_line_repeated_over_and_over_is_one_entry_of_the_parse(documents):
    """Made-up texts that hold one line, or one letter, many times in a row."""
    assert len(passage_dedup.parse(b"Same line.\n" * 5_000)[0]) <= 3
    assert len(passage_dedup.parse(b"-" * 50_000)[0]) <= 3
    texts = [(i, " ".join(words(i, 30 + i)) + " Same line." * (20 + 9 * i) + " ".join(words(70 + i // 2, 80))) for i in range(12)]
    texts += [(20, "-" * 900), (21, "=" * 401), (22, "=+" * 200), (23, "x" + "-" * 400), (24, " ".join(words(99, 80)) + "ab cd " * 90)]
    check_passages(passage_dedup.remove_repeats(documents(texts), carry=["kept"]), texts)


def test_a_very_common_passage_is_sorted_in_small_parts(documents, monkeypatch):
    whole_sort = passage_dedup.repeated_windows

    def small_sort(phrases, copies, window):
        assert sum(map(len, phrases)) <= 2 * 20_000 + 1_000
        return whole_sort(phrases, copies, window)

    monkeypatch.setattr(passage_dedup, "SORTED_BYTES", 20_000)
    monkeypatch.setattr(passage_dedup, "repeated_windows", small_sort)
    shared = " ".join(words(3, 150))
    texts = [(i, " ".join(words(100 + i, 40)) + shared[i % 3:] + " ".join(words(900 + i // 2, 40))) for i in range(300)]
    check_passages(passage_dedup.remove_repeats(documents(texts), carry=["kept"]), texts)


def test_sorts_of_small_triggers_stay_within_their_size():
    rows = [(trigger, 1, trigger, 0, b"x" * 400) for trigger in range(50) for _ in range(trigger % 4 + 1)]
    held = list(passage_dedup.sorted_together(iter(rows), 2_000))
    assert [row for part in held for row in part] == rows
    assert max(sum(len(row[4]) for row in part) for part in held) <= 2_000
    assert all(a[-1][0] != b[0][0] for a, b in zip(held, held[1:]))


def test_workers_take_large_batches_in_slices():
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(["ab " * 2000] * 3000)], ["doc_id", "text"])
    parts = list(in_slices([batch, batch]))
    assert max(len("".join(part.column(1).to_pylist())) for part in parts) <= BYTES_AT_ONCE + 6000
    assert [i for part in parts for i in part.column(0).to_pylist()] == [*range(3000)] * 2


@pytest.mark.parametrize("tile_rows", [2048, 20])
def test_similar_vectors_match_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(3, 16))
    rows = [(i, (centre[i % 3] + rng.normal(size=16) * 0.25).tolist(), i % 2) for i in range(90)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, [1.0] * 16, None), (105, [], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: g for i, _, g in rows}

    def linked(a, b):
        return a in x and b in x and label[a] == label[b] and x[a] @ x[b] >= 0.93

    ids = [r[0] for r in rows + odd]
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(vectors, tile_rows=tile_rows).collect()}
    assert {i: r.component_id for i, r in found.items()} == components(ids, linked)
    assert {i: r.n_links for i, r in found.items()} == {a: sum(a != b and linked(a, b) for b in ids) for a in ids}
