"""Phrase mining, ranked search and vector search against plain versions of themselves."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from odflow.llm import collocations, ranked_search, vector_search


def made_up_texts(n: int, seed: int) -> list[str]:
    """Invented texts from few words, with punctuation, capitals and gaps of all kinds."""
    rng = random.Random(seed)
    words = ["The", "river", "über", "a", "NEW", "york", "city", "x1", "of", "ÄRGER", "is", " odd", "long-word"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\r\n", "!?", " \x0b "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return texts + texts[:20] * 3 + ["", " \n\t", "of " * 3000]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def plain_collocations(rows, top, min_count):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            for q in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[q] = max(longer[q], a)
        kept = []
        for p, a in frequent.items():
            if 100 * longer[p] < 50 * a:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(result)


@pytest.mark.parametrize("block", [200, 4 << 20])
def test_collocations_equal_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 5000)
    rows = [(("en", "de", None)[i % 3], text) for i, text in enumerate(made_up_texts(300, 1))] + [("en", None)]
    docs = spark.createDataFrame([(t, l, 1) for l, t in rows], "text string, lang string, score int").repartition(3)
    found = collocations.collocations(docs, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 40, 10)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 3_000_000_000
    grams = spark.createDataFrame([("en", "", 9 * many), ("en", "a", many + 7), ("en", "b", many + 1), ("en", "a b", many)],
                                  "lang string, phrase string, f long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: grams)
    row = collocations.collocations(grams).first()
    assert (row.score, row.n) == (1000000 * many * many // ((many + 7) * (many + 1)), 9 * many)


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def plain_search(docs, items, top):
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall(lower(text)))) for i, text in docs]
    held = [(i, words) for i, words in held if words]
    n_docs, n_terms, df = len(held), sum(sum(w.values()) for _, w in held), Counter(word for _, w in held for word in w)
    result = []
    for item, text in items:
        scored = []
        for i, words in held:
            m = 50 + 50 * sum(words.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * words[w] // (1000 * words[w] + 20 * m))
                        for w in set(term.findall(lower(text))) if words[w])
            if score > 0 and i is not None:
                scored.append((-score, i))
        result += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.mark.parametrize("block_words", [3, 100_000])
def test_ranked_search_equals_scoring_every_pair(spark, monkeypatch, block_words):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(ranked_search, "SCORED_DOCUMENTS", 50)
    docs = [*enumerate(made_up_texts(200, 2)), (1000, None), (None, "river of york")]
    items = [(7, "The river of New York"), (8, "new york city, the city of x1"), (9, None), (10, "unheard words"), (11, "ÜBER river the of"), (12, "")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id int, text string"), top=30)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 30)


def test_ranked_search_of_nothing(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(documents([]), items).count() == 0
    assert ranked_search.search(documents([(1, "a")]), items.limit(0)).count() == 0


def test_shared_sets_are_added_once():
    rng = np.random.default_rng(3)
    common = set(range(20))
    queries = [common | set(rng.integers(20, 60, 5).tolist()) for _ in range(30)] + [{1}, {59}]
    plan, words = ranked_search.share(queries, 60), rng.integers(0, 1000, (60, 4))
    assert (ranked_search.add_up(plan, words) == [words[sorted(q)].sum(axis=0) for q in queries]).all()
    additions = sum(map(len, plan.steps)) + len(plan.rows) - len(queries)
    assert additions < sum(len(q) - 1 for q in queries) / 3


def clustered(rng, n: int, width: int = 16) -> np.ndarray:
    return rng.standard_normal((40, width))[rng.integers(0, 40, n)] + 0.4 * rng.standard_normal((n, width))


def test_vector_search_finds_the_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 300)
    monkeypatch.setattr(vector_search, "SAMPLE", 3000)
    vectors = clustered(np.random.default_rng(4), 6000)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for query, rank, vec_id, score in vector_search.nearest(table, table.where("vec_id % 20 = 0")).collect():
        assert score == pytest.approx(vectors[query] @ vectors[vec_id], abs=1e-12)
        found[query][rank] = vec_id
    hits = 0
    for query in range(0, 6000, 20):
        order = np.argsort(-(vectors @ vectors[query]), kind="stable")
        best = order[order != query][:20].tolist()
        assert sorted(found[query]) == list(range(1, 21)) and query not in found[query].values()
        hits += len(set(best) & set(found[query].values()))
    assert hits / (20 * 300) >= 0.95


def test_a_query_visits_few_parts_of_clustered_vectors():
    router = vector_search.fit(clustered(np.random.default_rng(5), 8192))
    fresh = clustered(np.random.default_rng(5), 1000)
    visited = (router.before(fresh) < router.cover).mean()
    assert router.weights.shape[1] == 32 and visited < 0.35


def test_parts_are_of_equal_size_and_keep_neighbours_together():
    vectors = clustered(np.random.default_rng(6), 2048)
    links = vector_search.neighbours(vectors, vectors, np.arange(2048), 10)
    part = vector_search.balanced_parts(links, 8)
    assert np.bincount(part).tolist() == [256] * 8
    assert (part[links] == part[:, None]).mean() > 0.6


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, -1.0]), (2, [2.0, -1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, []), (8, [1.0, 1.0, 1.0]), (None, [9.0, 9.0]), (9, [1.0, None])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id int, embedding array<float>, part int")
    found = vector_search.nearest(table, table.where("vec_id in (0, 3, 4)"), count=2)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert vector_search.nearest(table.limit(0), table).count() == 0
