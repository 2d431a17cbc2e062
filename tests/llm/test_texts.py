"""Tokens, packing, shards, licences, language and quality over small tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odflow.llm import byte_bpe, language_id, licenses, packing, quality, queries, sharding

# Texts made up for the tests: blanks, symbols, other scripts, one very long word.
ODD = ["", None, " a  b\n\n c ", "it's  <|endoftext|>", "日本語 🎉 Σας İx", "x" * 4000, "Don't, (stop)! 12,5", "a\tb　c "]


def test_bytes_pairs_agree_with_the_library_and_round_trip(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.parse_ranks(f.read()), special_tokens={})
    rng = random.Random(3)
    texts = list(enumerate(ODD + ["".join(rng.choices("ab theréß \n.1", k=300)) for _ in range(50)]))
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(documents(texts), path), path).collect()}
    for i, text in texts:
        assert found[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


def test_words_are_merged_together_not_one_by_one(tokenizers_dir, monkeypatch):
    """Made-up words of 1 to 80 bytes; only those over the short size may take the way of single pieces."""
    with open(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng, pairs, single = random.Random(5), byte_bpe.BytePairs(ranks), []
    whole = byte_bpe.BytePairs.encode
    monkeypatch.setattr(byte_bpe.BytePairs, "encode", lambda self, piece: single.append(len(piece)) or whole(self, piece))
    words = ["".join(rng.choices("abcdeéstñи", k=rng.randint(1, 40))) for _ in range(3000)] + ["a" * 80, ""]
    found = pairs.encode_all([word.encode() for word in words])
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == [library.encode_ordinary(word) for word in words]
    assert single[0] > byte_bpe.SHORT and len(single) < 1000


def test_pieces_hold_the_tokenizers_ids(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = list(enumerate(ODD + ["Word, word; WORD's É."]))
    found = defaultdict(list)
    for r in packing.token_pieces(documents(texts), path, length=100).orderBy("doc_id", "piece").collect():
        assert r.start == len(found[r.doc_id]) and r.length <= 100
        found[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts}


def test_packing_is_gapless_and_close_to_the_least(spark):
    rng = random.Random(5)
    lengths = [rng.randint(1, 900) for _ in range(3000)] + [1000] * 5
    packed = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long"), 1000)
    sequences = defaultdict(list)
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    assert Counter(n for s in sequences.values() for _, n in s) == Counter(lengths)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1000
    assert len(sequences) <= 1.01 * sum(lengths) / 1000 + 1


def test_two_pieces_replace_the_smallest():
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_shards_are_even_and_keep_groups(documents):
    docs = documents([(i, None) for i in range(1000)]).withColumn(
        "link", F.when(F.col("doc_id") < 300, F.lit("large")).when(F.col("doc_id") < 600, (F.col("doc_id") % 50).cast("string")))
    rows = sharding.balanced_shards(docs, "link", shards=8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
    assert sorted(map(len, slots.values())) == [125] * 8 and all(sorted(s) == list(range(125)) for s in slots.values())
    shards = defaultdict(set)
    for r in rows:
        if 300 <= r.doc_id < 600:
            shards[r.doc_id % 50].add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())
    assert len({r["shard"] for r in rows if r.doc_id < 300}) == 3


def test_only_groups_that_fit_no_shard_are_cut():
    runs, cut = sharding.allot([(60, 0, 3), (2, 1, 40), (250, 1, 1), (7, 1, 10)], [100] * 6)
    assert [sorted(n for n, _ in pieces) for pieces in cut] == [[50, 100, 100]]
    assert {kind: sum(n for n, _ in found) for kind, found in runs.items()} == {(60, 0): 3, (2, 1): 40, (250, 1): 1, (7, 1): 10}
    used = [0] * 6
    for n, shard in [(n * size, shard) for (size, _), found in runs.items() for n, shard in found if shard < 6] + cut[0]:
        used[shard] += n
    assert max(used) <= 100 and sum(used) == 580


def test_licence_phrases_with_positions(documents):
    texts = [(1, "All rights reserved. ALL RIGHTS-RESERVED"), (2, "x Licensed under CC BY-NC 4.0."), (3, None), (4, "rights all reserved"),
             (5, "GNU General Public License, version 3"), (6, "public license"), (7, "CK CC KBY é cc"), (8, "ccby cc, by")]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(texts)).collect()}
    hits = {i: [(h.label, h.start) for h in r.phrase_hits] for i, r in found.items()}
    assert hits == {1: [("reserved", 0), ("reserved", 3)], 2: [("cc-by", 3)], 3: [], 4: [], 5: [("gpl", 1)], 6: [], 7: [], 8: [("cc-by", 1)]}
    assert [found[i].n_words for i in range(1, 9)] == [6, 8, 0, 3, 6, 2, 5, 3]
    assert "cc-by-nc" in [h.label for h in found[2].hits] and found[2].score == 1.0


def test_licence_texts_in_comments_changed_and_cut_off(documents):
    whole = {notice.label: (Path(licenses.__file__).parent / "license_texts" / f"{notice.label}.txt").read_text() for notice in licenses.TEXTS}
    comment = "Copyright (c) 2020 Nobody\n * " + whole["mit"].replace("\n", "\n * ")
    texts = [(i, text) for i, text in enumerate(whole.values())] + [
        (10, comment), (11, whole["isc"].replace("THE AUTHOR", "NOBODY ELSE", 1) + comment), (12, whole["gpl-3.0"][20:]),
        (13, " ".join(sorted(whole["mit"].split()))), (14, "copy of software")]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(texts), notices=licenses.TEXTS).collect()}
    hits = {i: {(h.label, h.start): h.agreement for h in r.hits if h.label in whole} for i, r in found.items()}
    assert [hits[i] for i in range(len(whole))] == [{(label, 0): 1.0} for label in whole]
    assert hits[10] == {("mit", 4): 1.0}
    assert 0.2 < hits[11].pop(("isc", 0)) <= 1.0 and list(hits[11].values()) == [1.0]
    (((label, start), share),) = hits[12].items()
    assert label == "gpl-3.0" and start < 0 and 0.9 < share < 1
    assert hits[13] == hits[14] == {}


def test_languages_of_held_out_documents(spark, mid_dir):
    found = queries.document_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = [r.lang == r.lang_pred for r in found.where("held_out").collect()]
    assert sum(held) >= 0.98 * len(held)


def test_language_without_letters_is_undetermined():
    model = language_id.LanguageModel({"en": {"the": 5, "thing": 2}, "de": {"der": 5, "ding": 2}})
    assert model.predict("12 % --") == ("und", 0.0)
    assert model.predict("The things")[0] == "en"


def test_quality_of_held_out_documents(spark, mid_dir):
    found = queries.document_quality(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


def test_marginals_agree_with_all_labelings():
    rng = np.random.default_rng(2)
    field = quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(4, 3))
    good, _ = field.marginals(features, np.array([4]))
    weight, total = np.zeros(4), 0.0
    for code in range(16):
        labels = np.array([code >> i & 1 for i in range(4)])
        p = np.exp(labels @ (features @ field.weights) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:])))
        total += p
        weight += p * labels
    assert np.allclose(good, weight / total)


def test_a_rare_language_is_learned_and_numbers_have_none(spark):
    rows = [(i, "the river runs to the sea", "en") for i in range(400)] + [(1000 + i, "der fluss ist sehr breit", "de") for i in range(3)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_texts=20)
    assert model.predict("fluss breit")[0] == "de" and model.predict("river")[0] == "en"
    assert [model.predict(text) for text in ("\u00bd \u00b2", "12", "")] == [("und", 0.0)] * 3
