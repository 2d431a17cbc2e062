"""The document stages on ids that are missing or repeated."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def sentence(seed, n=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))


def test_one_row_of_each_text_passes_whatever_the_ids(spark, scratch, monkeypatch):
    # Texts made up for the test: a row listed twice, two rows without an id, one id with two texts.
    rows = [(1, sentence(1)), (1, sentence(1)), (None, sentence(2)), (None, sentence(3)), (4, sentence(4)), (4, sentence(5)),
            (3, sentence(5)), (None, sentence(4)), (6, sentence(6)), (7, sentence(6) + " more")]
    docs = spark.createDataFrame([(i, t, len(t), "web") for i, t in rows], "doc_id long, text string, n_chars long, source string")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:4])
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
        [(1, sentence(1)), (None, sentence(2)), (None, sentence(3)), (4, sentence(4)), (3, sentence(5)), (6, sentence(6))])


def test_passages_of_fifty_words_go_and_other_characters_stay(spark, scratch):
    """Made-up texts: a passage of 51 words stands in two of them, one holds a replacement character."""
    passage = " ".join("\u00fc" + word[:4] for word in sentence(1, 51).split())
    texts = [sentence(2) + passage + sentence(3), sentence(4) + "\u00e9" + passage + "\u00e8" + sentence(5), sentence(6) + "\ufffd", None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.cut_repeated_passages(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert dict(map(tuple, found.collect())) == {0: sentence(2) + sentence(3), 1: sentence(4) + "\u00e9\u00e8" + sentence(5), 2: texts[2], 3: "", 4: ""}


def test_an_empty_corpus_gives_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
