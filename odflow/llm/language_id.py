"""Language of a text by known words first and shorter n-grams after.

Every word a language's training texts contain scores its log frequency there.
A word that a language has not seen is scored by its character n-grams: the
longest length of which any n-gram is known, with a penalty for each step down.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.tables import texts
from odflow.session import broadcast_checked

WORDS = re.compile(r"[^\W\d_]+").findall
LONGEST_GRAM = 5
STEP_DOWN = log(0.4)
REMEMBERED = 400_000


class LanguageModel:
    """Word and n-gram log frequencies per language.

    ``counts`` maps a language to its words and their counts.  A language
    without a given word or n-gram scores it as if seen half a time.
    """

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        grams = [[Counter() for _ in self.languages] for _ in range(LONGEST_GRAM + 1)]
        for at, lang in enumerate(self.languages):
            for word, n in counts[lang].items():
                marked = f" {word} "
                for size in range(1, LONGEST_GRAM + 1):
                    for i in range(len(marked) - size + 1):
                        grams[size][at][marked[i:i + size]] += n
        self.words, _ = self._logs([counts[lang] for lang in self.languages])
        self.grams = [self._logs(per_language) for per_language in grams]
        self._rows: dict[str, int] = {}
        self._table = np.zeros((1024, len(self.languages)))

    @staticmethod
    def _logs(per_language: list[dict[str, int]]) -> tuple[dict[str, tuple[float, ...]], tuple[float, ...]]:
        """Log frequencies per language by key, and those of an unseen key."""
        totals = [max(1, sum(counts.values())) for counts in per_language]
        keys = {key for counts in per_language for key in counts}
        return ({key: tuple(log((counts.get(key, 0) or 0.5) / total) for counts, total in zip(per_language, totals))
                 for key in keys}, tuple(log(0.5 / total) for total in totals))

    def _score(self, word: str) -> tuple[float, ...]:
        if word in self.words:
            return self.words[word]
        marked, penalty = f" {word} ", STEP_DOWN
        for size in range(LONGEST_GRAM, 0, -1):
            known, unseen = self.grams[size]
            found = [known.get(marked[i:i + size], unseen) for i in range(len(marked) - size + 1)]
            if any(logs is not unseen for logs in found):
                return tuple(penalty + sum(logs) / len(found) for logs in zip(*found))
            penalty += STEP_DOWN
        return (0.0,) * len(self.languages)

    def score_words(self, words: list[str]) -> np.ndarray:
        rows = self._rows
        new = [word for word in set(words) if word not in rows]
        if len(rows) + len(new) > REMEMBERED:
            rows.clear()
            new = list(set(words))
        if new:
            while len(rows) + len(new) > len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
            for word in new:
                self._table[len(rows)] = self._score(word)
                rows[word] = len(rows)
        return self._table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))]

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 without any letter.

        The probability compares mean word scores, so it does not run to 1 on
        long texts merely because they are long.
        """
        words = WORDS(text.lower())
        if not self.languages or not any(map(str.isalpha, "".join(words))):
            return "und", 0.0
        mean = self.score_words(words).mean(axis=0)
        odds = np.exp(mean - mean.max())
        best = int(mean.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          max_texts: int = 5_000, max_words: int = 50_000) -> LanguageModel:
    """Fit a model on about ``max_texts`` rows of each language.

    The rows are drawn by a hash of their id, so a rare language keeps all of
    its texts.  Of each language the ``max_words`` most frequent words are
    kept.  Rows without a language or text are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col).cast("string"), F.lit("language")).alias("draw"))
    shares = rows.groupBy("lang").agg((F.lit(max_texts << 20) / F.count("*")).alias("share"))
    drawn = rows.join(broadcast_checked(shares), "lang").where(F.pmod("draw", F.lit(1 << 20)) < F.col("share"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen[lang].update(WORDS(text.lower()))
        found = [(lang, word, n) for lang, words in seen.items() for word, n in words.items()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["lang", "word", "n"])

    counts = (drawn.select("lang", "text").mapInArrow(count_words, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    by_language: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, word, n in counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_words).drop("rank").toLocalIterator():
        by_language[lang][word] = n
    return LanguageModel(by_language)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, lang_pred, score) for every whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Repeated
    rows each get a result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = texts(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
