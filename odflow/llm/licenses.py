"""Licence texts found by their rarest words and those words' positions.

Each licence text is indexed by where the rarest words of its mandatory phrase
stand in it.  In a file, every such word votes for the place where the text
would start; where two agree, the phrase is verified word by word, and the rest
tells how much of the licence is there.
"""

from __future__ import annotations

import re
from math import log
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import texts

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    label: str
    text: str
    required: str


# Short phrases that mark a licence wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
# Common wordings of longer notices, each with the part that must be there.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
# Licence texts and file headers in the folder beside this module, each with its mandatory phrase.
TEXTS = tuple(Notice(label, " ".join(re.findall("[a-z0-9]+", (Path(__file__).parent / "license_texts" / f"{label}.txt").read_text().lower())), required)
              for label, required in (
    ("apache-2.0", "except in compliance with the license"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
))


def words_of(text: Column) -> Column:
    """Words between ASCII separators, with A-Z in lower case.

    Two letters outside ASCII have ASCII lower-case forms; another letter
    stands in for them so that they never spell a licence word.
    """
    plain = F.replace(F.replace(text, F.lit("\u212a"), F.lit("\u00e9")), F.lit("\u0130"), F.lit("\u00e9"))
    return F.array_remove(F.split(F.lower(plain), SEPARATORS), "")


def rarity(files: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES + TEXTS) -> dict[str, float]:
    """Inverse document frequency of every word in ``notices``, over all files."""
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    shown = files.select(F.explode(F.array_append(F.array_intersect("words", F.array(*map(F.lit, vocabulary))), F.lit(""))).alias("word"))
    found = {r.word: r.n for r in shown.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {word: log((1 + found.get("", 0)) / (1 + found.get(word, 0))) for word in vocabulary}


def _voting(notice: Notice, idf: dict[str, float]) -> list[int]:
    """Where the two rarest words of the required phrase stand in the text."""
    words, required = notice.text.split(), notice.required.split()
    shift = next(i for i in range(len(words)) if words[i:i + len(required)] == required)
    rarest = sorted(dict.fromkeys(required), key=lambda word: -idf[word])[:2]
    return [shift + required.index(word) for word in rarest]


def _starts(notice: Notice, idf: dict[str, float]) -> Column:
    """Places (from 0) where two rare words of the text agree and its required phrase stands."""
    words, required = notice.text.split(), notice.required.split()
    shift = next(i for i in range(len(words)) if words[i:i + len(required)] == required)

    def votes(i: int) -> Column:
        return F.transform(F.filter("postings", lambda p: p["word"] == words[i]), lambda p: p["at"] - i)

    ordered = F.array_sort(F.concat(*map(votes, _voting(notice, idf))))
    agreed = F.array_distinct(F.filter(ordered, lambda at, i: at == F.get(ordered, i + 1)))
    phrase = F.array(*map(F.lit, required))
    return F.filter(agreed, lambda at: (at + shift >= 0) & (F.slice("words", F.greatest(at + shift, F.lit(0)) + 1, len(required)) == phrase))


def scan_licenses(files: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES + TEXTS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per file: doc_id, n_words, hits, phrase_hits and score.

    ``hits`` lists (label, start, agreement) for every place of a phrase or
    notice, with its first word's position (a notice cut off at the beginning
    of a file starts below 0) and the share of its words that agree;
    ``phrase_hits`` has only those of ``phrases``.  ``score`` is the largest
    agreement of a notice, half of that for a bare phrase, 0 without a hit.
    Null texts count as empty; repeated rows each get a result; other columns
    are ignored.
    """
    rows = texts(files, id_col, text_col).select("doc_id", words_of(F.col("text")).alias("words"))
    idf = rarity(rows, phrases + notices)
    rare = sorted({notice.text.split()[i] for notice in phrases + notices for i in _voting(notice, idf)})
    postings = F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))),
                      F.filter(F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word"))),
                               lambda p: p["word"].isin(rare)))

    def hits(notice: Notice) -> Column:
        words = notice.text.split()
        text = F.array(*map(F.lit, words))

        def agreement(start: Column) -> Column:
            here = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.least(start, F.lit(0)) + len(words))
            there = F.slice(text, F.greatest(-start, F.lit(0)) + 1, len(words))
            return F.size(F.filter(F.zip_with(here, there, lambda a, b: a == b), lambda same: same)) / len(words)

        return F.transform(_starts(notice, idf), lambda at: F.struct(
            F.lit(notice.label).alias("label"), at.cast("long").alias("start"), agreement(at).alias("agreement")))

    none = F.expr("cast(array() as array<struct<label: string, start: bigint, agreement: double>>)")
    return (rows.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), postings.alias("postings"))
            .select("doc_id", "n_words",
                    F.when(F.size("postings") > 0, F.concat(*map(hits, phrases))).otherwise(none).alias("phrase_hits"),
                    F.when(F.size("postings") > 0, F.concat(*map(hits, notices))).otherwise(none).alias("notice_hits"))
            .select("doc_id", "n_words", F.concat("phrase_hits", "notice_hits").alias("hits"), "phrase_hits",
                    F.greatest(F.coalesce(F.array_max(F.col("notice_hits.agreement")), F.lit(0.0)),
                               F.coalesce(F.array_max(F.col("phrase_hits.agreement")), F.lit(0.0)) / 2).alias("score")))
