"""The operators applied to the tables of a folder.

Every function takes (spark, tables_dir) and reads whole tables.  Digest
columns (hashes, counts) are derived here from what the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm import (byte_bpe, collocations, embedding_dedup, exact_dedup, language_id, licenses, near_dedup, packing,
                        passage_dedup, quality, ranked_search, sharding, vector_search)

GOOD = 0.3


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never trained on."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat a 400-byte string of the corpus."""
    found = passage_dedup.remove_repeats(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_read(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards with equally many documents; equal texts stay together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = sharding.stored(_read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("group")), "documents")
    placed = sharding.balanced_shards(docs, "group")
    return docs.join(placed, "doc_id").select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                              F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal but for blanks, and which of them stays."""
    return exact_dedup.exact_duplicates(_read(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.93 or more."""
    return embedding_dedup.similar_vectors(_read(spark, tables_dir, "embeddings"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by three quarters of their 5-word shingles."""
    return near_dedup.near_duplicates(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` lies in the packed sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones not held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    field = quality.train(docs, _read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return quality.score_quality(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with word positions."""
    def joined(hits: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{hits}.label")), ",")

    found = licenses.scan_licenses(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("phrase_hits").cast("long").alias("n_base"),
                        F.array_min("phrase_hits.start").alias("first_word"), F.array_max("phrase_hits.start").alias("last_word"),
                        joined("phrase_hits").alias("base_labels"), joined("hits").alias("labels"), "score")


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest two- and three-word phrases of every language."""
    return collocations.collocations(_read(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return ranked_search.search(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _read(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
