"""Published corpus jobs: each takes ``(spark, tables_dir)`` and returns one row per result over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwell.llm import (decontamination, language_model, licenses, near_duplicates, packing, quality_classifier,
                           quality_rules, sharding, token_counts, toxicity, vector_codes, warc)
from chartwell.llm.text import table
from chartwell.session import fresh_dir

VOCABULARY_FILE = "word_bpe_49k.json"
KEEP_QUALITY = 0.3  # texts at least this likely to be good are kept: dropping a clean one costs more
TOXIC = 0.7


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file's text from ``folder`` or the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the fixed and the adaptive rules."""
    return quality_rules.apply_rules(table(spark, tables_dir, "documents"))


def shard_evenly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of eight even shards, equal texts together."""
    return sharding.shard_documents(table(spark, tables_dir, "documents"), shards=8)


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, quality`` (probability of a good text) and ``kept`` for every document."""
    docs = table(spark, tables_dir, "documents")
    model = quality_classifier.train(docs)
    return (docs.select("doc_id", quality_classifier.quality("text", model).alias("quality"))
            .withColumn("kept", F.col("quality") >= KEEP_QUALITY))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return decontamination.find_benchmark(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document; the limit is 2048 tokens."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), read_vocabulary())


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), read_vocabulary())


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; a third of the ids is held out of training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability and perplexity of every document; a tenth of the ids is held out of training."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0, F.lit(False))
    return language_model.score_texts(table(spark, tables_dir, "documents"), held_out)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per licence notice found in a document."""
    docs = table(spark, tables_dir, "documents")
    return licenses.find_licenses(docs, licenses.train(docs))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, equal pages once, and list every record as the archives give it back."""
    archives = fresh_dir(spark, "web-archives")
    warc.write_warc(table(spark, tables_dir, "pages"), archives)
    number = lambda column: F.regexp_extract(column, "([0-9-]+)>$", 1).cast("long")
    return warc.read_warc(spark, archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri")


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for every usable embedding, with its error and that of its label."""
    return vector_codes.compress_vectors(table(spark, tables_dir, "embeddings"))
