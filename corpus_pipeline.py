"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, and ``run`` stores its
result before the next one reads it, so a lost executor repeats one stage at
most. All but the last stage return the columns of the documents unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwell.llm import decontamination, near_duplicates, packing, quality_classifier, toxicity
from chartwell.llm.jobs import KEEP_QUALITY, TOXIC, read_vocabulary
from chartwell.llm.text import table
from chartwell.session import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the votes over ``docs``, takes to be good."""
    return docs.where(quality_classifier.quality(docs["text"], quality_classifier.train(docs)) >= KEEP_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without enough significant toxic passages, as learned from the table of labels."""
    return docs.where(toxicity.toxicity(docs["text"], toxicity.train(docs, table(spark, tables_dir, "labels"))) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents, each stored beneath the shared checkpoint folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
