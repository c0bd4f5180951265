"""Every corpus operator gives a defined result for odd rows and for empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartwell.llm import (decontamination, language_model, licenses, near_duplicates, packing, quality_classifier,
                           quality_rules, sharding, token_counts, toxicity)
from chartwell.llm.jobs import read_vocabulary
from tests.llm.conftest import prose


def labels(spark):
    return spark.createDataFrame([(1, 0), (2, 0), (3, 1), (3, 0), (None, 1), (4, None)], "doc_id long, toxic int")


#: Operators that return a row for every document.
ONE_ROW_EACH = {
    "quality rules": lambda d: quality_rules.apply_rules(d),
    "quality": lambda d: d.select("doc_id", quality_classifier.quality("text", quality_classifier.train(d))),
    "near duplicates": lambda d: near_duplicates.near_duplicate_groups(d),
    "language model": lambda d: language_model.score_texts(d, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))),
    "token counts": lambda d: token_counts.token_counts(d, read_vocabulary()),
    "toxicity": lambda d: d.select("doc_id", toxicity.toxicity("text", toxicity.train(d, labels(d.sparkSession)))),
    "shards": lambda d: sharding.shard_documents(d),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_every_document(odd_docs, name):
    ids = lambda df: sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in df.select("doc_id").collect())
    assert ids(ONE_ROW_EACH[name](odd_docs)) == ids(odd_docs)
    assert ONE_ROW_EACH[name](odd_docs.limit(0)).collect() == []


def test_searches_report_odd_rows_and_bear_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, " ".join(prose(3).split()[10:50])), (2, None), (3, ""), (4, "too short")],
                                  "item_id long, text string")
    found = decontamination.find_benchmark(odd_docs, items).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["3", "None"] and {r["item_id"] for r in found} == {1}
    assert decontamination.find_benchmark(odd_docs, items.limit(0)).count() == 0
    assert decontamination.find_benchmark(odd_docs.limit(0), items).count() == 0
    model = licenses.train(odd_docs)
    assert licenses.find_licenses(odd_docs, model).count() == 0
    assert licenses.find_licenses(odd_docs.limit(0), licenses.train(odd_docs.limit(0))).count() == 0
    assert packing.pack_documents(odd_docs.limit(0), read_vocabulary()).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_docs, tmp_path):
    path = str(tmp_path)
    odd_docs.write.parquet(os.path.join(path, "documents.parquet"))
    labels(spark).write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([(1, " ".join(prose(3).split()[10:50]))], "item_id long, text string").write.parquet(
        os.path.join(path, "benchmark.parquet"))
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == odd_docs.columns, name
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, path).collect()}
    assert packed >= set(range(30)) - {3} and not packed & {3, 100, 101, 102, None}
