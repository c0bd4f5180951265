"""Invariants on generated landings, and plan properties of the published jobs."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartwell.jobs import insights, quality
from chartwell.plans import staging
from chartwell.plans import warehouse as models
from tests import golden

# Made-up field values, including padding, blanks and text that is not a number.
AUTHORS = st.sampled_from(["Ada Vale", " Ada Vale", "Bo Renn", "B. Renn", "B.Renn", "   ", "Cléo Marsh", None])
TITLES = st.sampled_from(["Tide", "Salt, Iron", "NA", "1987", None])
YEARS = st.sampled_from(["2009", "2010", "2010.0", "2011.5", "abc", "0", None])
GENRES = st.sampled_from(["Fiction", "Non Fiction", "fiction", "Fiction ", None])
ROWS = st.lists(st.tuples(TITLES, AUTHORS, st.just("4.5"), st.just("10"), st.just("9"), YEARS, GENRES),
                min_size=0, max_size=40)
LOOKUP = st.lists(st.tuples(st.sampled_from(["Ada Vale", "Bo Renn", "B. Renn", "Zed"]),
                            st.sampled_from(["Norland", "Sudria", "Unknown", None])), max_size=4, unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(books=ROWS, lookup=LOOKUP)
def test_counts_sum_to_staged_rows(spark, books, lookup):
    staged = staging.stg_bestsellers(golden.entries(spark, books))
    raw = staging.raw_lookup(golden.origins(spark, lookup))
    n = staged.count()
    total = lambda df, c: df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]
    assert total(models.fct_author_appearances(staged), "bestseller_appearances") == n
    assert total(models.fct_genre_overall(staged), "bestseller_rows") == n
    # With a unique lookup every author pairs once, so nationality rows sum to the staged rows too.
    assert total(models.fct_nationality_distribution(staged, raw), "bestseller_rows") == n
    assert total(models.fct_nationality_distribution(staged, raw), "distinct_authors") == \
        models.dim_authors(staged).count()
    by_year = models.fct_genre_by_year(staged)
    assert total(by_year, "bestseller_rows") == staged.where(F.col("year").isNotNull()).count()
    ranks = by_year.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.max("genre_rank_in_year").alias("m"))
    assert ranks.where(F.col("n") != F.col("m")).count() == 0


def test_repartitioning_changes_no_result(spark):
    entries = golden.entries(spark)
    a = sorted(tuple(r) for r in models.fct_genre_by_year(staging.stg_bestsellers(entries)).collect())
    b = sorted(tuple(r) for r in models.fct_genre_by_year(
        staging.stg_bestsellers(entries.repartition(7))).collect())
    assert a == b


PYTHON_EXEC = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_filters_reach_the_scan(spark, data_root):
    df = insights.genre_year_price_rating(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(name), IsNotNull(author)]" in plan
    assert "ReadSchema: struct<name:string,author:string,user_rating:string" in plan
    assert "landed_at" not in plan and "source_file" not in plan
