"""Typed loads and restated facts from made-up CSV files, and headlines against every range one by one."""

from __future__ import annotations

import random
from itertools import groupby

from chartwell.operators.skew import join_frequent_apart
from chartwell.plans import corrections, reports, year_ranges
from tests.test_stored_files import HEADER, stored, values


def test_records_are_loaded_or_set_aside_with_a_reason(spark, tmp_path):
    good = "T,A,4.5,-1,2,2019,F\n"
    files = stored(
        spark, ("b1", 1, HEADER + "\nold,A,1,1,1,2019,F\n"),
        ("b1", 2, "﻿" + HEADER + "\r\n" + good + '"a ""b"", \n c",A,.5,,"",02019,\n' + "T,A,4.5,1,2,2019\n"
         + "T,A,4.5,1,2,2019,F,more\n" + "T,A,4d,x,2,2019,F\n" + "T,A,4,1.0,2,2019,F\n" + "T,A,4,1,$2,0,F\n"
         + "T,A,4,1,2,0,F\n" + good),
        ("b2", 1, HEADER.lower() + "\n" + good), ("b3", 1, HEADER + "\n"),
        ("n1", 1, "author,nationality\nA,Irish\nB\nC,\n"), ("n2", 1, "nationality,author\nIrish,A\n"))
    books, lookup = corrections.load_seeds(files, str(tmp_path))
    loaded = ("T", "A", 4.5, -1, 2, 2019, "F")
    nothing = (None,) * 7
    assert sorted((tuple(r) for r in books.drop("record", "outcome").collect())) == [
        ("b1", 2, *loaded, None), ("b1", 3, 'a "b", \n c', "A", 0.5, None, None, 2019, None, None),
        ("b1", 4, *nothing, "fields"), ("b1", 5, *nothing, "fields"), ("b1", 6, *nothing, "user_rating"),
        ("b1", 7, *nothing, "reviews"), ("b1", 8, *nothing, "price"), ("b1", 9, *nothing, "year"),
        ("b1", 10, *loaded, None), ("b2", 2, *nothing, "header")]
    assert values(books.where("reason = 'price'").select("record")) == [("T,A,4,1,$2,0,F",)]
    assert dict(books.dtypes)["user_rating"] == "double" and dict(books.dtypes)["year"] == "bigint"
    assert values(lookup.drop("outcome")) == [
        ("n1", 2, "A", "Irish", None, None), ("n1", 3, None, None, "fields", "B"), ("n1", 4, "C", None, None, None),
        ("n2", 2, None, None, "header", "Irish,A")]


def test_corrections_restate_the_counts_they_change(spark, tmp_path):
    line = "{},{},4,1,5,{},{}\n".format
    files = stored(
        spark, ("b1", 1, HEADER + "\n" + line("T", " A", 2019, "F") + line("U", "B", 2019, "F") + line("V", "B", "x", "N")),
        ("b1", 3, HEADER + "\n" + line("T", " A", 2019, "F") + line("U", "B", 2020, "") + line("V", "B", "x", "N")),
        ("b2", 1, HEADER + "\n" + line("W", "C", 2020, "F") + line("", "C", 2020, "F")),
        ("n1", 1, "author,nationality\nB,Irish\nB,Welsh\n"), ("n1", 2, "author,nationality\nB,Irish\nC,\n"))
    for run in ("once", "again"):
        changes = corrections.restate_facts(spark, files, str(tmp_path / run))
        assert sorted((tuple(r) for r in changes.collect()), key=repr) == sorted([
            ("fct_nationality_distribution", None, "Welsh", 2, 0), ("fct_genre_overall", None, "F", 3, 2),
            ("fct_genre_overall", None, None, 0, 1), ("fct_genre_by_year", 2019, "F", 2, 1),
            ("fct_genre_by_year", 2020, None, 0, 1)], key=repr)
    facts = spark.read.parquet(str(tmp_path / "again/latest/fct_author_appearances/*"))
    assert values(facts.select("author", "bestseller_appearances")) == [("A", 1), ("B", 2), ("C", 1)]


def test_headlines_match_each_range(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *"ABCDE"]), rng.choice([None, "F", "N"]), rng.choice([None, -3, 2001, 2002, 2005, 2006]))
            for _ in range(60)]
    lookup = [("A", "Irish"), ("A", "Welsh"), ("B", "Irish"), ("Z", "Thai")]
    got = year_ranges.headlines_by_range(spark.createDataFrame(rows, "author string, genre string, year long"),
                                         spark.createDataFrame(lookup, "author string, nationality string")).collect()
    years = sorted({y for *_, y in rows if y is not None})

    def most(labels):
        counts = [(-len(list(found)), label) for label, found in groupby(sorted(labels, key=lambda x: (x is not None, x or "")))]
        return min(counts, key=lambda c: (c[0], c[1] is not None, c[1] or ""))[1]

    want = []
    for i, low in enumerate(years):
        for high in years[i:]:
            own = [r for r in rows if r[2] is not None and low <= r[2] <= high]
            nations = [n for a, *_ in own for n in ([n for b, n in lookup if b == a] or ["Unknown"])]
            want.append((low, high, len(own), len({a for a, *_ in own if a}), most(nations), most([g for _, g, _ in own])))
    assert sorted(map(tuple, got)) == sorted(want)
    empty = spark.createDataFrame([], "author string, genre string, year long")
    assert year_ranges.headlines_by_range(empty, spark.createDataFrame(lookup, "author string, nationality string")).collect() == []


def test_a_large_lookup_gives_the_same_nationalities(spark):
    """Made-up rows, half of them by one author, who has two lookup lines."""
    books = spark.range(3000).selectExpr("'t' || id AS name", "if(id % 2 = 0, 'hot', nullif('a' || id % 50, 'a7')) AS author",
                                         "2019L AS year", "'F' AS genre")
    lookup = spark.createDataFrame([("hot", "Irish"), ("hot", "Welsh"), ("a1", "Thai"), ("a9", "Thai")],
                                   "author string, nationality string")
    small, large = reports.enriched_appearances(books, lookup), reports.enriched_appearances(books, lookup, small_lookup=0)
    assert small.count() == 4500 and small.exceptAll(large).count() == 0 == large.exceptAll(small).count()
    # The join of the frequent author needs no shuffle, so its rows stay where they were read.
    plan = join_frequent_apart(books, lookup, "author")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
