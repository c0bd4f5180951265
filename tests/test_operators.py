"""Operators checked against brute-force versions on generated inputs."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chartwell.operators.aggregate import dedupe_last_wins
from chartwell.operators.graph import connected_components
from chartwell.operators.ranking import number_rows, top_n, top_per_group


def test_number_rows_matches_a_single_window(spark):
    rng = random.Random(7)
    data = [(rng.randint(0, 40), rng.choice(["a", "b", "c", None]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "n int, label string, id int").repartition(13)
    order = [F.desc("n"), F.asc_nulls_first("label"), F.asc("id")]
    got = sorted(tuple(r) for r in number_rows(df, order).select("id", "position").collect())
    want = sorted(tuple(r) for r in df.select(
        "id", F.row_number().over(Window.orderBy(*order)).alias("position")).collect())
    assert got == want


def test_number_rows_of_nothing(spark):
    df = spark.createDataFrame([], "n int")
    assert number_rows(df, [F.asc("n")]).count() == 0


def test_top_n_and_top_per_group(spark):
    df = spark.createDataFrame([("x", 3), ("x", 5), ("y", 1), ("y", 1), ("z", 9)], "g string, n int")
    assert [tuple(r) for r in top_n(df, [F.desc("n"), F.asc("g")], 2).orderBy("position").collect()] == [
        ("z", 9, 1), ("x", 5, 2)]
    leaders = top_per_group(df, ["g"], [F.desc("n")], 1)
    assert sorted(tuple(r) for r in leaders.collect()) == [("x", 5), ("y", 1), ("z", 9)]


def test_dedupe_last_wins_keeps_a_null_winner(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", None, 2), ("b", "y", 1)], "k string, v string, o int")
    assert sorted(tuple(r) for r in dedupe_last_wins(df, "k", "v", ["o"]).collect()) == [("a", None), ("b", "y")]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain (large diameter), a dense clique, a star and random sparse edges.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [(f"k{i}", f"k{j}") for i in range(6) for j in range(i + 1, 6)]
    edges += [("s0", f"s{i}") for i in range(1, 30)]
    edges += [(f"r{rng.randint(0, 80)}", f"r{rng.randint(0, 80)}") for _ in range(70)]
    edges = [(u, v) for u, v in edges if u != v]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)
