"""A best-selling author holding a third of all rows is split, not funnelled into one task."""

from __future__ import annotations

import pytest

from chartwell.operators import skew
from chartwell.plans import reports, staging, warehouse
from tests import golden

# Small thresholds so the made-up rows count as skewed, and no broadcast so the join must shuffle.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _landing(spark):
    # Made-up rows: one author holds a third of them.
    hot = [(f"T{i}", "Ada Vale", "4.5", "1", "1", "2010", "Fiction") for i in range(6000)]
    cold = [(f"C{i}", f"Author {i % 300}", "4.5", "1", "1", "2011", "Fiction") for i in range(12000)]
    lookup = [("Ada Vale", "Norland")] + [(f"Author {i}", "Sudria") for i in range(300)]
    return golden.entries(spark, hot + cold), golden.origins(spark, lookup)


def test_row_level_lookup_join_spreads_the_hot_author(spark, skew_conf):
    """Without adaptive execution, and with a lookup too large to broadcast."""
    entries, origins = _landing(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = reports.enriched_appearances(staging.clean_books(entries.repartition(8)), staging.clean_lookup(origins), small_lookup=0)
        hot = df.where("author = 'Ada Vale'").rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert df.count() == 18000 and sum(hot) == 6000 and max(hot) < 1000


def test_author_facts_aggregate_before_the_join(spark, skew_conf):
    entries, origins = _landing(spark)
    df = warehouse.fct_nationality_distribution(staging.stg_bestsellers(entries), staging.raw_lookup(origins))
    assert sorted(tuple(r) for r in df.collect()) == [("Norland", 1, 6000), ("Sudria", 300, 12000)]
    # The join sees one row per author: the optimized plan aggregates the books before joining.
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join LeftOuter")
    assert "Aggregate [author" in optimized[join_at:]


def test_frequent_keys_join_without_a_shuffle(spark):
    """Half of all rows hold one key; the rows come back as from a plain join, whatever the lookup holds."""
    rows = spark.range(20_000).selectExpr("id", "case when id % 2 = 0 then 'hot' when id % 7 = 0 then null "
                                                "when id % 3 = 0 then 'crowded' else 'k' || id % 5000 end AS k")
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("idle", 5), *[("crowded", i) for i in range(5)]],
                                   "k string, v int")
    assert set(skew.frequent_keys(rows, "k", share=0.05)) == {"hot", "crowded"}
    for how in ("left", "inner"):
        got = skew.join_frequent_apart(rows, lookup, "k", how, share=0.05, max_lines=4).select("id", "k", "v")
        want = rows.join(lookup, "k", how).select("id", "k", "v")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert skew.join_frequent_apart(rows.limit(0), lookup, "k").count() == 0
    assert skew.join_frequent_apart(rows, lookup.limit(0), "k").count() == 20_000
