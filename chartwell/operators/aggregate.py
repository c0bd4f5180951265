"""Aggregation building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_last_wins(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``value`` of its last row in ``order``.

    ``max_by`` is an ordinary aggregate, so rows are combined before the
    shuffle and a key with many rows never gathers them in one place.
    """
    return df.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(value))


def without_known(groups: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows of the aggregated ``groups`` whose ``key`` is not in ``known``; a null key is never known.

    An anti join would do, but Spark may move it before the aggregation, where it
    shuffles and sorts every single input row instead of one row per group.
    """
    marked = known.select(key).distinct().withColumn("__known", F.lit(True))
    return groups.join(marked, key, "left").where(F.col("__known").isNull()).drop("__known")


def attach_total(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add the grand total of ``measure`` to every row.

    The total is a scalar subquery: one aggregate computed once and inlined as
    a value, instead of a single-partition window over every row.
    """
    total = df.agg(F.sum(measure)).scalar()
    return df.withColumn(name, total)


def check_rows(spark_df: DataFrame, check: str, targets: Sequence[tuple[str, Column]]) -> DataFrame:
    """Data-quality result rows ``check, target, violations, passed`` from one scan.

    Each target is ``(name, violation_condition)``; all conditions are counted in
    a single aggregate and unpivoted into one row per target.
    """
    counts = spark_df.agg(*[
        F.count_if(cond).cast("long").alias(f"__v{i}") for i, (_, cond) in enumerate(targets)
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("target"), F.col(f"__v{i}").alias("violations"))
        for i, (name, _) in enumerate(targets)
    ])).alias("__t")
    return (counts.select(stacked)
            .select(F.lit(check).alias("check"), "__t.target", "__t.violations")
            .withColumn("passed", F.col("violations") == 0))
