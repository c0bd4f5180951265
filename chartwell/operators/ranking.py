"""Ranking, top-k and leaders.

Orders are lists of Columns (``F.desc('n')``, ``F.asc_nulls_first('genre')``).
Ties are always broken by a label, so every ranking here is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def rank_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  name: str = "rank") -> DataFrame:
    """Number each group's rows 1..n in ``order``; no shared ranks.

    Meant for already-aggregated rows (for example one row per year and genre),
    so each window partition stays small.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  k: int = 1, name: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    The filter on the row number lets Spark insert a partial group limit
    before the shuffle, so at most ``k`` rows per group and input partition
    cross the network even when a group is huge.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rn = "__rn" if name is None else name
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    return out.drop(rn) if name is None else out.withColumn(name, F.col(name).cast("long"))


def group_total(df: DataFrame, group: Sequence[str], measure: str, name: str) -> DataFrame:
    """Repeat the group's total of ``measure`` on each of its rows."""
    return df.withColumn(name, F.sum(measure).over(Window.partitionBy(*group)))


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n; ties at the cut are not extended.

    ``orderBy().limit()`` plans as a top-k per partition followed by one merge
    of at most ``n`` rows per partition; numbering then touches only ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def leader(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row in ``order`` (no row when ``df`` is empty)."""
    return df.orderBy(*order).limit(1)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n in a total ``order`` without moving them into one task.

    Rows are range-partitioned and sorted; each row's number is the row count
    of the partitions before its own plus its place inside the partition. The
    tagged rows are checkpointed to the shared checkpoint folder so both
    passes see the same partition assignment, even if executors are lost.
    Only one count per partition (a few hundred rows) is gathered and
    broadcast.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), _LOCAL_BITS)
    numbered = (tagged.join(F.broadcast(offsets), "__part")
                .withColumn(name, (F.col("__offset") + local + 1).cast("long")))
    return numbered.drop("__part", "__mid", "__offset")
