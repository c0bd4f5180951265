"""Joins that spread a few very frequent keys over all tasks.

A shuffle sends every row of a key to one task. When one key holds a large
share of the rows (a best-selling author, a text copied everywhere), that task
decides how long the join takes, however many machines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(rows: DataFrame, key: str, share: float = 0.001) -> list:
    """Non-null values of ``key`` that hold at least about ``share`` of all rows: at most ``1 / share`` of them.

    Found in one pass by a frequent-items sketch, which is merged across tasks.
    """
    most = int(1 / share)
    found = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {10 * most})").alias("top")).first()
    return [t["item"] for t in found["top"] or [] if t["item"] is not None and t["count"] >= share * found["n"]]


def join_frequent_apart(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", share: float = 0.001,
                        max_lines: int = 100) -> DataFrame:
    """``rows`` joined with ``lookup`` on ``key`` (``how`` is left or inner), frequent keys without a shuffle.

    The lookup lines of the frequent keys are broadcast. Their number is bounded
    by ``max_lines / share``: a key with more lines than ``max_lines`` is joined
    like the rest, by a shuffle. Rows with a null key match nothing and are not
    shuffled either. Both inputs are read twice, so store what is costly.
    """
    frequent = frequent_keys(rows, key, share)
    if frequent:
        lines = lookup.where(F.col(key).isin(frequent)).groupBy(key).agg(F.count("*").alias("n")).collect()
        crowded = {r[key] for r in lines if r["n"] > max_lines}
        frequent = [k for k in frequent if k not in crowded]
    is_frequent = F.col(key).isin(frequent) if frequent else F.lit(False)
    apart = F.col(key).isNull() | is_frequent
    return (rows.where(~apart).join(lookup.where(~is_frequent), key, how)
            .unionByName(rows.where(apart).join(F.broadcast(lookup.where(is_frequent)), key, how)))
