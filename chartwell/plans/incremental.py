"""Keeping stored tables current by merging landing batches.

Every merge writes the new rows to a folder of its own and then lists its batches
in the table ``merged``. Nothing already stored is rewritten. A listed batch is
skipped, and what a stopped merge left is never read, because no batch is listed
under its name. Either way each row counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwell.plans import staging
from chartwell.schemas import STG_BESTSELLERS
from chartwell.sources.tables import open_table

MERGED = T.StructType([T.StructField("load_id", T.StringType()), T.StructField("merge", T.StringType())])
APPEARANCES = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("first_year", T.LongType()),
    T.StructField("last_year", T.LongType()),
])
STAGING_WITH_BATCH = T.StructType([*STG_BESTSELLERS.fields, T.StructField("load_id", T.StringType())])

def pending_batches(entries: DataFrame, root: str, max_batches: int | None = None) -> list[str]:
    """Landing batches in ``entries`` that the tables beneath ``root`` lack, ascending; one id per landing day."""
    merged = open_table(entries.sparkSession, f"{root}/merged", MERGED)
    pending = entries.select("load_id").where("load_id IS NOT NULL").distinct().join(merged, "load_id", "left_anti")
    return sorted(r.load_id for r in pending.collect())[:max_batches]


def _merge(rows: DataFrame, root: str, name: str, batches: list[str], partition_by: list[str] | None = None) -> None:
    merge = uuid.uuid4().hex
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{root}/{name}/merge={merge}")
    done = rows.sparkSession.createDataFrame([(b, merge) for b in batches], MERGED)
    done.coalesce(1).write.mode("append").parquet(f"{root}/merged")


def _merged_rows(spark: SparkSession, root: str, name: str, schema: T.StructType, *partition_by: str) -> DataFrame:
    """The rows of all completed merges."""
    stored = open_table(spark, f"{root}/{name}", T.StructType([*schema.fields, MERGED["merge"]]), ["merge", *partition_by])
    return stored.join(open_table(spark, f"{root}/merged", MERGED), "merge", "left_semi").drop("merge")


def merge_appearances(entries: DataFrame, root: str, max_batches: int | None = None) -> list[str]:
    """Merge pending batches into the appearances per author and title; returns the batches merged."""
    chosen = pending_batches(entries, root, max_batches)
    if chosen:
        staged = staging.staged_core(entries.where(F.col("load_id").isin(chosen)))
        rows = staged.groupBy("author", "name").agg(
            F.count("*").alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        _merge(rows, root, "appearances", chosen)
    return chosen


def author_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Per author over all merged batches: appearances, distinct titles, first and last list year."""
    return _merged_rows(spark, root, "appearances", APPEARANCES).groupBy("author").agg(
        F.sum("rows").alias("bestseller_appearances"), F.count_distinct("name").alias("distinct_books"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))


def merge_into_staging(entries: DataFrame, root: str, max_batches: int | None = None) -> list[str]:
    """Stage pending batches into a table partitioned by list year; returns the batches merged.

    A merge adds files to the years it touches, and no other year is rewritten.
    """
    chosen = pending_batches(entries, root, max_batches)
    if chosen:
        staged = staging.stg_bestsellers(entries.where(F.col("load_id").isin(chosen)), "load_id")
        by_year = staged.hint("rebalance", "year_partition_date").sortWithinPartitions("year_partition_date", "genre", "author")
        _merge(by_year, root, "staging", chosen, ["year_partition_date"])
    return chosen


def partition_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch and list year it touched: the rows it added and the year's stored rows up to it."""
    stored = _merged_rows(spark, root, "staging", STAGING_WITH_BATCH, "year_partition_date")
    added = stored.groupBy("load_id", "year").agg(F.count("*").alias("added_rows"))
    so_far = Window.partitionBy("year").orderBy("load_id")
    return added.select("load_id", "year", "added_rows", F.sum("added_rows").over(so_far).alias("partition_rows"))
