"""The versioned raw zone: landed rows kept as text, one folder per source and batch.

Layout: ``<root>/source=<source>/load_id=<load_id>/part-*.parquet``. Field
values are copied unchanged (no trimming, parsing or dropping) and every row
keeps the name of the file it came from. Landing a batch again replaces that
batch's folder only (dynamic partition overwrite); other batches stay as they
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwell.schemas import AUTHOR_ORIGINS, BOOK_SOURCE, CHART_ENTRIES, LOOKUP_SOURCE

RAW_ROOT_CONF = "chartwell.raw.root"

SOURCE_SCHEMAS = {BOOK_SOURCE: CHART_ENTRIES, LOOKUP_SOURCE: AUTHOR_ORIGINS}


def raw_root(spark: SparkSession, root: str | None = None) -> str:
    """The raw-zone destination: ``root`` or the session setting ``chartwell.raw.root``."""
    chosen = root or spark.conf.get(RAW_ROOT_CONF, None)
    if not chosen:
        raise ValueError(f"no raw-zone destination configured: pass root or set {RAW_ROOT_CONF}")
    return chosen.rstrip("/")


def source_path(root: str, source: str) -> str:
    return f"{root}/source={source}"


def land_source(df: DataFrame, root: str, source: str) -> None:
    """Land one source's rows, replacing only the batches present in ``df``.

    Rows are dealt out by batch, so each batch lands in few files; adaptive
    execution gives a large batch several tasks.
    """
    (df.hint("rebalance", "load_id").sortWithinPartitions("load_id", "source_file", "line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(source_path(root, source)))


def land_raw(spark: SparkSession, entries: DataFrame, origins: DataFrame, root: str | None = None) -> str:
    """Land both sources (book lines and lookup lines) in the raw zone; returns the root."""
    target = raw_root(spark, root)
    land_source(entries, target, BOOK_SOURCE)
    land_source(origins, target, LOOKUP_SOURCE)
    return target


def read_raw(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Landed rows of one source, with ``load_id`` recovered from the folder names."""
    return spark.read.schema(SOURCE_SCHEMAS[source]).parquet(source_path(root, source))


def landed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per source and batch."""
    parts = [read_raw(spark, root, s).groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_landed"))
             .select(F.lit(s).alias("source"), "load_id", "rows_landed")
             for s in (BOOK_SOURCE, LOOKUP_SOURCE)]
    return parts[0].unionByName(parts[1])
