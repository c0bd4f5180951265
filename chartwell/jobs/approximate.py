"""Published estimates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwell.plans import approximate, staging
from chartwell.sources import landed


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_bestsellers(landed.chart_entries(spark, tables_dir))


def approx_distinct_authors_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per nationality."""
    return approximate.approx_distinct_authors_by_nationality(
        _staged(spark, tables_dir), staging.raw_lookup(landed.author_origins(spark, tables_dir)))


def approx_rating_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile rating per genre."""
    return approximate.approx_rating_quantiles_by_genre(_staged(spark, tables_dir))


def approx_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors holding at least 1% of staged rows."""
    return approximate.approx_top_authors(_staged(spark, tables_dir))


def approx_distinct_titles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per list year."""
    return approximate.approx_distinct_titles_by_year(_staged(spark, tables_dir))
