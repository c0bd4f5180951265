"""Published warehouse models: staging, dimensions and facts.

Each job reads the landed tables from ``tables_dir``, builds its model and
writes it with the model's declared layout (year partitions, clustering)
beneath the session's shared folder, returning the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwell.jobs.common import publish
from chartwell.jobs.reference_sql import STAGED_CTE
from chartwell.plans import staging, warehouse
from chartwell.sources import landed


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_bestsellers(landed.chart_entries(spark, tables_dir))


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.raw_lookup(landed.author_origins(spark, tables_dir))


def stg_bestsellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged book rows, partitioned by year start date and clustered by genre, author."""
    return publish(spark, "stg_bestsellers", _staged(spark, tables_dir),
                   partition_by=["year_partition_date"], cluster_by=["genre", "author"])


def dim_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged authors, clustered by author."""
    return publish(spark, "dim_authors", warehouse.dim_authors(_staged(spark, tables_dir)),
                   cluster_by=["author"])


def dim_author_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged authors with their curated nationality ('Unknown' by default)."""
    df = warehouse.dim_author_nationality(_staged(spark, tables_dir), _lookup(spark, tables_dir))
    return publish(spark, "dim_author_nationality", df, cluster_by=["nationality", "author"])


def dim_author_nationality_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged authors with their curated nationality, null when the lookup has none."""
    return warehouse.dim_author_nationality(_staged(spark, tables_dir), _lookup(spark, tables_dir),
                                            default=None)


def fct_author_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: appearances, distinct titles, first and last list year."""
    df = warehouse.fct_author_appearances(_staged(spark, tables_dir))
    return publish(spark, "fct_author_appearances", df, cluster_by=["author"])


def fct_nationality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nationality: distinct authors and appearances."""
    df = warehouse.fct_nationality_distribution(_staged(spark, tables_dir), _lookup(spark, tables_dir))
    return publish(spark, "fct_nationality_distribution", df, cluster_by=["nationality"])


def fct_genre_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances per genre over all staged rows."""
    df = warehouse.fct_genre_overall(_staged(spark, tables_dir))
    return publish(spark, "fct_genre_overall", df, cluster_by=["genre"])


def fct_genre_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list year and genre: count, total, percentage and rank, partitioned by year."""
    df = warehouse.fct_genre_by_year(_staged(spark, tables_dir))
    return publish(spark, "fct_genre_by_year", df,
                   partition_by=["year_partition_date"], cluster_by=["genre"])


STG_BESTSELLERS_SQL = f"""WITH {STAGED_CTE}
SELECT name, author, genre, year,
       CASE WHEN year IS NOT NULL THEN make_date(CAST(year AS INTEGER), 1, 1) END AS year_partition_date,
       reviews, price, user_rating
FROM staged"""

DIM_AUTHORS_SQL = f"""WITH {STAGED_CTE}
SELECT DISTINCT author FROM staged"""

DIM_AUTHOR_NATIONALITY_SQL = f"""WITH {STAGED_CTE}
SELECT a.author, coalesce(o.nationality, 'Unknown') AS nationality
FROM (SELECT DISTINCT author FROM staged) a
LEFT JOIN author_origins o ON o.author = a.author"""

DIM_AUTHOR_NATIONALITY_NULLABLE_SQL = f"""WITH {STAGED_CTE}
SELECT a.author, o.nationality
FROM (SELECT DISTINCT author FROM staged) a
LEFT JOIN author_origins o ON o.author = a.author"""

FCT_AUTHOR_APPEARANCES_SQL = f"""WITH {STAGED_CTE}
SELECT author, count(*) AS bestseller_appearances, count(DISTINCT name) AS distinct_books,
       min(year) AS first_year, max(year) AS last_year
FROM staged GROUP BY author"""

FCT_NATIONALITY_DISTRIBUTION_SQL = f"""WITH {STAGED_CTE},
per_author AS (SELECT author, count(*) AS n FROM staged GROUP BY author)
SELECT coalesce(o.nationality, 'Unknown') AS nationality,
       count(DISTINCT p.author) AS distinct_authors,
       CAST(sum(p.n) AS BIGINT) AS bestseller_rows
FROM per_author p LEFT JOIN author_origins o ON o.author = p.author
GROUP BY 1"""

FCT_GENRE_OVERALL_SQL = f"""WITH {STAGED_CTE}
SELECT genre, count(*) AS bestseller_rows FROM staged GROUP BY genre"""
