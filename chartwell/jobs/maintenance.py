"""Published jobs that write: raw landing, the warehouse refresh, the report bundle
and the incremental author facts.

Without an explicit destination each job writes beneath a fresh folder in the
session's shared checkpoint folder and returns a DataFrame describing what it
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwell.jobs.reference_sql import BOOK_AUTHORS_CTE, STAGED_CTE, WS
from chartwell.jobs.warehouse import FCT_AUTHOR_APPEARANCES_SQL
from chartwell.plans import corrections, incremental, refresh, stored_files
from chartwell.session import fresh_dir
from chartwell.sources import landed, raw_zone


def raw_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land both sources in the raw zone; rows landed per source and batch.

    The destination is ``root``, else the session setting ``chartwell.raw.root``,
    else a fresh folder beneath the shared checkpoint folder.
    """
    target = raw_zone.land_raw(spark, landed.chart_entries(spark, tables_dir),
                               landed.author_origins(spark, tables_dir),
                               root or spark.conf.get(raw_zone.RAW_ROOT_CONF, None) or fresh_dir(spark, "raw"))
    return raw_zone.landed_batches(spark, target)


def warehouse_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily rebuild: typed loads, checks, staging, dimensions and facts; status per asset."""
    return refresh.refresh_warehouse(spark, landed.chart_entries(spark, tables_dir), landed.author_origins(spark, tables_dir),
                                     landed.landed_files(spark, tables_dir), root or fresh_dir(spark, "warehouse"))


def warehouse_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish staging, dimensions and facts under their names in ``analytics``, and profile every column by name."""
    names = refresh.build_warehouse(spark, landed.chart_entries(spark, tables_dir), landed.author_origins(spark, tables_dir),
                                    root or fresh_dir(spark, "warehouse"))
    return refresh.profile_tables(spark, names)


def refresh_output_check(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the four fact tables and check that each exists, holds rows and adds up to the staged rows."""
    refresh.build_warehouse(spark, landed.chart_entries(spark, tables_dir), landed.author_origins(spark, tables_dir),
                            root or fresh_dir(spark, "warehouse"), tables=refresh.FACT_TABLES)
    return refresh.check_fact_totals(spark, spark.table(f"{refresh.NAMESPACE}.stg_bestsellers"))


def report_metrics_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The report's six unfiltered frames, each written as a table; row count per frame."""
    return refresh.build_report_metrics(spark, landed.chart_entries(spark, tables_dir),
                                        landed.author_origins(spark, tables_dir), root or fresh_dir(spark, "report_metrics"))


def incremental_author_appearances(spark: SparkSession, tables_dir: str, root: str | None = None,
                                   max_batches: int | None = None) -> DataFrame:
    """Merge every pending landing batch into the stored author appearances and return the facts.

    Run again on the same ``root`` after new batches land (or after a stop),
    it merges only batches not merged before.
    """
    root = root or fresh_dir(spark, "author_appearances")
    incremental.merge_appearances(landed.chart_entries(spark, tables_dir), root, max_batches)
    return incremental.author_appearances(spark, root)


def incremental_year_partitions(spark: SparkSession, tables_dir: str, root: str | None = None,
                                max_batches: int | None = None) -> DataFrame:
    """Merge pending landing batches into staging by list year; growth per batch and touched year.

    Run again on the same ``root`` after new batches land, or after a stop.
    """
    root = root or fresh_dir(spark, "year_partitions")
    incremental.merge_into_staging(landed.chart_entries(spark, tables_dir), root, max_batches)
    return incremental.partition_growth(spark, root)


def csv_landing_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored CSV files, corrections included, compared record by record with the landed lines."""
    return stored_files.compare_with_landed(landed.landed_csv(spark, tables_dir), landed.chart_entries(spark, tables_dir),
                                            landed.author_origins(spark, tables_dir))


def csv_seed_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the stored book and lookup CSV files with their declared types; every book record, or why it was set aside."""
    books, _ = corrections.load_seeds(landed.landed_csv(spark, tables_dir), root or fresh_dir(spark, "csv_seeds"))
    return books.drop("record", "outcome")


def fact_restatement(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the four fact tables with the corrected CSV exports, and list the appearance counts that they change."""
    return corrections.restate_facts(spark, landed.landed_csv(spark, tables_dir), root or fresh_dir(spark, "restated_facts"))


RAW_LANDING_SQL = """SELECT 'bestsellers' AS source, load_id, count(*) AS rows_landed FROM chart_entries GROUP BY load_id
UNION ALL
SELECT 'author_nationality', load_id, count(*) FROM author_origins GROUP BY load_id"""

INCREMENTAL_AUTHOR_APPEARANCES_SQL = FCT_AUTHOR_APPEARANCES_SQL

REPORT_METRICS_BUILD_SQL = f"""WITH clean AS (
    SELECT trim(name, {WS}) AS name, trim(author, {WS}) AS author, trim(genre, {WS}) AS genre,
           CASE WHEN regexp_full_match(trim(year, {WS}), '[+-]?[0-9]+(\\.0*)?')
                THEN TRY_CAST(split_part(ltrim(trim(year, {WS}), '+'), '.', 1) AS BIGINT) END AS year
    FROM chart_entries
),
lookup AS (SELECT trim(author, {WS}) AS author FROM author_origins)
SELECT 'books' AS frame, count(*) AS row_count FROM clean
UNION ALL
SELECT 'author_appearances', (SELECT count(*) FROM (SELECT DISTINCT author FROM clean) a
                              LEFT JOIN lookup l ON l.author = a.author)
UNION ALL
SELECT 'nationality_distribution', (
    SELECT count(DISTINCT coalesce(trim(coalesce(o.nationality, 'Unknown'), {WS}), 'Unknown'))
    FROM (SELECT DISTINCT author FROM clean) a
    LEFT JOIN author_origins o ON trim(o.author, {WS}) = a.author)
UNION ALL
SELECT 'genre_overall', count(DISTINCT coalesce(genre, chr(0))) FROM clean
UNION ALL
SELECT 'genre_by_year', (SELECT count(*) FROM (SELECT DISTINCT year, genre FROM clean WHERE year IS NOT NULL))
UNION ALL
SELECT 'dominant_genre_by_year', count(DISTINCT year) FROM clean"""

WAREHOUSE_REFRESH_SQL = f"""WITH {STAGED_CTE}, {BOOK_AUTHORS_CTE},
hdr AS (
    SELECT file_name, (CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END)
               = 'Name,Author,User Rating,Reviews,Price,Year,Genre' AS ok
    FROM landed_files WHERE source = 'bestsellers'
),
book_fail AS (
    SELECT (SELECT count(*) FROM hdr WHERE NOT ok) + (
        SELECT count(*) FROM chart_entries e LEFT JOIN hdr h ON h.file_name = e.source_file
        WHERE NOT coalesce(h.ok, false) OR name IS NULL OR author IS NULL
           OR (user_rating IS NOT NULL AND NOT regexp_full_match(user_rating, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
           OR (reviews IS NOT NULL AND NOT regexp_full_match(reviews, '[+-]?[0-9]+'))
           OR (price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?[0-9]+'))
           OR (year IS NOT NULL AND NOT (regexp_full_match(year, '[+-]?[0-9]+')
               AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999))
    ) > 0 AS failed
),
lookup_fail AS (
    SELECT (SELECT count(*) FROM author_origins WHERE author IS NULL)
         + (SELECT count(*) FROM landed_files WHERE source = 'author_nationality'
            AND (CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END) <> 'author,nationality')
         + (SELECT count(*) FROM (SELECT author FROM author_origins WHERE author IS NOT NULL
                                  GROUP BY author HAVING count(*) > 1)) > 0 AS failed
),
counts AS (
    SELECT 'raw_bestsellers' AS asset, (SELECT count(*) FROM chart_entries) AS n
    UNION ALL SELECT 'raw_author_nationality', (
        SELECT count(*) FROM author_origins o JOIN landed_files f ON f.file_name = o.source_file
        WHERE f.source = 'author_nationality'
          AND (CASE WHEN starts_with(f.header, chr(65279)) THEN substr(f.header, 2) ELSE f.header END)
              = 'author,nationality')
    UNION ALL SELECT 'stg_bestsellers', (SELECT count(*) FROM staged)
    UNION ALL SELECT 'dim_authors', (SELECT count(DISTINCT author) FROM staged)
    UNION ALL SELECT 'dim_author_nationality', (
        SELECT count(*) FROM (SELECT DISTINCT author FROM staged) a LEFT JOIN author_origins o ON o.author = a.author)
    UNION ALL SELECT 'fct_author_appearances', (SELECT count(DISTINCT author) FROM staged)
    UNION ALL SELECT 'fct_nationality_distribution', (
        SELECT count(DISTINCT coalesce(o.nationality, 'Unknown'))
        FROM (SELECT DISTINCT author FROM staged) a LEFT JOIN author_origins o ON o.author = a.author)
    UNION ALL SELECT 'fct_genre_overall', (SELECT count(DISTINCT coalesce(genre, chr(0))) FROM staged)
    UNION ALL SELECT 'fct_genre_by_year', (
        SELECT count(*) FROM (SELECT DISTINCT year, genre FROM staged WHERE year IS NOT NULL))
),
status AS (
    SELECT asset,
           CASE WHEN asset = 'raw_bestsellers' THEN CASE WHEN b.failed THEN 'failed' ELSE 'built' END
                WHEN asset = 'raw_author_nationality' THEN CASE WHEN l.failed THEN 'failed' ELSE 'built' END
                WHEN asset IN ('dim_author_nationality', 'fct_nationality_distribution')
                    THEN CASE WHEN b.failed OR l.failed THEN 'blocked' ELSE 'built' END
                ELSE CASE WHEN b.failed THEN 'blocked' ELSE 'built' END
           END AS status, n
    FROM counts, book_fail b, lookup_fail l
)
SELECT asset, status, CASE WHEN status = 'built' THEN n END AS row_count FROM status"""
