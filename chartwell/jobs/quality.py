"""Published typed loads, header validation and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwell.jobs.reference_sql import WS
from chartwell.plans import quality
from chartwell.session import fresh_dir
from chartwell.sources import landed
from chartwell.sources.tables import write_table


def _flagged_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_book_lines(landed.chart_entries(spark, tables_dir),
                                   landed.landed_files(spark, tables_dir))


def load_books_typed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conforming book lines with declared types; the rest are written aside with a reason.

    Both sides come from one pass: the strict load is written once under
    ``out_dir`` (split by outcome) and the accepted side is returned from it.
    """
    path = out_dir or fresh_dir(spark, "strict_book_load")
    quality.write_strict_load(_flagged_books(spark, tables_dir), path)
    accepted, _ = quality.read_strict_load(spark, path)
    return accepted


def rejected_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book lines that fail the strict typed load, with the first failing rule."""
    return quality.rejected_lines(_flagged_books(spark, tables_dir))


def load_lookup_typed(spark: SparkSession, tables_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Lookup lines of correctly headed files; lines of other files are written aside."""
    flagged = quality.flag_lookup_lines(landed.author_origins(spark, tables_dir),
                                        landed.landed_files(spark, tables_dir))
    write_table(flagged.where("NOT header_ok").drop("header_ok"),
                reject_dir or fresh_dir(spark, "rejected_lookup_lines"))
    return quality.typed_lookup(flagged)


def header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised header and name/order verdicts per landed book file."""
    return quality.header_validation(landed.landed_files(spark, tables_dir))


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null titles and authors in books, null authors in the lookup."""
    return quality.not_null_check(landed.chart_entries(spark, tables_dir),
                                  landed.author_origins(spark, tables_dir))


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup authors found on more than one line."""
    return quality.unique_key_check(landed.author_origins(spark, tables_dir))


def schema_conformance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book values that do not fit their declared types."""
    return quality.schema_conformance_check(landed.chart_entries(spark, tables_dir))


_DECIMAL = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"
_SIGNED_INT = "'[+-]?[0-9]+'"

_FLAGGED_CTE = f"""hdr AS (
    SELECT file_name, (CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END)
               = 'Name,Author,User Rating,Reviews,Price,Year,Genre' AS ok
    FROM landed_files WHERE source = 'bestsellers'
),
flagged AS (
    SELECT e.*,
           CASE WHEN NOT coalesce(h.ok, false) THEN 'header'
                WHEN user_rating IS NOT NULL AND NOT regexp_full_match(user_rating, {_DECIMAL}) THEN 'user_rating'
                WHEN reviews IS NOT NULL AND NOT regexp_full_match(reviews, {_SIGNED_INT}) THEN 'reviews'
                WHEN price IS NOT NULL AND NOT regexp_full_match(price, {_SIGNED_INT}) THEN 'price'
                WHEN year IS NOT NULL AND NOT (regexp_full_match(year, '[0-9]+')
                     AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999) THEN 'year'
           END AS reason
    FROM chart_entries e LEFT JOIN hdr h ON h.file_name = e.source_file
)"""

LOAD_BOOKS_TYPED_SQL = f"""WITH {_FLAGGED_CTE}
SELECT name, author, TRY_CAST(user_rating AS DOUBLE) AS user_rating, TRY_CAST(reviews AS BIGINT) AS reviews,
       TRY_CAST(price AS BIGINT) AS price, TRY_CAST(year AS BIGINT) AS year, genre
FROM flagged WHERE reason IS NULL"""

REJECTED_BOOK_LINES_SQL = f"""WITH {_FLAGGED_CTE}
SELECT source_file, line_no, reason FROM flagged WHERE reason IS NOT NULL"""

LOAD_LOOKUP_TYPED_SQL = """SELECT o.author, o.nationality
FROM author_origins o JOIN landed_files f ON f.file_name = o.source_file AND f.source = 'author_nationality'
WHERE (CASE WHEN starts_with(f.header, chr(65279)) THEN substr(f.header, 2) ELSE f.header END)
      = 'author,nationality'"""

HEADER_VALIDATION_SQL = f"""WITH h AS (
    SELECT file_name, header,
           CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END AS plain
    FROM landed_files WHERE source = 'bestsellers'
),
n AS (
    SELECT file_name, plain,
           array_to_string(list_transform(string_split(plain, ','),
               lambda x: replace(lower(trim(x, {WS})),
                            ' ', '_')), ',') AS normalized_header
    FROM h
)
SELECT file_name, normalized_header,
       normalized_header = 'name,author,user_rating,reviews,price,year,genre' AS names_ok,
       plain = 'Name,Author,User Rating,Reviews,Price,Year,Genre' AS order_ok
FROM n"""

NOT_NULL_CHECK_SQL = """SELECT 'not_null' AS "check", 'raw_bestsellers.Name' AS target,
       count(*) FILTER (WHERE name IS NULL) AS violations, count(*) FILTER (WHERE name IS NULL) = 0 AS passed
FROM chart_entries
UNION ALL
SELECT 'not_null', 'raw_bestsellers.Author', count(*) FILTER (WHERE author IS NULL),
       count(*) FILTER (WHERE author IS NULL) = 0 FROM chart_entries
UNION ALL
SELECT 'not_null', 'raw_author_nationality.author', count(*) FILTER (WHERE author IS NULL),
       count(*) FILTER (WHERE author IS NULL) = 0 FROM author_origins"""

UNIQUE_KEY_CHECK_SQL = """WITH d AS (
    SELECT author FROM author_origins WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 1
)
SELECT 'unique' AS "check", 'raw_author_nationality.author' AS target, count(*) AS violations,
       count(*) = 0 AS passed FROM d"""

SCHEMA_CONFORMANCE_CHECK_SQL = f"""WITH v AS (
    SELECT count(*) FILTER (WHERE user_rating IS NOT NULL AND NOT regexp_full_match(user_rating, {_DECIMAL})) AS r,
           count(*) FILTER (WHERE reviews IS NOT NULL AND NOT regexp_full_match(reviews, {_SIGNED_INT})) AS v,
           count(*) FILTER (WHERE price IS NOT NULL AND NOT regexp_full_match(price, {_SIGNED_INT})) AS p,
           count(*) FILTER (WHERE year IS NOT NULL AND NOT (regexp_full_match(year, '[0-9]+')
                            AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999)) AS y
    FROM chart_entries
)
SELECT 'schema' AS "check", t.target, t.violations, t.violations = 0 AS passed
FROM v, LATERAL (VALUES ('raw_bestsellers.User Rating', v.r), ('raw_bestsellers.Reviews', v.v),
                        ('raw_bestsellers.Price', v.p), ('raw_bestsellers.Year', v.y)) AS t(target, violations)"""
