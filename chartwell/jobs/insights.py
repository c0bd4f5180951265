"""Published analyses of staged books and of the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwell.jobs.reference_sql import STAGED_CTE, percent_sql, staged_year_sql
from chartwell.plans import insights, landing, staging
from chartwell.sources import landed


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_bestsellers(landed.chart_entries(spark, tables_dir))


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.raw_lookup(landed.author_origins(spark, tables_dir))


def nationality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationality dominance per list year."""
    return insights.nationality_by_year(_staged(spark, tables_dir), _lookup(spark, tables_dir))


def nationality_genre_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances by nationality and genre."""
    return insights.nationality_genre_matrix(_staged(spark, tables_dir), _lookup(spark, tables_dir))


def genre_year_price_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price, rating and reviews per list year and genre."""
    return insights.genre_year_price_rating(_staged(spark, tables_dir))


def title_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances and year span per title and author."""
    return insights.title_appearances(_staged(spark, tables_dir))


def new_author_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New versus returning authors per list year."""
    return insights.new_author_cohorts(_staged(spark, tables_dir))


def author_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list year: distinct authors, leading author and top-ten share."""
    return insights.author_concentration(_staged(spark, tables_dir))


def repeat_bestseller_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years listed and longest consecutive run per title."""
    return insights.repeat_bestseller_streaks(_staged(spark, tables_dir))


def genre_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years whose leading genre changed."""
    return insights.genre_turning_points(_staged(spark, tables_dir))


def genre_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each genre's share."""
    return insights.genre_share_change(_staged(spark, tables_dir))


def author_variant_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author spellings that look alike, for curators."""
    return insights.author_variant_candidates(_staged(spark, tables_dir))


def lookup_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each list year's appearances whose author the lookup covers."""
    return insights.lookup_coverage_by_year(_staged(spark, tables_dir), _lookup(spark, tables_dir))


def title_genre_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles listed under more than one genre."""
    return insights.title_genre_conflicts(_staged(spark, tables_dir))


def genre_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of genre labels that differ only by case, spaces or hyphens."""
    return insights.genre_label_variants(_staged(spark, tables_dir))


def genre_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances per list year, genre and price band."""
    return insights.genre_price_bands(_staged(spark, tables_dir))


def author_first_listing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many years after an author's first list year the first batch with it landed."""
    return insights.author_first_listing_lag(staging.staged_core(landed.chart_entries(spark, tables_dir), "load_id"))


def nationality_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationalities that look-alike spellings suggest for unresolved authors."""
    return insights.nationality_suggestions(landed.chart_entries(spark, tables_dir),
                                            landed.author_origins(spark, tables_dir))


def author_nationality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated nationalities of each lookup author with the landing batches between which they held."""
    return insights.author_nationality_history(landed.author_origins(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing batch, rows older than years earlier batches reached."""
    return landing.late_arrivals(landed.chart_entries(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book lines landed more than once."""
    return landing.duplicate_lines(landed.chart_entries(spark, tables_dir))


def load_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and rejected rows per landing batch."""
    return landing.load_batch_summary(landed.chart_entries(spark, tables_dir),
                                      landed.author_origins(spark, tables_dir),
                                      landed.landed_files(spark, tables_dir))


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected versus landed files."""
    return landing.source_manifest(landed.load_plan(spark, tables_dir),
                                   landed.landed_files(spark, tables_dir))


_PAIRED_CTE = """paired AS (
    SELECT s.*, coalesce(o.nationality, 'Unknown') AS nationality
    FROM staged s LEFT JOIN author_origins o ON o.author = s.author
)"""

NATIONALITY_BY_YEAR_SQL = f"""WITH {STAGED_CTE}, {_PAIRED_CTE},
per AS (
    SELECT year, nationality, count(*) AS bestseller_rows, count(DISTINCT author) AS distinct_authors
    FROM paired WHERE year IS NOT NULL GROUP BY year, nationality
)
SELECT year, nationality, bestseller_rows, distinct_authors,
       row_number() OVER (PARTITION BY year ORDER BY bestseller_rows DESC, nationality ASC) AS nationality_rank
FROM per"""

NATIONALITY_GENRE_MATRIX_SQL = f"""WITH {STAGED_CTE}, {_PAIRED_CTE}
SELECT nationality, genre, count(*) AS bestseller_rows FROM paired GROUP BY nationality, genre"""

GENRE_YEAR_PRICE_RATING_SQL = f"""WITH {STAGED_CTE}
SELECT year, genre, count(*) AS bestseller_rows, avg(price) AS avg_price, avg(user_rating) AS avg_rating,
       avg(reviews) AS avg_reviews
FROM staged WHERE year IS NOT NULL GROUP BY year, genre"""

TITLE_APPEARANCES_SQL = f"""WITH {STAGED_CTE}
SELECT author, name, count(*) AS appearances, count(DISTINCT year) AS distinct_years,
       min(year) AS first_year, max(year) AS last_year
FROM staged GROUP BY author, name"""

NEW_AUTHOR_COHORTS_SQL = f"""WITH {STAGED_CTE},
pairs AS (SELECT DISTINCT author, year FROM staged WHERE year IS NOT NULL),
firsts AS (SELECT author, min(year) AS first FROM pairs GROUP BY author)
SELECT p.year, count(*) FILTER (WHERE p.year = f.first) AS new_authors,
       count(*) FILTER (WHERE p.year <> f.first) AS returning_authors
FROM pairs p JOIN firsts f ON f.author = p.author GROUP BY p.year"""

AUTHOR_CONCENTRATION_SQL = f"""WITH {STAGED_CTE},
per AS (SELECT year, author, count(*) AS n FROM staged WHERE year IS NOT NULL GROUP BY year, author),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, author ASC) AS r FROM per),
y AS (
    SELECT year, CAST(sum(n) AS BIGINT) AS rows, count(*) AS authors,
           CAST(sum(n) FILTER (WHERE r <= 10) AS BIGINT) AS top10
    FROM ranked GROUP BY year
)
SELECT y.year, y.rows AS bestseller_rows, y.authors AS distinct_authors, r.author AS top_author,
       r.n AS top_author_rows, {percent_sql('y.top10', 'y.rows')} AS top10_share_pct
FROM y JOIN ranked r ON r.year = y.year AND r.r = 1"""

REPEAT_BESTSELLER_STREAKS_SQL = f"""WITH {STAGED_CTE},
years AS (SELECT DISTINCT author, name, year FROM staged WHERE year IS NOT NULL),
islands AS (
    SELECT author, name, year,
           year - row_number() OVER (PARTITION BY author, name ORDER BY year) AS island
    FROM years
),
runs AS (
    SELECT author, name, island, count(*) AS len, min(year) AS start FROM islands
    GROUP BY author, name, island
),
best AS (
    SELECT author, name, len, start,
           row_number() OVER (PARTITION BY author, name ORDER BY len DESC, start ASC) AS r
    FROM runs
),
spans AS (
    SELECT author, name, count(*) AS distinct_years, min(year) AS first_year, max(year) AS last_year
    FROM years GROUP BY author, name
)
SELECT s.author, s.name, s.distinct_years, b.len AS longest_streak, b.start AS streak_start,
       s.first_year, s.last_year
FROM spans s JOIN best b ON b.author = s.author AND b.name = s.name AND b.r = 1"""

_LEADERS_CTE = """counts AS (SELECT year, genre, count(*) AS n FROM staged WHERE year IS NOT NULL GROUP BY year, genre),
leaders AS (
    SELECT year, genre FROM (
        SELECT year, genre,
               row_number() OVER (PARTITION BY year ORDER BY n DESC, genre ASC NULLS FIRST) AS r
        FROM counts) WHERE r = 1
)"""

GENRE_TURNING_POINTS_SQL = f"""WITH {STAGED_CTE}, {_LEADERS_CTE},
lagged AS (
    SELECT year, genre, lag(year) OVER (ORDER BY year) AS previous_year,
           lag(genre) OVER (ORDER BY year) AS previous_genre
    FROM leaders
)
SELECT year, previous_year, genre, previous_genre FROM lagged
WHERE previous_year IS NOT NULL AND genre IS DISTINCT FROM previous_genre"""

GENRE_SHARE_CHANGE_SQL = f"""WITH {STAGED_CTE},
sized AS (
    SELECT year, genre, count(*) AS n, sum(count(*)) OVER (PARTITION BY year) AS listed
    FROM staged GROUP BY year, genre HAVING year IS NOT NULL
),
shares AS (SELECT year, genre, (20000 * n + listed) // (2 * listed) AS hundredths FROM sized),
changes AS (
    SELECT year, genre, hundredths,
           max(hundredths) OVER (PARTITION BY genre ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS before
    FROM shares
)
SELECT year, genre, hundredths / 100.0 AS pct_of_year, before / 100.0 AS previous_pct,
       (hundredths - before) / 100.0 AS change_pct
FROM changes"""

AUTHOR_VARIANT_CANDIDATES_SQL = f"""WITH {STAGED_CTE},
authors AS (SELECT DISTINCT author FROM staged WHERE author <> ''),
keyed AS (
    SELECT author, lower(regexp_replace(author,
        '[\\x{{9}}-\\x{{D}}\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}.]',
        '', 'g')) AS variant_key
    FROM authors
)
SELECT variant_key, list_sort(list(author)) AS authors, count(*) AS n_authors
FROM keyed GROUP BY variant_key HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH rows AS (SELECT load_id, {staged_year_sql('year')} AS year FROM chart_entries),
batches AS (SELECT load_id, count(*) AS rows, max(year) AS mx FROM rows GROUP BY load_id),
marks AS (
    SELECT load_id, rows,
           max(mx) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM batches
)
SELECT m.load_id, m.rows, count(r.year) FILTER (WHERE r.year < m.high_mark) AS late_rows, m.high_mark
FROM marks m JOIN rows r ON r.load_id = m.load_id
GROUP BY m.load_id, m.rows, m.high_mark"""

DUPLICATE_LINES_SQL = """SELECT source_file, line_no, count(*) AS copies FROM chart_entries
GROUP BY source_file, line_no HAVING count(*) > 1"""

LOAD_BATCH_SUMMARY_SQL = """WITH hdr AS (
    SELECT file_name, (CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END)
               = 'Name,Author,User Rating,Reviews,Price,Year,Genre' AS ok
    FROM landed_files WHERE source = 'bestsellers'
),
flagged AS (
    SELECT e.load_id,
           (NOT coalesce(h.ok, false))
           OR (user_rating IS NOT NULL AND NOT regexp_full_match(user_rating, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
           OR (reviews IS NOT NULL AND NOT regexp_full_match(reviews, '[+-]?[0-9]+'))
           OR (price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?[0-9]+'))
           OR (year IS NOT NULL AND NOT (regexp_full_match(year, '[0-9]+')
               AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999)) AS bad
    FROM chart_entries e LEFT JOIN hdr h ON h.file_name = e.source_file
),
b AS (SELECT load_id, count(*) AS book_rows, count(*) FILTER (WHERE bad) AS rejected_rows
      FROM flagged GROUP BY load_id),
l AS (SELECT load_id, count(*) AS lookup_rows FROM author_origins GROUP BY load_id),
f AS (SELECT load_id, count(*) FILTER (WHERE source = 'bestsellers') AS book_files,
             count(*) FILTER (WHERE source = 'author_nationality') AS lookup_files
      FROM landed_files GROUP BY load_id)
SELECT f.load_id, f.book_files, f.lookup_files, coalesce(b.book_rows, 0) AS book_rows,
       coalesce(l.lookup_rows, 0) AS lookup_rows, coalesce(b.rejected_rows, 0) AS rejected_rows
FROM f LEFT JOIN b ON b.load_id = f.load_id LEFT JOIN l ON l.load_id = f.load_id"""

SOURCE_MANIFEST_SQL = """SELECT coalesce(p.file_name, f.file_name) AS file_name,
       CASE WHEN p.file_name IS NOT NULL THEN p.source ELSE f.source END AS source,
       CASE WHEN p.file_name IS NOT NULL THEN p.load_id ELSE f.load_id END AS load_id,
       p.file_name IS NOT NULL AS planned, f.file_name IS NOT NULL AS present
FROM load_plan p FULL OUTER JOIN landed_files f ON f.file_name = p.file_name"""

LOOKUP_COVERAGE_BY_YEAR_SQL = f"""WITH {STAGED_CTE},
known AS (SELECT DISTINCT author FROM author_origins WHERE author IS NOT NULL),
per AS (
    SELECT s.year, count(*) AS n, count(k.author) AS matched
    FROM staged s LEFT JOIN known k ON k.author = s.author
    WHERE s.year IS NOT NULL GROUP BY s.year
)
SELECT year, n AS bestseller_rows, matched AS matched_rows, {percent_sql('matched', 'n')} AS coverage_pct FROM per"""

TITLE_GENRE_CONFLICTS_SQL = f"""WITH {STAGED_CTE}
SELECT author, name, count(*) AS appearances, list_sort(list_distinct(list(genre))) AS genres
FROM staged WHERE genre IS NOT NULL
GROUP BY author, name HAVING count(DISTINCT genre) >= 2"""

GENRE_LABEL_VARIANTS_SQL = f"""WITH {STAGED_CTE},
labels AS (SELECT genre, count(*) AS n FROM staged WHERE genre IS NOT NULL GROUP BY genre)
SELECT lower(regexp_replace(genre, '[\\s_-]', '', 'g')) AS genre_key, list_sort(list(genre)) AS labels,
       count(*) AS n_labels, CAST(sum(n) AS BIGINT) AS bestseller_rows
FROM labels GROUP BY 1 HAVING count(*) >= 2"""
