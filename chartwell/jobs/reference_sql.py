"""Shared fragments of the DuckDB reference SQL used to test the jobs.

Each job module keeps, beside its job, a top-level SQL constant that states
the same result in plain SQL over tables registered under their landed names.
These fragments hold the readings of text that every such query repeats.
"""

# Unicode White_Space characters as code points: U+0009-000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CODE_POINTS = [
    9, 10, 11, 12, 13, 32, 133, 160, 5760,
    8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
    8232, 8233, 8239, 8287, 12288,
]

WS = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS) + ")"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WS})"


def staged_whole_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(split_part({t}, '.', 1) AS BIGINT) END)")


def staged_year_sql(expr: str) -> str:
    w = staged_whole_sql(expr)
    return f"(CASE WHEN {w} BETWEEN 1 AND 9999 THEN {w} END)"


def decimal_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def lenient_year_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(split_part(ltrim({t}, '+'), '.', 1) AS BIGINT) END)")


def percent_sql(part: str, whole: str) -> str:
    return (f"(CASE WHEN {whole} <> 0 THEN "
            f"((20000 * CAST({part} AS BIGINT) + CAST({whole} AS BIGINT)) // (2 * CAST({whole} AS BIGINT))) / 100.0 END)")


# Staged books: non-null title and author before trimming, text trimmed.
STAGED_CTE = f"""staged AS (
    SELECT {trim_sql('name')} AS name,
           {trim_sql('author')} AS author,
           {trim_sql('genre')} AS genre,
           {staged_year_sql('year')} AS year,
           {staged_whole_sql('reviews')} AS reviews,
           {staged_whole_sql('price')} AS price,
           {decimal_sql('user_rating')} AS user_rating,
           reviews AS reviews_text
    FROM chart_entries
    WHERE name IS NOT NULL AND author IS NOT NULL
)"""

# Report-side clean books: every row, text trimmed, lenient numbers.
CLEAN_CTE = f"""clean AS (
    SELECT {trim_sql('name')} AS name,
           {trim_sql('author')} AS author,
           {decimal_sql('user_rating')} AS user_rating,
           {decimal_sql('reviews')} AS reviews,
           {decimal_sql('price')} AS price,
           {lenient_year_sql('year')} AS year,
           {trim_sql('genre')} AS genre
    FROM chart_entries
)"""

# Report-side lookup: trimmed author, nationality defaulted then trimmed.
CLEAN_LOOKUP_CTE = f"""clean_lookup AS (
    SELECT {trim_sql('author')} AS author,
           {trim_sql("coalesce(nationality, 'Unknown')")} AS nationality
    FROM author_origins
)"""

# Lookup as the audit reads it: trimmed non-empty keys, last line wins.
LAST_WINS_CTE = f"""lookup_rows AS (
    SELECT {trim_sql('author')} AS author, {trim_sql('nationality')} AS nationality,
           load_id, source_file, line_no
    FROM author_origins
    WHERE author IS NOT NULL AND {trim_sql('author')} <> ''
),
last_wins AS (
    SELECT author, arg_max(nationality, (load_id, source_file, line_no)) AS nationality
    FROM lookup_rows GROUP BY author
)"""

BOOK_AUTHORS_CTE = f"""book_authors AS (
    SELECT DISTINCT {trim_sql('author')} AS author
    FROM chart_entries
    WHERE author IS NOT NULL AND {trim_sql('author')} <> ''
)"""
