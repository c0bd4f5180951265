"""Analyses of staged books and of the landing zone against their reference SQL."""

from __future__ import annotations

import pytest

from chartwell.jobs import insights as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.nationality_by_year, jobs.NATIONALITY_BY_YEAR_SQL,
     ["year", "nationality", "bestseller_rows", "distinct_authors", "nationality_rank"]),
    (jobs.nationality_genre_matrix, jobs.NATIONALITY_GENRE_MATRIX_SQL,
     ["nationality", "genre", "bestseller_rows"]),
    (jobs.genre_year_price_rating, jobs.GENRE_YEAR_PRICE_RATING_SQL,
     ["year", "genre", "bestseller_rows", "avg_price", "avg_rating", "avg_reviews"]),
    (jobs.title_appearances, jobs.TITLE_APPEARANCES_SQL,
     ["author", "name", "appearances", "distinct_years", "first_year", "last_year"]),
    (jobs.new_author_cohorts, jobs.NEW_AUTHOR_COHORTS_SQL, ["year", "new_authors", "returning_authors"]),
    (jobs.author_concentration, jobs.AUTHOR_CONCENTRATION_SQL,
     ["year", "bestseller_rows", "distinct_authors", "top_author", "top_author_rows", "top10_share_pct"]),
    (jobs.repeat_bestseller_streaks, jobs.REPEAT_BESTSELLER_STREAKS_SQL,
     ["author", "name", "distinct_years", "longest_streak", "streak_start", "first_year", "last_year"]),
    (jobs.genre_turning_points, jobs.GENRE_TURNING_POINTS_SQL,
     ["year", "previous_year", "genre", "previous_genre"]),
    (jobs.genre_share_change, jobs.GENRE_SHARE_CHANGE_SQL,
     ["year", "genre", "pct_of_year", "previous_pct", "change_pct"]),
    (jobs.author_variant_candidates, jobs.AUTHOR_VARIANT_CANDIDATES_SQL,
     ["variant_key", "authors", "n_authors"]),
    (jobs.lookup_coverage_by_year, jobs.LOOKUP_COVERAGE_BY_YEAR_SQL,
     ["year", "bestseller_rows", "matched_rows", "coverage_pct"]),
    (jobs.title_genre_conflicts, jobs.TITLE_GENRE_CONFLICTS_SQL, ["author", "name", "appearances", "genres"]),
    (jobs.genre_label_variants, jobs.GENRE_LABEL_VARIANTS_SQL,
     ["genre_key", "labels", "n_labels", "bestseller_rows"]),
    (jobs.late_arrivals, jobs.LATE_ARRIVALS_SQL, ["load_id", "rows", "late_rows", "high_mark"]),
    (jobs.duplicate_lines, jobs.DUPLICATE_LINES_SQL, ["source_file", "line_no", "copies"]),
    (jobs.load_batch_summary, jobs.LOAD_BATCH_SUMMARY_SQL,
     ["load_id", "book_files", "lookup_files", "book_rows", "lookup_rows", "rejected_rows"]),
    (jobs.source_manifest, jobs.SOURCE_MANIFEST_SQL, ["file_name", "source", "load_id", "planned", "present"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, columns, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, columns)
