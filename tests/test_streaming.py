"""Streaming jobs reach the same final result as the batch statement of each query."""

from __future__ import annotations

import pytest

from chartwell.streaming import jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.streaming_genre_by_year, jobs.STREAMING_GENRE_BY_YEAR_SQL, ["year", "genre", "bestseller_rows"]),
    (jobs.streaming_author_appearances, jobs.STREAMING_AUTHOR_APPEARANCES_SQL,
     ["author", "bestseller_appearances", "distinct_books", "first_year", "last_year"]),
    (jobs.streaming_missing_authors, jobs.STREAMING_MISSING_AUTHORS_SQL, ["author", "first_landed_at"]),
    (jobs.streaming_load_monitor, jobs.STREAMING_LOAD_MONITOR_SQL, ["load_id", "book_rows", "rejected_rows"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, columns, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, columns)
