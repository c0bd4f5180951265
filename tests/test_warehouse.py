"""Warehouse models against their reference SQL on the landed test tables."""

from __future__ import annotations

import pytest

from chartwell.jobs import warehouse as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.stg_bestsellers, jobs.STG_BESTSELLERS_SQL,
     ["name", "author", "genre", "year", "year_partition_date", "reviews", "price", "user_rating"]),
    (jobs.dim_authors, jobs.DIM_AUTHORS_SQL, ["author"]),
    (jobs.dim_author_nationality, jobs.DIM_AUTHOR_NATIONALITY_SQL, ["author", "nationality"]),
    (jobs.dim_author_nationality_nullable, jobs.DIM_AUTHOR_NATIONALITY_NULLABLE_SQL, ["author", "nationality"]),
    (jobs.fct_author_appearances, jobs.FCT_AUTHOR_APPEARANCES_SQL,
     ["author", "bestseller_appearances", "distinct_books", "first_year", "last_year"]),
    (jobs.fct_nationality_distribution, jobs.FCT_NATIONALITY_DISTRIBUTION_SQL,
     ["nationality", "distinct_authors", "bestseller_rows"]),
    (jobs.fct_genre_overall, jobs.FCT_GENRE_OVERALL_SQL, ["genre", "bestseller_rows"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, columns, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, columns)
