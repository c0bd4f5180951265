"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from chartwell.jobs import approximate
from chartwell.jobs.reference_sql import STAGED_CTE
from tests.compare import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_authors_by_nationality(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = dict(duck(tables).execute(f"""WITH {STAGED_CTE}
        SELECT coalesce(o.nationality, 'Unknown'), count(DISTINCT s.author)
        FROM (SELECT DISTINCT author FROM staged) s LEFT JOIN author_origins o ON o.author = s.author
        GROUP BY 1""").fetchall())
    got = {r.nationality: r.approx_authors
           for r in approximate.approx_distinct_authors_by_nationality(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_titles_by_year(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = dict(duck(tables).execute(f"""WITH {STAGED_CTE}
        SELECT year, count(DISTINCT name) FROM staged WHERE year IS NOT NULL GROUP BY year""").fetchall())
    got = {r.year: r.approx_titles for r in approximate.approx_distinct_titles_by_year(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("scale", SCALES)
def test_rating_quantiles(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    ratings = {}
    for genre, rating in con.execute(f"""WITH {STAGED_CTE} SELECT genre, user_rating FROM staged""").fetchall():
        ratings.setdefault(genre, [])
        if rating is not None:
            ratings[genre].append(rating)
    got = {r.genre: (r.median_rating, r.p90_rating)
           for r in approximate.approx_rating_quantiles_by_genre(spark, tables).collect()}
    assert set(got) == set(ratings)
    for genre, values in ratings.items():
        values.sort()
        for q, estimate in zip((0.5, 0.9), got[genre]):
            if not values:
                assert estimate is None
                continue
            n = len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, (genre, estimate)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (genre, q, estimate)


@pytest.mark.parametrize("scale", SCALES)
def test_top_authors(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    counts = dict(duck(tables).execute(f"""WITH {STAGED_CTE}
        SELECT author, count(*) FROM staged GROUP BY author""").fetchall())
    total = sum(counts.values())
    got = {r.author: r.approx_rows for r in approximate.approx_top_authors(spark, tables).collect()}
    for author, n in counts.items():
        if n > 0.011 * total:
            assert author in got
        if n < 0.009 * total:
            assert author not in got
    for author, estimate in got.items():
        assert abs(estimate - counts[author]) <= 0.001 * total
