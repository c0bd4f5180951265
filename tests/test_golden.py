"""Golden results on the hand-made landing, worked out by hand from the rules."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from chartwell.plans import audit, reports, staging, warehouse
from tests import golden


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def staged(spark):
    return staging.stg_bestsellers(golden.entries(spark))


def lookup(spark):
    return staging.raw_lookup(golden.origins(spark))


def test_author_appearances(spark):
    assert rows(warehouse.fct_author_appearances(staged(spark))) == [
        ("Ada Vale", 3, 2, 2009, 2011),
        ("Bo Renn", 3, 1, 2009, 2011),
        ("Cléo Marsh", 1, 1, 2010, 2010),
        ("Dune Press", 1, 1, 2011, 2011),
        ("E. F. Quill", 1, 1, 2011, 2011),
        ("E.F. Quill", 1, 1, 2011, 2011),
        ("Gil Orr", 1, 1, 2010, 2010),
    ]


def test_nationality_distribution(spark):
    assert rows(warehouse.fct_nationality_distribution(staged(spark), lookup(spark))) == [
        ("Norland", 2, 6), ("Sudria", 3, 3), ("Unknown", 2, 2)]


def test_genre_by_year(spark):
    d = datetime.date
    assert rows(warehouse.fct_genre_by_year(staged(spark))) == [
        (2009, d(2009, 1, 1), "Fiction", 1, 2, 50.0, 1),
        (2009, d(2009, 1, 1), "Non Fiction", 1, 2, 50.0, 2),
        (2010, d(2010, 1, 1), "Fiction", 1, 4, 25.0, 2),
        (2010, d(2010, 1, 1), "Non Fiction", 3, 4, 75.0, 1),
        (2011, d(2011, 1, 1), "Fiction", 3, 5, 60.0, 1),
        (2011, d(2011, 1, 1), "Non Fiction", 2, 5, 40.0, 2),
    ]


def test_genre_share(spark):
    books = staging.clean_books(golden.entries(spark))
    assert rows(reports.genre_share(books)) == [("Fiction", 5, 45.45), ("Non Fiction", 6, 54.55)]


def test_overview_kpis(spark):
    books = staging.clean_books(golden.entries(spark))
    clean = staging.clean_lookup(golden.origins(spark))
    assert rows(reports.overview_kpis(books, clean)) == [(11, 7, "Norland", "Non Fiction")]


def test_overview_kpis_of_an_empty_range(spark):
    books = staging.clean_books(golden.entries(spark))
    clean = staging.clean_lookup(golden.origins(spark))
    assert rows(reports.overview_kpis(books, clean, (2050, 2060))) == [(0, 0, None, None)]
    assert reports.nationality_ranking(books, clean, (2050, 2060)).count() == 0


def test_coverage_audit(spark):
    e, o = golden.entries(spark), golden.origins(spark)
    assert rows(audit.coverage_summary(e, o)) == [(7, 7, 1, 2)]
    assert rows(audit.missing_authors(e, o)) == [(1, "Gil Orr")]
    assert rows(audit.unknown_authors(o)) == [(1, "Dune Press"), (2, "Hal Idle")]


def test_dominant_nationality_ranks_by_rows(spark):
    books = staging.clean_books(golden.entries(spark))
    clean = staging.clean_lookup(golden.origins(spark))
    # Sudria has more authors, but Norland leads by rows; the metric only changes the value shown.
    assert rows(reports.dominant_nationality(books, clean, metric="distinct_authors")) == [("Norland", 2)]


def test_top_authors_cut_inside_a_tie(spark):
    books = staging.clean_books(golden.entries(spark))
    assert rows(reports.top_authors(books, n=3)) == [(1, "Ada Vale", 3), (2, "Bo Renn", 3), (3, "Cléo Marsh", 1)]


def test_null_genre_wins_a_tie(spark):
    books = golden.BOOKS + [("Odd One", "Gil Orr", "4.0", "1", "1", "2009", None)]
    counts = reports.dominant_genre_by_year(staging.clean_books(golden.entries(spark, books)))
    assert counts.where(F.col("year") == 2009).select("genre").first().genre is None


def test_counts_sum_to_staged_rows(spark):
    s = staged(spark)
    n = s.count()
    assert warehouse.fct_author_appearances(s).agg(F.sum("bestseller_appearances")).first()[0] == n
    assert warehouse.fct_genre_overall(s).agg(F.sum("bestseller_rows")).first()[0] == n
    assert warehouse.fct_nationality_distribution(s, lookup(spark)).agg(F.sum("bestseller_rows")).first()[0] == n


def test_blank_author_is_staged_but_not_audited(spark):
    books = golden.BOOKS + [("Blank Page", "  ", "4.0", "1", "1", "2010", "Fiction")]
    e = golden.entries(spark, books)
    assert "" in {r.author for r in warehouse.dim_authors(staging.stg_bestsellers(e)).collect()}
    assert rows(audit.coverage_summary(e, golden.origins(spark)))[0][0] == 7


def test_padded_lookup_key_matches_only_after_trimming(spark):
    # A made-up lookup line whose key carries a trailing space.
    lookup = [r for r in golden.LOOKUP if r[0] != "Bo Renn"] + [("Bo Renn ", "Norland")]
    e, o = golden.entries(spark), golden.origins(spark, lookup)
    dim = dict(rows(warehouse.dim_author_nationality(staging.stg_bestsellers(e), staging.raw_lookup(o))))
    assert dim["Bo Renn"] == "Unknown"
    enriched = reports.enriched_appearances(staging.clean_books(e), staging.clean_lookup(o))
    assert {r.nationality for r in enriched.where(F.col("author") == "Bo Renn").collect()} == {"Norland"}


def test_repeated_lookup_key_multiplies_rows_but_audit_keeps_the_last(spark):
    lookup = golden.LOOKUP + [("Ada Vale", "Unknown")]
    e, o = golden.entries(spark), golden.origins(spark, lookup)
    dim = rows(warehouse.dim_author_nationality(staging.stg_bestsellers(e), staging.raw_lookup(o)))
    assert [r for r in dim if r[0] == "Ada Vale"] == [("Ada Vale", "Norland"), ("Ada Vale", "Unknown")]
    assert len(rows(reports.enriched_appearances(staging.clean_books(e), staging.clean_lookup(o)))) == 14
    assert "Ada Vale" in {r.author for r in audit.unknown_authors(o).collect()}


def test_genre_trend_and_leaders_of_each_year(spark):
    """Made-up lines: a tie that the null genre leads, a year written as a decimal, and lines without a usable year."""
    line = lambda year, genre: ("T", "A", "4", "1", "5", year, genre)
    books = staging.clean_books(golden.entries(spark, [
        line("2009", "B"), line("2009", " A "), line("2009.0", "A"), line("2010", None), line("2010", "a"),
        line("2010", "A"), line(None, "A"), line("2010.5", "A"), line(".0", "A")]))
    trend = {tuple(r) for r in reports.genre_trend(books).collect()}
    assert trend == {
        (0, "A", 1, 1, 100.0, 1), (2009, "A", 2, 3, 66.67, 1), (2009, "B", 1, 3, 33.33, 2),
        (2010, None, 1, 3, 33.33, 1), (2010, "A", 1, 3, 33.33, 2), (2010, "a", 1, 3, 33.33, 3)}
    assert {tuple(r) for r in reports.dominant_genre_by_year(books).collect()} == {
        (0, "A", 1, 100.0), (2009, "A", 2, 66.67), (2010, None, 1, 33.33)}
