"""Price bands, listing lags, nationality suggestions and the fact check on hand-worked rows."""

from __future__ import annotations

from chartwell.jobs import maintenance
from chartwell.plans import audit, insights, staging


def entries(spark, *rows):
    """Landed lines from ``author, year, genre, price, load_id``, made up for the tests."""
    return spark.createDataFrame([("f", i, b, None, "T", a, "4.5", "10", p, y, g) for i, (a, y, g, p, b) in enumerate(rows)],
                                 "source_file string, line_no long, load_id string, landed_at timestamp, name string, "
                                 "author string, user_rating string, reviews string, price string, year string, genre string")


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_price_bands(spark):
    df = entries(spark, ("A", "2019", "F", "9", "b"), ("A", "2019", "F", "0", "b"), ("A", "2019", "F", "10.0", "b"),
                 ("A", "2019", None, "20", "b"), ("A", "2019", "F", "9.99", "b"), ("A", "x", "F", "5", "b"))
    assert values(insights.genre_price_bands(staging.stg_bestsellers(df))) == [
        (2019, "F", "0-9", 2), (2019, "F", "10-19", 1), (2019, "F", None, 1), (2019, None, "20+", 1)]


def test_first_listing_lag(spark):
    df = entries(spark, ("A", "2010", "F", "1", "2025-02-01"), ("A", "2010", "F", "1", "2025-01-05"),
                 ("A", "2012", "F", "1", "2024-01-01"), ("B", "n/a", "F", "1", "2025-01-01"))
    assert values(insights.author_first_listing_lag(staging.staged_core(df, "load_id"))) == [
        ("A", 2010, "2025-01-05", 15), ("B", None, None, None)]


def test_nationality_suggestions(spark):
    df = entries(spark, *[(a, "2019", "F", "1", "b") for a in ("A. B. Cee", "A. B. Cee ", "AB Cee", "Dee", "E.F", "  ")])
    origins = spark.createDataFrame(
        [("f", 2, "1", "A.B. Cee", "Irish"), ("f", 3, "1", "AB Cee", "Welsh"), ("f", 4, "1", "ab cee", "Irish"),
         ("f", 5, "1", "Dee", "Unknown"), ("f", 6, "1", "EF", "Dutch"), ("f", 2, "2", "EF", "Unknown")],
        "source_file string, line_no long, load_id string, author string, nationality string")
    assert values(insights.nationality_suggestions(df, origins)) == [("A. B. Cee", 2, ["Irish", "Welsh"])]


def test_book_lines_are_counted_before_any_join(spark, tmp_path):
    entries(spark, *[(a, "2019", "F", "1", "b") for a in ("A.B", "AB", "C")]).write.parquet(f"{tmp_path}/lines")
    spark.createDataFrame([("f", 2, "1", "AB", "Irish")], "source_file string, line_no long, load_id string, "
                          "author string, nationality string").write.parquet(f"{tmp_path}/lookup")
    lines, lookup = spark.read.parquet(f"{tmp_path}/lines"), spark.read.parquet(f"{tmp_path}/lookup")
    for found in (insights.nationality_suggestions(lines, lookup), audit.missing_authors(lines, lookup)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftAnti" not in plan
    assert values(insights.nationality_suggestions(lines, lookup)) == [("A.B", 1, ["Irish"])]
    assert values(audit.missing_authors(lines, lookup).select("author")) == [("A.B",), ("C",)]


def test_fact_totals_match_the_staged_rows(spark, tables_dir):
    rows = {r["table_name"]: r for r in maintenance.refresh_output_check(spark, tables_dir).collect()}
    assert len(rows) == 4 and all(r["present"] and r["passed"] for r in rows.values())
    for name in ("fct_author_appearances", "fct_genre_overall", "fct_genre_by_year"):
        assert rows[name]["appearances"] == rows[name]["expected_appearances"] > 0
    assert rows["fct_nationality_distribution"]["appearances"] >= rows["fct_genre_overall"]["appearances"]
