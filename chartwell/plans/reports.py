"""Report queries over the report-side cleaned books and lookup.

``books`` is the output of ``staging.clean_books`` (every landed row, nothing
dropped) and ``lookup`` of ``staging.clean_lookup``. ``years`` is an optional
inclusive ``(lo, hi)`` range; rows with a null year drop out of any range.
Rankings always rank nationalities by rows; ties go to the label in
code-point order, a null label first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.functions import percent, year_start_date
from chartwell.operators.aggregate import attach_total
from chartwell.operators.ranking import group_total, leader, number_rows, rank_in_group, top_n, top_per_group
from chartwell.operators.skew import join_frequent_apart
from chartwell.plans.warehouse import genre_year_counts
from chartwell.schemas import UNKNOWN

Years = tuple[int, int] | None


def nationality_order() -> list:
    """Rows descending, then nationality in code-point order."""
    return [F.desc("bestseller_rows"), F.asc("nationality")]


def genre_order() -> list:
    """Rows descending, then genre in code-point order, a null genre first."""
    return [F.desc("bestseller_rows"), F.asc_nulls_first("genre")]


def in_years(books: DataFrame, years: Years) -> DataFrame:
    """Rows whose year lies in the inclusive range (all rows when ``years`` is None).

    On a stored staging table the same range is also put on the year
    partition date, so the scan skips every partition outside it.
    """
    if years is None:
        return books
    lo, hi = years
    cond = F.col("year").between(lo, hi)
    if "year_partition_date" in books.columns:
        cond = cond & F.col("year_partition_date").between(
            year_start_date(F.lit(lo)), year_start_date(F.lit(hi)))
    return books.where(cond)


def with_nationality(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pair each row with every lookup row of its author; 'Unknown' when none.

    A null author never matches. Callers aggregate ``df`` to one row per
    author first wherever the measure allows, so the join is one row per
    author rather than one per appearance.
    """
    joined = df.join(lookup.select("author", F.col("nationality").alias("__nat")), "author", "left")
    return joined.withColumn("nationality", F.coalesce("__nat", F.lit(UNKNOWN))).drop("__nat")


def enriched_appearances(books: DataFrame, lookup: DataFrame, small_lookup: int = 100_000) -> DataFrame:
    """Every clean book row with its author's nationality (repeated keys multiply rows).

    This join is row by row. A lookup of at most ``small_lookup`` lines is
    broadcast. Beyond that rows are shuffled by author, except those of the most
    frequent authors, whose few lookup lines are broadcast instead.
    """
    rows = books.select("name", "author", "year", "genre")
    lookup = lookup.select("author", "nationality")
    if lookup.limit(small_lookup + 1).count() <= small_lookup:
        paired = rows.join(F.broadcast(lookup), "author", "left")
    else:
        paired = join_frequent_apart(rows, lookup, "author")
    return paired.select("name", "author", "year", "genre", F.coalesce("nationality", F.lit(UNKNOWN)).alias("nationality"))


def author_counts(books: DataFrame, years: Years = None) -> DataFrame:
    """Per author (null its own group): appearances, distinct titles, year span."""
    return in_years(books, years).groupBy("author").agg(
        F.count(F.lit(1)).alias("bestseller_appearances"),
        F.count_distinct("name").alias("distinct_books"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def author_leaderboard(books: DataFrame, lookup: DataFrame, years: Years = None,
                       n: int | None = None) -> DataFrame:
    """Authors ranked by appearances within ``years``, one row per lookup pairing."""
    return rank_authors(author_counts(books, years), lookup, n)


def rank_authors(counts: DataFrame, lookup: DataFrame, n: int | None = None) -> DataFrame:
    """The leaderboard from ``author_counts``."""
    paired = with_nationality(counts, lookup)
    order = [F.desc("bestseller_appearances"), F.asc_nulls_first("author"), F.asc("nationality")]
    ranked = top_n(paired, order, n) if n is not None else number_rows(paired, order)
    return ranked.select("position", "author", "bestseller_appearances", "distinct_books",
                         "first_year", "last_year", "nationality")


def top_authors(books: DataFrame, years: Years = None, n: int = 10) -> DataFrame:
    """The ``n`` authors with the most appearances; ties at the cut are not extended."""
    counts = in_years(books, years).groupBy("author").agg(
        F.count(F.lit(1)).alias("bestseller_appearances"))
    return top_n(counts, [F.desc("bestseller_appearances"), F.asc_nulls_first("author")], n) \
        .select("position", "author", "bestseller_appearances")


def nationality_counts(books: DataFrame, lookup: DataFrame, years: Years = None) -> DataFrame:
    """Per nationality: distinct non-null authors and paired rows."""
    return pair_nationalities(in_years(books, years).groupBy("author").agg(F.count(F.lit(1)).alias("rows")), lookup)


def pair_nationalities(per_author: DataFrame, lookup: DataFrame) -> DataFrame:
    """``nationality_counts`` from the ``rows`` of each author."""
    return (with_nationality(per_author, lookup)
            .groupBy("nationality")
            .agg(F.count_distinct("author").alias("distinct_authors"),
                 F.sum("rows").cast("long").alias("bestseller_rows")))


def nationality_ranking(books: DataFrame, lookup: DataFrame, years: Years = None) -> DataFrame:
    """Nationalities ranked by paired rows, then name; the order is given by ``position``."""
    return rank_nationalities(nationality_counts(books, lookup, years))


def rank_nationalities(counts: DataFrame) -> DataFrame:
    return number_rows(counts, nationality_order()).select("position", "nationality", "distinct_authors", "bestseller_rows")


def top_nationalities(books: DataFrame, lookup: DataFrame, years: Years = None,
                      n: int = 12) -> DataFrame:
    """The first ``n`` nationalities of the ranking, with no 'other' bucket."""
    return top_n(nationality_counts(books, lookup, years), nationality_order(), n) \
        .select("position", "nationality", "distinct_authors", "bestseller_rows")


def dominant_nationality(books: DataFrame, lookup: DataFrame, years: Years = None,
                         metric: str = "bestseller_rows") -> DataFrame:
    """The nationality leading by rows, with its value of ``metric``.

    The metric changes the value shown, never which nationality leads.
    """
    if metric not in ("bestseller_rows", "distinct_authors"):
        raise ValueError(f"unknown metric {metric!r}")
    return leader(nationality_counts(books, lookup, years), nationality_order()) \
        .select("nationality", F.col(metric).cast("long").alias("metric_value"))


def genre_counts(books: DataFrame, years: Years = None) -> DataFrame:
    return in_years(books, years).groupBy("genre").agg(F.count(F.lit(1)).alias("bestseller_rows"))


def genre_share(books: DataFrame, years: Years = None) -> DataFrame:
    """Rows and percentage share per genre."""
    return with_share(genre_counts(books, years))


def with_share(counts: DataFrame) -> DataFrame:
    return attach_total(counts, "bestseller_rows", "__total").select("genre", "bestseller_rows",
                         percent("bestseller_rows", "__total").alias("share_pct"))


def genre_mix(books: DataFrame, years: Years = None) -> DataFrame:
    """Rows per genre within ``years``."""
    return genre_counts(books, years).select("genre", "bestseller_rows")


def genre_trend(books: DataFrame, years: Years = None) -> DataFrame:
    """Per year and genre: rows, year total, percentage and rank in the year."""
    return rank_genres(genre_year_counts(in_years(books, years)))


def rank_genres(counts: DataFrame) -> DataFrame:
    """The trend from ``genre_year_counts``."""
    ranked = rank_in_group(counts, ["year"], genre_order(), "genre_rank_in_year")
    return ranked.select("year", "genre", "bestseller_rows", "total_rows",
                         percent("bestseller_rows", "total_rows").alias("pct_of_year"),
                         "genre_rank_in_year")


def dominant_genre_by_year(books: DataFrame, years: Years = None) -> DataFrame:
    """The leading genre of each year with its rows and share of the year."""
    return leading_genres(genre_year_counts(in_years(books, years)))


def leading_genres(counts: DataFrame) -> DataFrame:
    """The leaders from ``genre_year_counts``."""
    return top_per_group(counts, ["year"], genre_order(), 1).select(
        "year", "genre", "bestseller_rows",
        percent("bestseller_rows", "total_rows").alias("pct_of_year"))


def report_counts(books: DataFrame) -> DataFrame:
    """Rows and year span per author and title, and per year and genre, from one pass over ``books``.

    ``by_title`` tells the two levels apart; the columns of the other level are null.
    """
    levels = books.withColumn("list_year", F.col("year")).groupingSets([["author", "name"], ["year", "genre"]], "author", "name", "year", "genre")
    # The key columns are null outside their own level, so the span is taken from the column before grouping.
    return levels.agg((F.grouping("genre") == 1).alias("by_title"), F.count("*").alias("rows"),
                      F.min("list_year").alias("first_year"), F.max("list_year").alias("last_year"))


def frames_from_counts(counts: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """The report's unfiltered frames by name, from ``report_counts``."""
    authors = counts.where("by_title").groupBy("author").agg(
        F.sum("rows").alias("bestseller_appearances"), F.count_distinct("name").alias("distinct_books"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    genres = counts.where("not by_title")
    by_year = group_total(genres.where("year IS NOT NULL").select("year", "genre", F.col("rows").alias("bestseller_rows")),
                          ["year"], "bestseller_rows", "total_rows")
    return {
        "author_appearances": rank_authors(authors, lookup),
        "nationality_distribution": rank_nationalities(
            pair_nationalities(authors.select("author", F.col("bestseller_appearances").alias("rows")), lookup)),
        "genre_overall": with_share(genres.groupBy("genre").agg(F.sum("rows").alias("bestseller_rows"))),
        "genre_by_year": rank_genres(by_year),
        "dominant_genre_by_year": leading_genres(by_year),
    }


def overview_kpis(books: DataFrame, lookup: DataFrame, years: Years = None) -> DataFrame:
    """One row: rows, distinct authors, leading nationality and leading genre.

    All four figures come from one aggregate of rows per (author, genre). The
    two leaders are scalar subqueries over at most one row each. With no rows
    the result is ``0, 0, null, null``.
    """
    pairs = in_years(books, years).groupBy("author", "genre").agg(F.count(F.lit(1)).alias("rows"))
    summary = pairs.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("dataset_rows"),
                        F.count_distinct("author").alias("distinct_authors"))
    per_author = pairs.groupBy("author").agg(F.sum("rows").alias("rows"))
    nat_rows = (with_nationality(per_author, lookup).groupBy("nationality")
                .agg(F.sum("rows").alias("bestseller_rows")))
    lead_nat = leader(nat_rows, nationality_order()).select(F.col("nationality").alias("leading_nationality"))
    genre_rows = pairs.groupBy("genre").agg(F.sum("rows").alias("bestseller_rows"))
    lead_genre = leader(genre_rows, genre_order()).select(F.col("genre").alias("leading_genre"))
    return summary.select(
        "dataset_rows", "distinct_authors",
        lead_nat.scalar().alias("leading_nationality"),
        lead_genre.scalar().alias("leading_genre"))


def year_bounds(books: DataFrame) -> DataFrame:
    """Earliest and latest list year (unusual years such as 0 count)."""
    return books.agg(F.min("year").cast("long").alias("min_year"),
                     F.max("year").cast("long").alias("max_year"))


def report_page(books: DataFrame, lookup: DataFrame, years: Years, n: int = 10, metric: str = "bestseller_rows",
                nationalities: int = 12) -> DataFrame:
    """Everything the report page shows for a selection: ``view, year, position, label, value``.

    Views are ``dataset_rows`` and ``dataset_authors`` (one figure each), the first
    ``n`` ``authors``, the first ``nationalities`` with their ``metric``, all
    ``genres``, and ``genre_by_year``. Lists are ranked by rows, then by label, a
    null label first. The lines are read once: all views derive from the rows
    per author, genre and year.
    """
    if metric not in ("bestseller_rows", "distinct_authors"):
        raise ValueError(f"unknown metric {metric!r}")
    cells = (in_years(books, years).groupBy("author", "genre", "year").agg(F.count("*").alias("rows"))
             .checkpoint(eager=True))

    def rows_per(*keys: str) -> DataFrame:
        return cells.groupBy(*keys).agg(F.sum("rows").alias("rows"))

    def view(name: str, df: DataFrame, label: str | None, value: str, year: str | None = None) -> DataFrame:
        return df.select(F.lit(name).alias("view"), (F.col(year) if year else F.lit(None)).cast("long").alias("year"),
                         (F.col("position") if label else F.lit(1)).cast("long").alias("position"),
                         (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
                         F.col(value).cast("long").alias("value"))

    totals = cells.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count_distinct("author").alias("authors"))
    by_rows = lambda label: [F.desc("rows"), F.asc_nulls_first(label)]
    nations = (with_nationality(rows_per("author"), lookup).groupBy("nationality")
               .agg(F.sum("rows").alias("bestseller_rows"), F.count_distinct("author").alias("distinct_authors")))
    views = [
        view("dataset_rows", totals, None, "rows"),
        view("dataset_authors", totals, None, "authors"),
        view("authors", top_n(rows_per("author"), by_rows("author"), n), "author", "rows"),
        view("nationalities", top_n(nations, nationality_order(), nationalities), "nationality", metric),
        view("genres", number_rows(rows_per("genre"), by_rows("genre")), "genre", "rows"),
        view("genre_by_year", rank_in_group(rows_per("year", "genre").where("year IS NOT NULL"), ["year"], by_rows("genre"), "position"),
             "genre", "rows", "year"),
    ]
    return reduce(DataFrame.unionByName, views)
