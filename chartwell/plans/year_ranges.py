"""Headline figures for every range of list years, computed once for all of them.

Widening a range by a year adds that year's rows, so figures of all ranges are
running sums: one per first year. An author is new to a range in the first year
of the range in which they chart, which depends only on the year they charted
before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwell.plans.reports import with_nationality


def _sums_by_range(counts: DataFrame, label: str, years: Column) -> DataFrame:
    """``label, from_year, to_year, rows`` from the rows per label and year; labels may be null."""
    by_year = counts.groupBy(label).agg(F.map_from_entries(F.collect_list(F.struct("year", "rows"))).alias("own"))
    dense = by_year.select(label, "own", F.explode(years).alias("to_year")).select(
        label, "to_year", F.coalesce(F.col("own")[F.col("to_year")], F.lit(0)).alias("rows"))
    starts = dense.select(label, "to_year", "rows", F.explode(F.filter(years, lambda y: y <= F.col("to_year"))).alias("from_year"))
    running = Window.partitionBy(label, "from_year").orderBy("to_year")
    return starts.select(label, "from_year", "to_year", F.sum("rows").over(running).alias("rows"))


def _leaders(counts: DataFrame, label: str, years: Column, name: str) -> DataFrame:
    """Per range the label with the most rows, on a tie the first one, null before all others."""
    sums = _sums_by_range(counts, label, years).where("rows > 0")
    best = sums.groupBy("from_year", "to_year").agg(F.min(F.struct(-F.col("rows"), F.col(label).alias("label"))).alias("best"))
    return best.select("from_year", "to_year", F.col("best.label").alias(name))


def headlines_by_range(books: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows, distinct authors, leading nationality and leading genre for each pair of years present in ``books``.

    ``books`` and ``lookup`` are the report's cleaned frames; rows without a year
    count nowhere. They are read once and reduced to rows per author, genre and
    year. The result has a row per pair of years, so years should be list years.
    """
    cells = books.where("year IS NOT NULL").groupBy("author", "genre", "year").agg(F.count("*").alias("rows")).checkpoint()
    present = sorted(r.year for r in cells.select("year").distinct().collect())  # a few dozen list years
    years = F.array(*[F.lit(y).cast("long") for y in present]).cast("array<bigint>")

    rows_per = lambda df, *keys: df.groupBy(*keys).agg(F.sum("rows").alias("rows"))
    per_author = rows_per(cells, "author", "year")
    totals = _sums_by_range(rows_per(cells.withColumn("all", F.lit(0)), "all", "year"), "all", years)
    charted = Window.partitionBy("author").orderBy("year")
    entered = (per_author.where("author IS NOT NULL").select("year", F.lag("year").over(charted).alias("before"))
               .groupBy("year", "before").agg(F.count("*").alias("authors")))
    is_start = lambda y: (y <= F.col("year")) & (F.col("before").isNull() | (y > F.col("before")))
    new = (entered.select(F.explode(F.filter(years, is_start)).alias("from_year"), F.col("year").alias("to_year"), "authors")
           .groupBy("from_year", "to_year").agg(F.sum("authors").alias("new")))
    running = Window.partitionBy("from_year").orderBy("to_year")
    authors = F.coalesce(F.sum("new").over(running), F.lit(0))
    ranges = ["from_year", "to_year"]
    return (totals.join(new, ranges, "left").select(*ranges, F.col("rows").alias("dataset_rows"), authors.alias("distinct_authors"))
            .join(_leaders(rows_per(with_nationality(per_author, lookup), "nationality", "year"), "nationality", years,
                           "leading_nationality"), ranges)
            .join(_leaders(rows_per(cells, "genre", "year"), "genre", years, "leading_genre"), ranges))
