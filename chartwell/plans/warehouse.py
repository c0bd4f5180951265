"""Warehouse models: two dimensions and four fact tables over staged books.

All take the staged books (``stg_bestsellers``) and, where nationality is
needed, the raw lookup joined exactly as curated (keys are not trimmed, so a
padded key never matches and a repeated key multiplies its author).

Every author-level measure is aggregated before the lookup join: the join then
sees one row per author instead of one per appearance, which also removes the
skew of a best-selling author from the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.functions import percent, year_start_date
from chartwell.operators.ranking import group_total, rank_in_group
from chartwell.schemas import UNKNOWN


def dim_authors(staged: DataFrame) -> DataFrame:
    """Distinct staged authors ('' included; spelling variants stay apart)."""
    return staged.where(F.col("author").isNotNull()).select("author").distinct()


def dim_author_nationality(staged: DataFrame, lookup: DataFrame, default: str | None = UNKNOWN) -> DataFrame:
    """Every staged author with each matching lookup nationality.

    Authors without a lookup row, and lookup rows with a null nationality, get
    ``default`` ('Unknown'; pass ``None`` to keep them null). Lookup-only
    authors are absent.
    """
    joined = dim_authors(staged).join(lookup.select("author", "nationality"), "author", "left")
    nationality = F.col("nationality") if default is None else F.coalesce("nationality", F.lit(default))
    return joined.select("author", nationality.alias("nationality"))


def fct_author_appearances(staged: DataFrame) -> DataFrame:
    """Per author: appearances, distinct titles, first and last list year."""
    return staged.groupBy("author").agg(
        F.count(F.lit(1)).alias("bestseller_appearances"),
        F.count_distinct("name").alias("distinct_books"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def author_rows_with_nationality(staged: DataFrame, lookup: DataFrame, *group: str) -> DataFrame:
    """Staged row counts per author (and ``group``), paired with each lookup row.

    Unmatched authors and null nationalities become 'Unknown'. An author with
    two lookup rows is counted once per pairing.
    """
    counts = staged.groupBy("author", *group).agg(F.count(F.lit(1)).alias("rows"))
    paired = counts.join(lookup.select("author", "nationality"), "author", "left")
    return paired.select("author", *group, "rows",
                         F.coalesce("nationality", F.lit(UNKNOWN)).alias("nationality"))


def fct_nationality_distribution(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per nationality: distinct authors and total appearances."""
    return (author_rows_with_nationality(staged, lookup)
            .groupBy("nationality")
            .agg(F.count_distinct("author").alias("distinct_authors"),
                 F.sum("rows").cast("long").alias("bestseller_rows")))


def fct_genre_overall(staged: DataFrame) -> DataFrame:
    """Appearances per trimmed genre (case-sensitive, null its own group)."""
    return staged.groupBy("genre").agg(F.count(F.lit(1)).alias("bestseller_rows"))


def genre_year_counts(books: DataFrame) -> DataFrame:
    """Rows per (year, genre) with the year's total, for rows that have a year.

    The total is a window over the already-aggregated (year, genre) rows, so
    it shares one exchange with the ranking that usually follows.
    """
    counts = (books.where(F.col("year").isNotNull())
              .groupBy("year", "genre").agg(F.count(F.lit(1)).alias("bestseller_rows")))
    return group_total(counts, ["year"], "bestseller_rows", "total_rows").withColumn(
        "total_rows", F.col("total_rows").cast("long"))


def fct_genre_by_year(staged: DataFrame) -> DataFrame:
    """Per list year and genre: count, year total, percentage and rank in the year.

    Null years are left out; genres absent from a year get no zero row. Ranks
    run 1..n by count descending, then genre in code-point order, null first.
    """
    counts = genre_year_counts(staged)
    ranked = rank_in_group(counts, ["year"],
                           [F.desc("bestseller_rows"), F.asc_nulls_first("genre")],
                           "genre_rank_in_year")
    return ranked.select(
        F.col("year").cast("long").alias("year"),
        year_start_date("year").alias("year_partition_date"),
        "genre",
        "bestseller_rows",
        "total_rows",
        percent("bestseller_rows", "total_rows").alias("pct_of_year"),
        "genre_rank_in_year",
    )
