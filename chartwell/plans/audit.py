"""Lookup-coverage audit: how well the nationality lookup covers charting authors.

Both inputs are trimmed and lose blank keys. Book authors are taken from the
raw book lines (a line counts even when its title is missing). The lookup is
reduced to one nationality per author, the last line in landing order
(``load_id``, ``source_file``, ``line_no``) winning. Gaps never fail the audit;
they are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.functions import trim_text
from chartwell.operators.aggregate import dedupe_last_wins, without_known
from chartwell.operators.ranking import number_rows
from chartwell.schemas import UNKNOWN

LANDING_ORDER = ["load_id", "source_file", "line_no"]


def book_authors(entries: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty authors of the landed book lines."""
    author = trim_text("author")
    return entries.select(author.alias("author")).where(
        F.col("author").isNotNull() & (F.col("author") != "")).distinct()


def lookup_rows(origins: DataFrame) -> DataFrame:
    """Lookup lines with a trimmed, non-empty author and a trimmed nationality."""
    return (origins
            .select(trim_text("author").alias("author"), trim_text("nationality").alias("nationality"),
                    *LANDING_ORDER)
            .where(F.col("author").isNotNull() & (F.col("author") != "")))


def lookup_dedupe_last_wins(origins: DataFrame) -> DataFrame:
    """One nationality per lookup author: the last line in landing order wins (null stays null)."""
    return dedupe_last_wins(lookup_rows(origins), "author", "nationality", LANDING_ORDER)


def missing_authors(entries: DataFrame, origins: DataFrame) -> DataFrame:
    """Charting authors without a lookup line, numbered in code-point order."""
    missing = without_known(book_authors(entries), lookup_rows(origins), "author")
    return number_rows(missing, [F.asc("author")]).select("position", "author")


def unknown_authors(origins: DataFrame) -> DataFrame:
    """Lookup authors whose winning nationality is exactly 'Unknown', charting or not."""
    unknown = lookup_dedupe_last_wins(origins).where(F.col("nationality") == UNKNOWN).select("author")
    return number_rows(unknown, [F.asc("author")]).select("position", "author")


def coverage_summary(entries: DataFrame, origins: DataFrame) -> DataFrame:
    """One row: book authors, lookup authors, book authors missing from it, 'Unknown' lookups.

    A full outer join of the two distinct author sets, counted in one aggregate.
    """
    books = book_authors(entries).withColumn("__book", F.lit(True))
    lookup = lookup_dedupe_last_wins(origins).withColumn("__seed", F.lit(True))
    both = books.join(lookup, "author", "full")
    return both.agg(
        F.count_if(F.col("__book").isNotNull()).cast("long").alias("dataset_authors"),
        F.count_if(F.col("__seed").isNotNull()).cast("long").alias("seed_authors"),
        F.count_if(F.col("__book").isNotNull() & F.col("__seed").isNull()).cast("long")
        .alias("missing_seed_rows"),
        F.count_if(F.col("__seed").isNotNull() & (F.coalesce("nationality", F.lit("")) == UNKNOWN))
        .cast("long").alias("unknown_nationalities"),
    )


def lookup_conflicts(origins: DataFrame) -> DataFrame:
    """Lookup authors curated on several lines with disagreeing nationalities.

    The distinct nationality labels per author are gathered with a partial
    aggregate; the label set is a small curated vocabulary.
    """
    rows = lookup_rows(origins)
    grouped = rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set("nationality")).alias("nationalities"))
    return grouped.where(F.size("nationalities") >= 2)
