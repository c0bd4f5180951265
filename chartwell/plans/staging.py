"""Staging and cleaning of the landed inputs.

Two cleaning paths exist on purpose, because the warehouse and the report
treat dirty rows differently:

- ``stg_bestsellers`` (warehouse): drops rows whose title or author is null
  before trimming, trims text and reads numbers strictly (``staged_*``);
- ``clean_books`` / ``clean_lookup`` (report): drops nothing, trims text and
  reads numbers leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.functions import (
    decimal_value,
    lenient_year,
    staged_whole,
    staged_year,
    trim_text,
    year_start_date,
)
from chartwell.schemas import BOOK_TEXT_FIELDS, UNKNOWN


def trimmed_fields(entries: DataFrame, *fields: str) -> DataFrame:
    """Trim each named text field once; later steps parse the trimmed text.

    Trimming in its own projection keeps the optimizer from repeating the
    trim inside every expression that parses the same field.
    """
    return entries.select(*[trim_text(f).alias(f) for f in fields])


def _staged_rows(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("name").isNotNull() & F.col("author").isNotNull())


def stg_bestsellers(entries: DataFrame, *extra: str) -> DataFrame:
    """Staged book rows: one per landed line with a non-null title and author.

    Text is trimmed (an all-space author becomes ''), repeated lines all count,
    years are whole numbers in 1-9999 and ``year_partition_date`` is 1 January
    of the year. ``extra`` names raw fields to keep as they are.
    """
    text = _staged_rows(entries).select(*[trim_text(f).alias(f) for f in BOOK_TEXT_FIELDS], *extra)
    typed = text.select(
        "name", "author", "genre",
        staged_year("year", trimmed=True).alias("year"),
        staged_whole("reviews", trimmed=True).alias("reviews"),
        staged_whole("price", trimmed=True).alias("price"),
        decimal_value("user_rating", trimmed=True).alias("user_rating"), *extra,
    )
    return typed.select("name", "author", "genre", "year",
                        year_start_date("year").alias("year_partition_date"),
                        "reviews", "price", "user_rating", *extra)


def stage_typed(books: DataFrame) -> DataFrame:
    """Staged rows from book lines that already have their declared types and passed the source checks."""
    return books.select(*[trim_text(f).alias(f) for f in ("name", "author", "genre")], "year",
                        year_start_date("year").alias("year_partition_date"), "reviews", "price", "user_rating")


def staged_core(entries: DataFrame, *extra: str) -> DataFrame:
    """The staged columns most facts read (author, name, genre, year), plus raw ``extra`` fields."""
    rows = _staged_rows(entries).select(
        *[trim_text(f).alias(f) for f in ("author", "name", "genre", "year")], *extra)
    return rows.select("author", "name", "genre", staged_year("year", trimmed=True).alias("year"), *extra)


def clean_books(entries: DataFrame) -> DataFrame:
    """Report-side cleaning: every row kept, text trimmed, numbers read leniently."""
    text = trimmed_fields(entries, *BOOK_TEXT_FIELDS)
    return text.select(
        "name", "author",
        decimal_value("user_rating", trimmed=True).alias("user_rating"),
        decimal_value("reviews", trimmed=True).alias("reviews"),
        decimal_value("price", trimmed=True).alias("price"),
        lenient_year("year", trimmed=True).alias("year"),
        "genre",
    )


def clean_lookup(origins: DataFrame) -> DataFrame:
    """Report-side lookup: author trimmed; nationality defaulted to Unknown, then trimmed."""
    return origins.select(
        trim_text("author").alias("author"),
        trim_text(F.coalesce(F.col("nationality"), F.lit(UNKNOWN))).alias("nationality"),
    )


def raw_lookup(origins: DataFrame) -> DataFrame:
    """The lookup as the warehouse joins it: keys untrimmed, null keys never match."""
    return origins.where(F.col("author").isNotNull()).select("author", "nationality")
