"""Typed loads and data-quality checks of the landed inputs.

The warehouse declares a book schema (rating double; reviews, price and year
long), not-null title and author columns and a unique lookup author. The
strict load keeps the lines of correctly headed files whose every field fits
its type, and sets the others aside with the first reason; the checks count
violations without stopping the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwell.functions import fits_decimal, fits_integer, fits_year, normalize_header, strip_bom
from chartwell.operators.aggregate import check_rows
from chartwell.schemas import (
    BOOK_HEADER,
    BOOK_HEADER_NORMALIZED,
    BOOK_SOURCE,
    BOOK_TEXT_FIELDS,
    LOOKUP_HEADER,
    LOOKUP_SOURCE,
    RAW_BESTSELLERS,
)
from chartwell.sources.tables import write_split

REJECT_REASONS = ["header", "user_rating", "reviews", "price", "year"]


def header_validation(files: DataFrame) -> DataFrame:
    """Per landed book file: normalised header names, and whether names and order match."""
    normalized = normalize_header("header")
    return (files.where(F.col("source") == BOOK_SOURCE)
            .select("file_name",
                    normalized.alias("normalized_header"),
                    (normalized == BOOK_HEADER_NORMALIZED).alias("names_ok"),
                    (strip_bom("header") == BOOK_HEADER).alias("order_ok")))


def file_header_ok(files: DataFrame, source: str, expected: str) -> DataFrame:
    """``source_file, header_ok`` for every landed file of ``source``."""
    return files.where(F.col("source") == source).select(
        F.col("file_name").alias("source_file"),
        (strip_bom("header") == expected).alias("header_ok"))


def reject_reason(header_ok: F.Column, signed_year: bool = False) -> F.Column:
    """The first failing rule of a book line, or null when the line conforms."""
    return (F.when(~F.coalesce(header_ok, F.lit(False)), "header")
            .when(~fits_decimal("user_rating"), "user_rating")
            .when(~fits_integer("reviews"), "reviews")
            .when(~fits_integer("price"), "price")
            .when(~fits_year("year", signed=signed_year), "year"))


def flag_book_lines(entries: DataFrame, files: DataFrame, signed_year: bool = False) -> DataFrame:
    """Book lines with ``reason``: the first failed rule, null when the line conforms.

    The per-file header verdict is joined by file name. It has one short row per
    file, so it is broadcast and the lines themselves are never shuffled.
    """
    headers = file_header_ok(files, BOOK_SOURCE, BOOK_HEADER)
    return (entries.join(F.broadcast(headers), "source_file", "left")
            .withColumn("reason", reject_reason(F.col("header_ok"), signed_year))
            .drop("header_ok"))


def typed_books(flagged: DataFrame) -> DataFrame:
    """Conforming lines with the declared types; values otherwise unchanged."""
    return flagged.where(F.col("reason").isNull()).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_BESTSELLERS])


def rejected_lines(flagged: DataFrame) -> DataFrame:
    """Non-conforming lines with their first reason."""
    return flagged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")


LOAD_OUTCOME = "outcome"


def write_strict_load(flagged: DataFrame, path: str) -> None:
    """Write every flagged line once, split into ``outcome=accepted`` and ``outcome=rejected``.

    One pass over the landed lines produces both the typed load and the
    quarantine; each side is then read back with partition pruning. Field text
    is stored unchanged, so rejected lines keep what was landed.
    """
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias(LOAD_OUTCOME)
    stored = flagged.select("source_file", "line_no", "load_id", "reason", *BOOK_TEXT_FIELDS, outcome)
    write_split(stored, path, LOAD_OUTCOME)


def read_strict_load(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """The typed accepted lines and the rejected lines of a written strict load."""
    schema = T.StructType([
        T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("load_id", T.StringType()), T.StructField("reason", T.StringType()),
        *[T.StructField(f, T.StringType()) for f in BOOK_TEXT_FIELDS],
        T.StructField(LOAD_OUTCOME, T.StringType()),
    ])
    stored = spark.read.schema(schema).parquet(path)
    accepted = stored.where(F.col(LOAD_OUTCOME) == "accepted")
    rejected = stored.where(F.col(LOAD_OUTCOME) == "rejected")
    return typed_books(accepted), rejected_lines(rejected)


def flag_lookup_lines(origins: DataFrame, files: DataFrame) -> DataFrame:
    """Lookup lines with ``header_ok`` from their file's header."""
    headers = file_header_ok(files, LOOKUP_SOURCE, LOOKUP_HEADER)
    return origins.join(headers, "source_file", "left").withColumn(
        "header_ok", F.coalesce("header_ok", F.lit(False)))


def typed_lookup(flagged: DataFrame) -> DataFrame:
    return flagged.where("header_ok").select("author", "nationality")


def not_null_check(entries: DataFrame, origins: DataFrame) -> DataFrame:
    """Declared not-null checks on book titles and authors and on lookup authors."""
    books = check_rows(entries, "not_null", [
        ("raw_bestsellers.Name", F.col("name").isNull()),
        ("raw_bestsellers.Author", F.col("author").isNull()),
    ])
    lookup = check_rows(origins, "not_null", [
        ("raw_author_nationality.author", F.col("author").isNull()),
    ])
    return books.unionByName(lookup)


def unique_key_check(origins: DataFrame) -> DataFrame:
    """Declared uniqueness of the lookup author: non-null keys found on more than one line."""
    repeated = (origins.where(F.col("author").isNotNull())
                .groupBy("author").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    return check_rows(repeated, "unique", [("raw_author_nationality.author", F.lit(True))])


def schema_conformance_check(entries: DataFrame) -> DataFrame:
    """Non-null book values that do not fit their declared types, per column."""
    return check_rows(entries, "schema", [
        ("raw_bestsellers.User Rating", ~fits_decimal("user_rating")),
        ("raw_bestsellers.Reviews", ~fits_integer("reviews")),
        ("raw_bestsellers.Price", ~fits_integer("price")),
        ("raw_bestsellers.Year", ~fits_year("year")),
    ])
