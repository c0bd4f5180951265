"""Comparing stored CSV files with the landing tables that were parsed from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwell.functions import fits_decimal, fits_integer, fits_year
from chartwell.schemas import BOOK_HEADER, BOOK_SOURCE, BOOK_TEXT_FIELDS, LOOKUP_HEADER
from chartwell.sources.csv_files import csv_records

LOOKUP_FIELDS = ["author", "nationality"]
LINE_KEY = ["is_book", "file_name", "line_no"]


def fields_digest(fields: Sequence[str]) -> Column:
    """16 bytes that stand for the text of all ``fields``, so that lines are compared without moving their text.

    Each text is preceded by its length and a null is marked, so text that moves
    from one field to the next, or an empty text in place of a null, changes the digest.
    """
    marked = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("-")) for f in fields]
    return F.unhex(F.md5(F.concat(*marked)))


def landed_lines(entries: DataFrame, origins: DataFrame) -> DataFrame:
    """Landed lines of both sources as ``is_book, file_name, line_no, line`` (a digest), a repeated row being one line."""
    def of(df: DataFrame, is_book: bool, fields: list[str]) -> DataFrame:
        return df.select(F.lit(is_book).alias("is_book"), F.col("source_file").alias("file_name"), "line_no",
                         fields_digest(fields).alias("line"))

    both = of(entries, True, BOOK_TEXT_FIELDS).unionByName(of(origins, False, LOOKUP_FIELDS))
    # Few lines are repeated: looking for them before the shuffle would only sort every task's whole input.
    return both.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def compare_with_landed(files: DataFrame, entries: DataFrame, origins: DataFrame) -> DataFrame:
    """One row per stored file version: how its records agree with the lines landed under its file name.

    Each file is read by its own header. ``typed_records`` counts the records that
    a strict load accepts: the header is exactly the declared one and every value
    fits its declared type.
    """
    files = files.withColumn("is_book", F.coalesce(F.col("source") == BOOK_SOURCE, F.lit(False)))

    def read(is_book: bool, fields: list[str], accepted: Column) -> DataFrame:
        own = files.where(F.col("is_book") == is_book)
        return csv_records(own, fields, "object_name", "file_name", "is_book").where("line_no > 1").select(
            "object_name", "file_name", "is_book", "line_no", accepted.alias("typed"), fields_digest(fields).alias("record"))

    fits = fits_decimal("user_rating") & fits_integer("reviews") & fits_integer("price") & fits_year("year", signed=True)
    records = read(True, BOOK_TEXT_FIELDS, (F.col("header_line") == BOOK_HEADER) & fits).unionByName(
        read(False, LOOKUP_FIELDS, F.col("header_line") == LOOKUP_HEADER))

    lines = landed_lines(entries, origins)
    counts = (records.join(lines, LINE_KEY, "left").groupBy("object_name").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("record") == F.col("line")).alias("matched_records"),
        F.count_if(F.col("record") != F.col("line")).alias("changed_records"),
        F.count_if(F.col("line").isNull()).alias("new_records"),
        F.count_if("typed").alias("typed_records")))
    sizes = lines.groupBy("is_book", "file_name").agg(F.count("*").alias("lines"))
    found = (files.select("object_name", "file_name", "is_book").join(counts, "object_name", "left")
             .join(sizes, ["is_book", "file_name"], "left")
             .fillna(0, ["records", "matched_records", "changed_records", "new_records", "typed_records", "lines"]))
    missing = F.col("lines") - F.col("matched_records") - F.col("changed_records")
    return found.select("object_name", "records", "matched_records", "changed_records", "new_records",
                        missing.alias("missing_lines"), "typed_records")
