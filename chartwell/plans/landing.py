"""Landing-zone bookkeeping: batches, files, repeats and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwell.functions import fits_decimal, fits_integer, fits_year, staged_year
from chartwell.plans.quality import file_header_ok
from chartwell.schemas import BOOK_HEADER, BOOK_SOURCE, LOOKUP_SOURCE


def duplicate_lines(entries: DataFrame) -> DataFrame:
    """Book lines (file and line number) landed more than once, with their copy count."""
    return (entries.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_arrivals(entries: DataFrame) -> DataFrame:
    """Per landing batch: rows, and rows listing a year older than earlier batches already reached.

    Rows are first reduced to counts per (batch, list year). The high mark of
    a batch is the running maximum year of all earlier batches; that running
    window sees one row per batch (one per landing day).
    """
    per_year = (entries.select("load_id", staged_year("year").alias("year"))
                .groupBy("load_id", "year").agg(F.count(F.lit(1)).alias("n")))
    per_batch = per_year.groupBy("load_id").agg(F.sum("n").cast("long").alias("rows"),
                                                F.max("year").alias("__max"))
    earlier = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.withColumn("high_mark", F.max("__max").over(earlier))
    late = (per_year.join(marks.select("load_id", "high_mark"), "load_id")
            .where(F.col("year") < F.col("high_mark"))
            .groupBy("load_id").agg(F.sum("n").cast("long").alias("late_rows")))
    return (marks.join(late, "load_id", "left")
            .select("load_id", "rows", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
                    F.col("high_mark").cast("long").alias("high_mark")))


def rejected_counts_by_file(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Per (batch, file): book rows and rows the strict typed load rejects.

    Field checks are counted per file before the header verdict is joined, so
    the join sees one row per file rather than one per line.
    """
    bad_field = ~(fits_decimal("user_rating") & fits_integer("reviews") & fits_integer("price")
                  & fits_year("year"))
    per_file = entries.groupBy("load_id", "source_file").agg(
        F.count(F.lit(1)).alias("book_rows"),
        F.count_if(bad_field).alias("bad_rows"))
    headers = file_header_ok(files, BOOK_SOURCE, BOOK_HEADER)
    return (per_file.join(headers, "source_file", "left")
            .select("load_id", "source_file", "book_rows",
                    F.when(F.coalesce("header_ok", F.lit(False)), F.col("bad_rows"))
                    .otherwise(F.col("book_rows")).alias("rejected_rows")))


def load_batch_summary(entries: DataFrame, origins: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing batch: files by source, book and lookup rows, and rejected book rows."""
    batches = files.groupBy("load_id").agg(
        F.count_if(F.col("source") == BOOK_SOURCE).cast("long").alias("book_files"),
        F.count_if(F.col("source") == LOOKUP_SOURCE).cast("long").alias("lookup_files"))
    books = rejected_counts_by_file(entries, files).groupBy("load_id").agg(
        F.sum("book_rows").cast("long").alias("book_rows"),
        F.sum("rejected_rows").cast("long").alias("rejected_rows"))
    lookups = origins.groupBy("load_id").agg(F.count(F.lit(1)).alias("lookup_rows"))
    zero = F.lit(0).cast("long")
    return (batches.join(books, "load_id", "left").join(lookups, "load_id", "left")
            .select("load_id", "book_files", "lookup_files",
                    F.coalesce("book_rows", zero).alias("book_rows"),
                    F.coalesce("lookup_rows", zero).alias("lookup_rows"),
                    F.coalesce("rejected_rows", zero).alias("rejected_rows")))


def source_manifest(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Expected and landed files with ``planned`` and ``present`` flags (a full outer join)."""
    planned = plan.select("file_name", F.col("source").alias("__ps"), F.col("load_id").alias("__pl"),
                          F.lit(True).alias("planned"))
    present = files.select("file_name", F.col("source").alias("__fs"), F.col("load_id").alias("__fl"),
                           F.lit(True).alias("present"))
    both = planned.join(present, "file_name", "full")
    return both.select("file_name",
                       F.when(F.col("planned").isNotNull(), F.col("__ps")).otherwise(F.col("__fs")).alias("source"),
                       F.when(F.col("planned").isNotNull(), F.col("__pl")).otherwise(F.col("__fl")).alias("load_id"),
                       F.coalesce("planned", F.lit(False)).alias("planned"),
                       F.coalesce("present", F.lit(False)).alias("present"))
