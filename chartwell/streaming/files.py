"""Ingesting stored CSV files as they land, corrected exports replacing earlier ones.

Every micro-batch parses its files, each by its own header, and stores their
records in a folder of its own, which a replay of the batch overwrites. Nothing
else already stored is rewritten: the result is the greatest version of each file, whatever
the order in which the versions arrived. The header record is stored too, so a
correction without any data still replaces the lines of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwell.schemas import BOOK_SOURCE, BOOK_TEXT_FIELDS
from chartwell.session import fresh_dir
from chartwell.sources.csv_files import csv_records
from chartwell.sources.tables import read_batches
from chartwell.streaming.jobs import batch_sink, run_stream

STORED_FILES = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])
BOOK_RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("line_no", T.LongType()),
    *[T.StructField(f, T.StringType()) for f in BOOK_TEXT_FIELDS],
])


def _book_records(files: DataFrame) -> DataFrame:
    records = csv_records(files.where(F.col("source") == BOOK_SOURCE), BOOK_TEXT_FIELDS, "file_name", "version")
    return records.select(F.col("file_name").alias("source_file"), "version", "line_no", *BOOK_TEXT_FIELDS)


def current_book_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data records of every file's greatest version; a version landed twice counts once."""
    records = read_batches(spark, path, BOOK_RECORDS).drop("batch")
    latest = (records.where("line_no = 1").groupBy("source_file").agg(F.max("version").alias("version")))
    return (records.where("line_no > 1").join(latest, ["source_file", "version"])
            .dropDuplicates(["source_file", "line_no"]).drop("version"))


def keep_book_files(spark: SparkSession, files: str, store_root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Ingest what has landed in the folder or pattern ``files`` since the last run; returns the current book lines."""
    stream = (spark.readStream.schema(STORED_FILES).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("maxFileAge", "36500d").parquet(files))
    run_stream(stream, batch_sink(f"{store_root}/records", _book_records), f"{store_root}/_checkpoint", "append")
    return current_book_lines(spark, f"{store_root}/records")


def streaming_book_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the book-list CSV files, kept current as files and their corrections land."""
    return keep_book_files(spark, f"{tables_dir.rstrip('/')}/landed_csv.parque[t]",
                           fresh_dir(spark, "streaming_book_file_ingest"))
