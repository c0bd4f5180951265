"""Structured Streaming jobs that keep facts current as book files land.

Book lines arrive as Parquet files, in the table of landed lines or in the raw
zone. Each job reads them in place as a file stream and checkpoints its progress,
so after a stop it resumes where it left off. Every micro-batch stores its output
in a folder of its own. A batch that Spark replays after a failure overwrites
that folder, so each row counts exactly once.

Aggregations that Spark keeps in its state store (counts, least landing time) run
in update mode: a micro-batch stores the keys it changed, and the result is the
latest row per key. Distinct titles per author are not a streaming aggregate: the
(author, title) pairs seen so far live in the state store through
``dropDuplicates``, each micro-batch stores how many titles were new, and the
facts are sums over these.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwell.functions import fits_decimal, fits_integer, fits_year, trim_text
from chartwell.jobs.reference_sql import STAGED_CTE, trim_sql
from chartwell.plans import staging
from chartwell.plans.audit import lookup_rows
from chartwell.plans.quality import file_header_ok
from chartwell.schemas import BOOK_HEADER, BOOK_SOURCE, CHART_ENTRIES
from chartwell.session import fresh_dir
from chartwell.sources import landed
from chartwell.sources.tables import BATCH, read_batches, write_batch


def book_stream(spark: SparkSession, books: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed book lines as a stream over the Parquet files in the folder or pattern ``books``, oldest first.

    ``max_files_per_trigger`` bounds each micro-batch, so catching up after a
    long stop proceeds in steps of bounded size. Files count however old their
    time is: a late one would otherwise be skipped silently.
    """
    return (spark.readStream.schema(CHART_ENTRIES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "36500d")
            .parquet(books))


def batch_sink(path: str, summarize: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that stores ``summarize(batch)`` in the table at ``path``."""
    return lambda batch, batch_id: write_batch(summarize(batch), path, batch_id)


def latest_rows(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest stored row of every key; ``updates`` gives the columns. A null key is a key like any other."""
    values = [c for c in updates.columns if c not in keys]
    latest = read_batches(spark, path, updates.schema).groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("__v"))
    return latest.select(*keys, "__v.*").select(*updates.columns)


def start_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                 output_mode: str = "update"):
    """Start processing everything that has landed (``availableNow`` trigger); returns the query."""
    return (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Process everything that has landed, then stop."""
    start_stream(stream, sink, checkpoint, output_mode).awaitTermination()


def _keep_latest(spark: SparkSession, updates: DataFrame, keys: Sequence[str], store_root: str) -> DataFrame:
    run_stream(updates, batch_sink(f"{store_root}/changes"), f"{store_root}/_checkpoint")
    return latest_rows(spark, f"{store_root}/changes", updates, keys)


def genre_by_year_updates(books: DataFrame) -> DataFrame:
    """Running staged rows per (year, genre), rows with a year only."""
    staged = staging.staged_core(books)
    return staged.where(F.col("year").isNotNull()).groupBy("year", "genre").agg(
        F.count(F.lit(1)).alias("bestseller_rows"))


def keep_genre_by_year(spark: SparkSession, books: str, store_root: str) -> DataFrame:
    """Staged rows per list year and genre, over all files that have landed in ``books``."""
    return _keep_latest(spark, genre_by_year_updates(book_stream(spark, books)), ["year", "genre"], store_root)


APPEARANCE_DELTA_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("first_year", T.LongType()),
    T.StructField("last_year", T.LongType()),
])
TITLE_DELTA_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("new_titles", T.LongType()),
])


def _appearance_deltas(batch: DataFrame) -> DataFrame:
    return batch.groupBy("author").agg(
        F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def _title_deltas(batch: DataFrame) -> DataFrame:
    return batch.groupBy("author").agg(F.count(F.lit(1)).alias("new_titles"))


def keep_author_appearances(spark: SparkSession, books: str, store_root: str) -> DataFrame:
    """Per-author appearances, distinct titles and year span, kept by two streams.

    One stream stores, per micro-batch, each author's rows and year span.
    The other keeps the (author, title) pairs seen so far in Spark's state
    store (``dropDuplicates``) and stores, per micro-batch, how many titles
    each author charted for the first time. Both run at once and cost what
    their micro-batches hold; the facts are the sums over the stored rows.
    """
    rows = staging.staged_core(book_stream(spark, books)).select("author", "name", "year")
    firsts = rows.where(F.col("name").isNotNull()).dropDuplicates(["author", "name"])
    queries = [
        start_stream(rows, batch_sink(f"{store_root}/appearances", _appearance_deltas),
                     f"{store_root}/_checkpoint_rows", "append"),
        start_stream(firsts, batch_sink(f"{store_root}/titles", _title_deltas),
                     f"{store_root}/_checkpoint_titles", "append"),
    ]
    for query in queries:
        query.awaitTermination()
    return author_facts(spark, store_root)


def author_facts(spark: SparkSession, store_root: str) -> DataFrame:
    """Current per-author facts from the stored batches."""
    appearances = (read_batches(spark, f"{store_root}/appearances", APPEARANCE_DELTA_SCHEMA).groupBy("author")
                   .agg(F.sum("rows").alias("bestseller_appearances"), F.min("first_year").alias("first_year"),
                        F.max("last_year").alias("last_year")))
    titles = (read_batches(spark, f"{store_root}/titles", TITLE_DELTA_SCHEMA).groupBy("author")
              .agg(F.sum("new_titles").alias("distinct_books")))
    return appearances.join(titles, "author", "left").select(
        "author", "bestseller_appearances", F.coalesce("distinct_books", F.lit(0)).cast("long").alias("distinct_books"),
        "first_year", "last_year")


def first_landings(books: DataFrame) -> DataFrame:
    """Running first landing time of every charting author.

    Rows are aggregated before anything is joined, so an author with a large
    share of all rows costs one row per task.
    """
    authors = books.select(trim_text("author").alias("author"), "landed_at").where("author != ''")
    return authors.groupBy("author").agg(F.min("landed_at").alias("first_landed_at"))


def keep_missing_authors(spark: SparkSession, books: str, origins: DataFrame, store_root: str) -> DataFrame:
    """Charting authors without a lookup line, by the lookup as it is now."""
    landed_first = _keep_latest(spark, first_landings(book_stream(spark, books)), ["author"], store_root)
    known = lookup_rows(origins).select("author").distinct()
    return landed_first.join(known, "author", "left_anti")


def file_counts(books: DataFrame) -> DataFrame:
    """Running rows, and rows with a value that does not fit its declared type, per landed file."""
    fits = fits_decimal("user_rating") & fits_integer("reviews") & fits_integer("price") & fits_year("year")
    return books.groupBy("load_id", "source_file").agg(F.count("*").alias("rows"), F.count_if(~fits).alias("misfits"))


def keep_load_monitor(spark: SparkSession, books: str, files: DataFrame, store_root: str) -> DataFrame:
    """Book rows and strictly rejected rows per landing batch; a file with a wrong header is rejected whole."""
    counted = (_keep_latest(spark, file_counts(book_stream(spark, books)), ["load_id", "source_file"], store_root)
               .join(file_header_ok(files, BOOK_SOURCE, BOOK_HEADER), "source_file", "left"))
    rejected = F.when(F.col("header_ok"), F.col("misfits")).otherwise(F.col("rows"))
    return counted.groupBy("load_id").agg(F.sum("rows").alias("book_rows"), F.sum(rejected).alias("rejected_rows"))


def _landed(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str]:
    """The landed book lines, read in place, and a new folder for the job's state.

    A file stream takes folders or patterns; the pattern matches the table
    whether it is one file or a folder of files.
    """
    return f"{tables_dir.rstrip('/')}/chart_entries.parque[t]", fresh_dir(spark, label)


def streaming_genre_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year genre counts kept current as book files land."""
    books, state = _landed(spark, tables_dir, "streaming_genre_by_year")
    return keep_genre_by_year(spark, books, state)


def streaming_author_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author appearances, distinct titles and year span kept current as files land."""
    books, state = _landed(spark, tables_dir, "streaming_author_appearances")
    return keep_author_appearances(spark, books, state)


def streaming_missing_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charting authors without a lookup line, flagged as files land."""
    books, state = _landed(spark, tables_dir, "streaming_missing_authors")
    return keep_missing_authors(spark, books, landed.author_origins(spark, tables_dir), state)


def streaming_load_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running book and rejected rows per landing batch."""
    books, state = _landed(spark, tables_dir, "streaming_load_monitor")
    return keep_load_monitor(spark, books, landed.landed_files(spark, tables_dir), state)


STREAMING_GENRE_BY_YEAR_SQL = f"""WITH {STAGED_CTE}
SELECT year, genre, count(*) AS bestseller_rows FROM staged WHERE year IS NOT NULL GROUP BY year, genre"""

STREAMING_AUTHOR_APPEARANCES_SQL = f"""WITH {STAGED_CTE}
SELECT author, count(*) AS bestseller_appearances, count(DISTINCT name) AS distinct_books,
       min(year) AS first_year, max(year) AS last_year
FROM staged GROUP BY author"""

STREAMING_MISSING_AUTHORS_SQL = f"""WITH books AS (
    SELECT {trim_sql('author')} AS author, landed_at FROM chart_entries
    WHERE author IS NOT NULL AND {trim_sql('author')} <> ''
),
known AS (SELECT DISTINCT {trim_sql('author')} AS author FROM author_origins WHERE author IS NOT NULL)
SELECT author, min(landed_at) AS first_landed_at FROM books
WHERE author NOT IN (SELECT author FROM known WHERE author IS NOT NULL)
GROUP BY author"""

STREAMING_LOAD_MONITOR_SQL = """WITH hdr AS (
    SELECT file_name, (CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END)
               = 'Name,Author,User Rating,Reviews,Price,Year,Genre' AS ok
    FROM landed_files WHERE source = 'bestsellers'
)
SELECT e.load_id, count(*) AS book_rows,
       count(*) FILTER (WHERE NOT coalesce(h.ok, false)
           OR (user_rating IS NOT NULL AND NOT regexp_full_match(user_rating, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
           OR (reviews IS NOT NULL AND NOT regexp_full_match(reviews, '[+-]?[0-9]+'))
           OR (price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?[0-9]+'))
           OR (year IS NOT NULL AND NOT (regexp_full_match(year, '[0-9]+')
               AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999))) AS rejected_rows
FROM chart_entries e LEFT JOIN hdr h ON h.file_name = e.source_file
GROUP BY e.load_id"""
