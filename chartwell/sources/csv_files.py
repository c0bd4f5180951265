"""Readers for landed CSV files.

- ``csv_records``: the records of whole files held in a column, each file read
  by its own header.
- ``load_books_csv`` / ``load_lookup_csv``: strict loads with the declared
  types; the header is checked against the declared names and a malformed
  value fails the read, whichever columns are used later.
- ``read_csv_text``: every column as text, headers normalised the way the
  report reads them (stripped, lower-cased, spaces to '_').
- ``read_csv_columns``: named columns as text, addressed by exact header.
- ``read_landed_lines``: landed files as landing-table rows (file, line number,
  batch, landing time, fields as text).

All but ``csv_records`` and ``read_landed_lines`` expect the files of one read
to share a header, and fail if they do not. Quotes are escaped by doubling
(``"The ""Long"" Road, Again"``), as in the landed files. A UTF-8 byte order mark is dropped by the reader. Quoted line
breaks need ``multi_line=True``, which reads each file in one task, so it is
off by default for the large book files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwell.functions import fits_decimal, fits_integer, fits_year, strip_bom, trim_text

# Declared CSV headers and types of the two seeds, in file order.
BOOK_CSV_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Author", T.StringType()),
    T.StructField("User Rating", T.DoubleType()),
    T.StructField("Reviews", T.LongType()),
    T.StructField("Price", T.LongType()),
    T.StructField("Year", T.LongType()),
    T.StructField("Genre", T.StringType()),
])
BOOK_FIELDS = ["name", "author", "user_rating", "reviews", "price", "year", "genre"]

LOOKUP_CSV_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("nationality", T.StringType()),
])


# A record without its line end: text outside quotes, or quoted text, which may hold line breaks. Possessive
# repeats keep the match linear; a quote that is never closed runs to the end of the file.
_RECORD = r'((?:[^"\r\n]++|\r(?!\n)|"[^"]*+(?:"|\z))*+)(?:\r?\n|\z)'

# Padding is data (an author padded with spaces is a different key), so the reader must not strip it.
_CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _parsed(record: Column, width: int) -> Column:
    """One record's fields as text, ``f0`` to ``f<width - 1>``; ``broken`` holds a record with another number of fields."""
    fields = ", ".join(f"f{i} string" for i in range(width))
    # With a line end set and multi-line parsing on, quoted line breaks stay as they are.
    return F.from_csv(record, f"{fields}, broken string", {
        **_CSV_OPTIONS, "columnNameOfCorruptRecord": "broken", "multiLine": "true", "lineSep": "\n"})


def csv_records(files: DataFrame, names: Sequence[str], *keep: str, content: str = "content",
                width: int | None = None) -> DataFrame:
    """``keep, line_no, header_line, record, is_whole`` and ``names``: one row per record of every row of ``files``.

    ``content`` holds a whole UTF-8 file as bytes or text. Records are numbered
    from the header as 1, which is returned too; blank lines are skipped, and a
    file without any text has an empty header. ``names`` are the fields as text,
    found by the file's own header, whatever its case and white space; empty
    fields are null, and so are names that the header lacks. Only the first
    ``width`` fields are read (by default as many as there are names), and
    ``is_whole`` tells whether the record has exactly that many.
    """
    width = width or len(names)
    # Parsing costs far more than moving the files, so files that few tasks would read are spread over all cores.
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        files = files.repartition(cores)
    text = F.coalesce(strip_bom(F.col(content).cast("string")), F.lit(""))
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: r != "")
    split = files.select(*keep, records.alias("__records")).withColumn(
        "__records", F.when(F.size("__records") > 0, F.col("__records")).otherwise(F.array(F.lit(""))))
    # The header is looked up once per file, not once per record.
    headed = split.withColumn("__header", _parsed(F.get("__records", F.lit(0)), width))
    bare = lambda name: F.lower(F.regexp_replace(name, r"(?U)[\s_]", ""))
    header = F.array(*[bare(F.col(f"__header.f{i}")) for i in range(width)])
    places = F.array(*[F.array_position(header, bare(F.lit(n))).cast("int") - 1 for n in names])
    placed = headed.select(*keep, "__records", F.get("__records", F.lit(0)).alias("header_line"), places.alias("__places"))
    rows = placed.select(*keep, "header_line", "__places", F.posexplode("__records").alias("__at", "record"))
    parsed = rows.withColumn("__f", _parsed(F.col("record"), width))
    fields = F.array(*[f"__f.f{i}" for i in range(width)])
    named = [F.when(F.get("__places", F.lit(k)) >= 0, F.get(fields, F.get("__places", F.lit(k)))).alias(n)
             for k, n in enumerate(names)]
    return parsed.select(*keep, (F.col("__at") + 1).cast("long").alias("line_no"), "header_line", "record",
                         F.col("__f.broken").isNull().alias("is_whole"), *named)


def _reader(spark: SparkSession, multi_line: bool):
    return spark.read.options(**_CSV_OPTIONS).option("header", True).option("multiLine", multi_line)


def _same_header(spark: SparkSession, path: str | Sequence[str], multi_line: bool, names: Sequence[str]) -> DataFrame:
    """Every column as text; fails on a file whose header is not ``names``."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (_reader(spark, multi_line).schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("columnPruning", False).csv(path))


def load_books_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Strict typed load of book-list CSV files; columns renamed to snake case.

    The header must name the declared columns in order, and every value must
    fit its declared type, or the read fails, even if only other columns are used.
    """
    text = _same_header(spark, path, multi_line, BOOK_CSV_SCHEMA.names).toDF(*BOOK_FIELDS)
    fits = fits_decimal("user_rating") & fits_integer("reviews") & fits_integer("price") & fits_year("year")
    problem = F.concat(F.lit("a value does not fit its declared type: "), F.to_json(F.struct(*BOOK_FIELDS)))
    checked = text.where(F.when(fits, True).otherwise(F.raise_error(problem).cast("boolean")))
    return checked.select(*[F.col(c).cast(f.dataType).alias(c) for c, f in zip(BOOK_FIELDS, BOOK_CSV_SCHEMA)])


def load_lookup_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Strict load of lookup CSV files (both columns text, header checked)."""
    return _same_header(spark, path, multi_line, LOOKUP_CSV_SCHEMA.names)


def normalized_names(names: Sequence[str]) -> list[str]:
    """Header names as the report reads them; two names that normalise alike are an error."""
    out = [n.strip().lower().replace(" ", "_") for n in names]
    if len(set(out)) != len(out):
        raise ValueError(f"header names collide after normalisation: {list(names)}")
    return out


def _header(spark: SparkSession, path: str | Sequence[str], multi_line: bool) -> list[str]:
    return _reader(spark, multi_line).csv(path).columns


def read_csv_text(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Every column as text, with normalised header names; no inference pass."""
    names = _header(spark, path, multi_line)
    return _same_header(spark, path, multi_line, names).toDF(*normalized_names(names))


def read_csv_columns(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                     multi_line: bool = False, trim: bool = False) -> DataFrame:
    """Named columns as text, addressed by their exact header; optionally trimmed."""
    names = _header(spark, path, multi_line)
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"columns not in the header: {missing}")
    df = _same_header(spark, path, multi_line, names)
    return df.select(*[(trim_text(F.col(f"`{c}`")) if trim else F.col(f"`{c}`")).alias(c) for c in columns])


def read_landed_lines(spark: SparkSession, path: str | Sequence[str],
                      fields: Sequence[str] = tuple(BOOK_FIELDS)) -> DataFrame:
    """Landed CSV files as landing-table rows: file, line number, batch, landing time and text fields.

    Each file is read whole by one task (a file is the unit that landed, and must
    stay below 2 GB) and by its own header. ``line_no`` counts from the header as
    line 1. ``load_id`` comes from a ``load_id=<batch>`` folder in the path when
    there is one.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_path").alias("__path"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), "value"))
    records = csv_records(files, fields, "source_file", "__path", "landed_at", content="value").where("line_no > 1")
    load = F.nullif(F.regexp_extract("__path", "load_id=([^/]+)", 1), F.lit(""))
    return records.select("source_file", "line_no", load.alias("load_id"), "landed_at", *fields)
