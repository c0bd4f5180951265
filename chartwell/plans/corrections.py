"""Loading stored CSV files with declared types, and restating facts after corrected exports.

A file may be exported again with corrections, as a higher version of the same
file name. Both jobs parse the files by Spark's CSV parser, record by record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartwell.plans import staging
from chartwell.plans.quality import reject_reason
from chartwell.plans.refresh import FACT_TABLES, write_models
from chartwell.schemas import (
    BOOK_HEADER,
    BOOK_SOURCE,
    BOOK_TEXT_FIELDS,
    LOOKUP_HEADER,
    LOOKUP_SOURCE,
    RAW_AUTHOR_NATIONALITY,
    RAW_BESTSELLERS,
)
from chartwell.sources.csv_files import csv_records
from chartwell.sources.tables import read_written, write_split, write_table


def latest_versions(files: DataFrame, source: str) -> DataFrame:
    """The greatest version of every file of ``source``."""
    own = files.where(F.col("source") == source)
    chosen = own.groupBy("file_name").agg(F.max("version").alias("version"))
    return own.join(chosen, ["file_name", "version"], "left_semi")


def load_seeds(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Load the latest book and lookup files into ``books`` and ``lookup`` beneath ``root``; returns both.

    Each table holds every data record as ``source_file, line_no``, its typed
    fields and ``reason``. A record that the load rejects has a reason, its text in
    ``record`` and null fields. Reasons are 'header' (not exactly the declared
    one), 'fields' (another number of fields) or the first column whose value does
    not fit. One pass over the files writes both sides, partitioned by ``outcome``.
    """
    spark = files.sparkSession

    def load(name: str, source: str, header: str, schema: StructType) -> DataFrame:
        records = csv_records(latest_versions(files, source), schema.names, "file_name").where("line_no > 1")
        reason = F.when(F.col("header_line") != header, "header").when(~F.col("is_whole"), "fields")
        if source == BOOK_SOURCE:
            reason = F.coalesce(reason, reject_reason(F.lit(True)))
        flagged, accepted = records.withColumn("reason", reason), F.col("reason").isNull()
        rows = flagged.select(F.col("file_name").alias("source_file"), "line_no",
                              *[F.when(accepted, F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema],
                              "reason", F.when(~accepted, F.col("record")).alias("record"),
                              F.when(accepted, "accepted").otherwise("rejected").alias("outcome"))
        path = f"{root}/{name}"
        write_split(rows, path, "outcome")
        return read_written(spark, path, rows.schema)

    return (load("books", BOOK_SOURCE, BOOK_HEADER, RAW_BESTSELLERS),
            load("lookup", LOOKUP_SOURCE, LOOKUP_HEADER, RAW_AUTHOR_NATIONALITY))


#: What each fact table counts by.
LABELS = {"fct_author_appearances": "author", "fct_nationality_distribution": "nationality",
          "fct_genre_overall": "genre", "fct_genre_by_year": "genre"}


def restate_facts(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Write the facts of the first and the corrected exports, and list every count in which they differ.

    Each file version is parsed once, though most are both the first and the
    latest. The lookup is joined by the author as it stands in the file, as in the
    warehouse. The corrected tables lie beneath ``root/latest``. Restating again,
    without new corrections, gives the same tables.
    """
    versions = files.groupBy("source", "file_name").agg(F.min("version").alias("least"), F.max("version").alias("greatest"))
    flagged = (files.join(versions, ["source", "file_name"])
               .withColumn("first", F.col("version") == F.col("least")).withColumn("latest", F.col("version") == F.col("greatest"))
               .where("first OR latest"))

    def records(source: str, fields: list[str]) -> DataFrame:
        return csv_records(flagged.where(F.col("source") == source), fields, "first", "latest").where("line_no > 1")

    write_table(staging.stg_bestsellers(records(BOOK_SOURCE, BOOK_TEXT_FIELDS), "first", "latest"), f"{root}/staged")
    write_table(records(LOOKUP_SOURCE, RAW_AUTHOR_NATIONALITY.names), f"{root}/lookup")
    staged, lookup = read_written(spark, f"{root}/staged"), read_written(spark, f"{root}/lookup")
    facts = {}
    for edition_name in ("first", "latest"):
        own, names = staged.where(edition_name), staging.raw_lookup(lookup.where(edition_name))
        written = write_models(own, names, f"{root}/{edition_name}", FACT_TABLES)
        facts[edition_name] = {name: read_written(spark, path) for name, (path, _) in written.items()}

    changes = []
    for name in FACT_TABLES:
        label, measure = LABELS[name], "bestseller_appearances" if name == "fct_author_appearances" else "bestseller_rows"
        year = (F.col("year") if name == "fct_genre_by_year" else F.lit(None)).cast("long").alias("year")
        first, latest = (facts[e][name].select(year, F.col(label).alias("label"), F.col(measure).alias(f"{e}_rows"))
                         for e in ("first", "latest"))
        changes.append(first.unionByName(latest, allowMissingColumns=True).groupBy("year", "label").agg(
            F.coalesce(F.sum("first_rows"), F.lit(0)).alias("first_rows"),
            F.coalesce(F.sum("latest_rows"), F.lit(0)).alias("latest_rows"))
            .where("first_rows != latest_rows").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, changes)
