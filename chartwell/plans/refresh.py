"""The daily full rebuild of the warehouse and the report's metric bundle.

``refresh_warehouse`` loads both landed sources with their declared types, and
rebuilds staging, two dimensions and four facts in dependency order. Each source
is read once: the violations of its checks are counted while it is written. A
failed check blocks every table that depends on it. New versions go to new
folders, and their names are published only after all of them were written, so
blocked and failed tables keep their previous version.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwell.functions import strip_bom
from chartwell.plans import quality, reports, staging, warehouse
from chartwell.schemas import BOOK_HEADER, BOOK_SOURCE, LOOKUP_HEADER, LOOKUP_SOURCE, STG_BESTSELLERS
from chartwell.sources.tables import new_version, publish_table, read_written, write_table

NAMESPACE = "analytics"

ASSETS = [
    "raw_bestsellers", "raw_author_nationality", "stg_bestsellers", "dim_authors",
    "dim_author_nationality", "fct_author_appearances", "fct_nationality_distribution",
    "fct_genre_overall", "fct_genre_by_year",
]

# What each asset reads; an asset is blocked when any input failed or was blocked.
DEPENDS = {
    "raw_bestsellers": [],
    "raw_author_nationality": [],
    "stg_bestsellers": ["raw_bestsellers"],
    "dim_authors": ["stg_bestsellers"],
    "dim_author_nationality": ["dim_authors", "raw_author_nationality"],
    "fct_author_appearances": ["stg_bestsellers"],
    "fct_nationality_distribution": ["stg_bestsellers", "dim_author_nationality"],
    "fct_genre_overall": ["stg_bestsellers"],
    "fct_genre_by_year": ["stg_bestsellers"],
}

# Declared table layouts: (partition columns, clustering columns).
LAYOUT = {
    "raw_bestsellers": ([], []),
    "raw_author_nationality": ([], []),
    "stg_bestsellers": (["year_partition_date"], ["genre", "author"]),
    "dim_authors": ([], ["author"]),
    "dim_author_nationality": ([], ["nationality", "author"]),
    "fct_author_appearances": ([], ["author"]),
    "fct_nationality_distribution": ([], ["nationality"]),
    "fct_genre_overall": ([], ["genre"]),
    "fct_genre_by_year": (["year_partition_date"], ["genre"]),
}

STATUS_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def wrong_headers(files: DataFrame, source: str, expected: str) -> int:
    """Landed files of ``source`` whose header is not the declared one."""
    return files.where((F.col("source") == source) & ~F.coalesce(strip_bom("header") == expected, F.lit(False))).count()


def load_books(entries: DataFrame, files: DataFrame, path: str) -> tuple[int, int]:
    """Write the typed book lines to ``path``; returns the lines that break a check, and the lines written.

    A line breaks a check if its file has no or another header than the declared
    one, a value does not fit its type, or its title or author is null.
    """
    seen = Observation()
    flagged = quality.flag_book_lines(entries, files, signed_year=True)
    broken = F.col("reason").isNotNull() | F.col("name").isNull() | F.col("author").isNull()
    written = write_table(quality.typed_books(flagged.observe(seen, F.count_if(broken).alias("broken"))), path)
    return seen.get["broken"], written


def load_lookup(origins: DataFrame, files: DataFrame, path: str) -> tuple[int, int]:
    """Write the lookup lines to ``path``; returns the lines and keys that break a check, and the lines written.

    A line breaks a check if its file has no or another header than the declared
    one or its author is null, and a non-null author if it stands on several lines.
    """
    seen = Observation()
    flagged = quality.flag_lookup_lines(origins, files)
    broken = ~F.col("header_ok") | F.col("author").isNull()
    written = write_table(quality.typed_lookup(flagged.observe(seen, F.count_if(broken).alias("broken"))), path)
    stored = read_written(origins.sparkSession, path)
    repeated = stored.where("author IS NOT NULL").groupBy("author").agg(F.count("*").alias("n")).where("n > 1").count()
    return seen.get["broken"] + repeated, written


def write_all(root: str, frames: dict[str, DataFrame], parallel: int = 4) -> dict[str, tuple[str, int]]:
    """Write independent tables at once, each to a new folder; returns folder and rows by name.

    Each write is a Spark job of its own; submitting a few together lets small
    ones share the cluster.
    """
    def one(name: str) -> tuple[str, tuple[str, int]]:
        path = new_version(root, name)
        return name, (path, write_table(frames[name], path, *LAYOUT.get(name, ((), ()))))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return dict(pool.map(one, frames))


def write_models(staged: DataFrame, lookup: DataFrame | None, root: str,
                 tables: Sequence[str] = ASSETS) -> dict[str, tuple[str, int]]:
    """Write those of ``tables`` that are built from stored staging, the ones that need a ``lookup`` only if there is one."""
    frames = {
        "dim_authors": warehouse.dim_authors(staged),
        "fct_author_appearances": warehouse.fct_author_appearances(staged),
        "fct_genre_overall": warehouse.fct_genre_overall(staged),
        "fct_genre_by_year": warehouse.fct_genre_by_year(staged),
    }
    if lookup is not None:
        frames["dim_author_nationality"] = warehouse.dim_author_nationality(staged, lookup)
        frames["fct_nationality_distribution"] = warehouse.fct_nationality_distribution(staged, lookup)
    return write_all(root, {name: frame for name, frame in frames.items() if name in tables})


def publish_all(spark: SparkSession, written: dict[str, tuple[str, int]], namespace: str) -> None:
    for name, (path, _) in written.items():
        publish_table(spark, f"{namespace}.{name}", path, read_written(spark, path).columns)


def refresh_warehouse(spark: SparkSession, entries: DataFrame, origins: DataFrame, files: DataFrame, root: str,
                      namespace: str = NAMESPACE) -> DataFrame:
    """Rebuild the tables beneath ``root`` and publish them in ``namespace``; one status row per asset.

    status is 'built', 'failed' or 'blocked'; row_count is the rows written when
    built. Staging is built from the stored typed lines.
    """
    paths = {name: new_version(root, name) for name in ASSETS[:3]}
    broken_books, books = load_books(entries, files, paths["raw_bestsellers"])
    broken_lookup, lookup_lines = load_lookup(origins, files, paths["raw_author_nationality"])
    written: dict[str, tuple[str, int]] = {}
    if not broken_books and not wrong_headers(files, BOOK_SOURCE, BOOK_HEADER):
        written["raw_bestsellers"] = paths["raw_bestsellers"], books
    if not broken_lookup and not wrong_headers(files, LOOKUP_SOURCE, LOOKUP_HEADER):
        written["raw_author_nationality"] = paths["raw_author_nationality"], lookup_lines
    if "raw_bestsellers" in written:
        typed = read_written(spark, paths["raw_bestsellers"])
        staged_rows = write_table(staging.stage_typed(typed), paths["stg_bestsellers"], *LAYOUT["stg_bestsellers"], ["name"])
        written["stg_bestsellers"] = paths["stg_bestsellers"], staged_rows
        staged = read_written(spark, paths["stg_bestsellers"], STG_BESTSELLERS)
        lookup = (staging.raw_lookup(read_written(spark, paths["raw_author_nationality"]))
                  if "raw_author_nationality" in written else None)
        written |= write_models(staged, lookup, root)
    publish_all(spark, written, namespace)
    status = {a: "built" if a in written else "blocked" if DEPENDS[a] else "failed" for a in ASSETS}
    return spark.createDataFrame([(a, status[a], written[a][1] if a in written else None) for a in ASSETS], STATUS_SCHEMA)


def build_warehouse(spark: SparkSession, entries: DataFrame, origins: DataFrame, root: str,
                    namespace: str = NAMESPACE, tables: Sequence[str] = ASSETS) -> list[str]:
    """Write staging and those of ``tables`` built from it, whatever the source checks say; returns their qualified names.

    Every model reads the tables it needs by name.
    """
    path = new_version(root, "stg_bestsellers")
    rows = write_table(staging.stg_bestsellers(entries), path, *LAYOUT["stg_bestsellers"], ["name"])
    publish_all(spark, {"stg_bestsellers": (path, rows)}, namespace)
    written = write_models(spark.table(f"{namespace}.stg_bestsellers"), staging.raw_lookup(origins), root, tables)
    publish_all(spark, written, namespace)
    return [f"{namespace}.{name}" for name in ASSETS if name == "stg_bestsellers" or name in written]


def profile_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Per column of the named tables: its type, and the table's rows, the column's nulls and distinct values."""
    profiles = []
    for name in names:
        table = spark.table(name)
        counts = table.agg(F.count("*").alias("rows"), *[f(c).alias(f"{k}_{i}") for i, c in enumerate(table.columns)
                                                         for k, f in (("filled", F.count), ("distinct", F.count_distinct))])
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                            F.lit(field.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"),
                            (F.col("rows") - F.col(f"filled_{i}")).alias("null_count"),
                            F.col(f"distinct_{i}").alias("distinct_count")) for i, field in enumerate(table.schema)]
        profiles.append(counts.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, profiles)


REPORT_FRAMES = ["books", "author_appearances", "nationality_distribution", "genre_overall",
                 "genre_by_year", "dominant_genre_by_year"]


def build_report_metrics(spark: SparkSession, entries: DataFrame, origins: DataFrame, root: str) -> DataFrame:
    """Write the report's six unfiltered frames as tables beneath ``root``; one row count per frame.

    The book lines are parsed once, into the first frame. One aggregate over it
    gives the rows per author and title and those per year and genre, from which
    the other frames follow.
    """
    path = new_version(root, "books")
    n_books = write_table(staging.clean_books(entries), path)
    counts = reports.report_counts(read_written(spark, path)).checkpoint(eager=True)
    written = write_all(root, reports.frames_from_counts(counts, staging.clean_lookup(origins)))
    sizes = {"books": n_books} | {name: rows for name, (_, rows) in written.items()}
    schema = T.StructType([T.StructField("frame", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(n, sizes[n]) for n in REPORT_FRAMES], schema)


FACT_TABLES = ["fct_author_appearances", "fct_nationality_distribution", "fct_genre_overall", "fct_genre_by_year"]


def check_fact_totals(spark: SparkSession, staged: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Each published fact table's rows and appearances beside those of the ``staged`` rows it came from.

    The session catalog tells whether a table exists. A table passes when it does
    and holds rows. Differing totals are shown, not failed: an author with several
    lookup lines counts under each nationality.
    """
    expected = staged.agg(F.count("*").alias("all_rows"), F.count("year").alias("dated_rows"))  # one row
    checks = []
    for name in FACT_TABLES:
        present = spark.catalog.tableExists(f"{namespace}.{name}")
        if present:
            measure = "bestseller_appearances" if name == "fct_author_appearances" else "bestseller_rows"
            found = spark.table(f"{namespace}.{name}").agg(
                F.count("*").alias("row_count"), F.coalesce(F.sum(measure), F.lit(0)).alias("appearances"))
        else:
            found = expected.select(F.lit(None).cast("long").alias("row_count"), F.lit(None).cast("long").alias("appearances"))
        checks.append(found.join(F.broadcast(expected)).select(
            F.lit(name).alias("table_name"), F.lit(present).alias("present"), "row_count", "appearances",
            F.col("dated_rows" if name == "fct_genre_by_year" else "all_rows").alias("expected_appearances"),
            (F.coalesce("row_count", F.lit(0)) > 0).alias("passed")))
    return reduce(DataFrame.unionByName, checks)
