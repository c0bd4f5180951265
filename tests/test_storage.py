"""Writes that must survive stops: versioned tables, raw landing, incremental merges, streams."""

from __future__ import annotations

import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.plans import incremental, quality, refresh, staging, warehouse
from chartwell.schemas import BOOK_SOURCE
from chartwell.sources import raw_zone
from chartwell.sources.csv_files import load_books_csv, load_lookup_csv, read_csv_columns, read_csv_text
from chartwell.sources.tables import read_batches, write_split, write_table
from chartwell.streaming import jobs as streaming
from tests import golden


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="chartwell-test-")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def files_frame(spark, header="Name,Author,User Rating,Reviews,Price,Year,Genre"):
    import datetime
    data = [
        ("bestsellers_2025-01-01_p000_00000.csv", "raw/bestsellers/load_id=2025-01-01/x.csv", "bestsellers",
         "2025-01-01", datetime.datetime(2025, 1, 1), header, False, "LF", 100),
        ("author_nationality_2025-01-01_p000_000.csv", "raw/author_nationality/load_id=2025-01-01/y.csv",
         "author_nationality", "2025-01-01", datetime.datetime(2025, 1, 1), "author,nationality", False, "LF", 50),
    ]
    return spark.createDataFrame(data, "file_name string, file_path string, source string, load_id string, "
                                       "landed_at timestamp_ntz, header string, has_bom boolean, "
                                       "line_ending string, byte_size long")


def refreshed(spark, root, books=golden.BOOKS, lookup=golden.LOOKUP, files=None):
    """Status and rows per asset of one refresh."""
    status = refresh.refresh_warehouse(spark, golden.entries(spark, books), golden.origins(spark, lookup),
                                       files or files_frame(spark), root, "refresh_test").collect()
    return {r.asset: (r.status, r.row_count) for r in status}


def table(spark, name):
    return spark.table(f"refresh_test.{name}")


def test_refresh_builds_every_table_and_reruns_the_same(spark, scratch):
    status = refreshed(spark, scratch)
    assert {s for s, _ in status.values()} == {"built"} and status["stg_bestsellers"] == ("built", 11)
    first = rows(table(spark, "fct_genre_by_year"))
    assert refreshed(spark, scratch) == status
    assert rows(table(spark, "fct_genre_by_year")) == first


def test_refresh_loads_every_line_its_check_accepts(spark, scratch):
    refreshed(spark, scratch, [(*b[:5], "+2019", *b[6:]) if i == 0 else b for i, b in enumerate(golden.BOOKS)])
    assert table(spark, "raw_bestsellers").count() == len(golden.BOOKS)
    assert table(spark, "stg_bestsellers").where("year = 2019").count() == 1


def test_refresh_fails_a_lookup_with_a_wrong_or_missing_header(spark, scratch):
    wrong = F.when(F.col("source") == "author_nationality", "nationality,author").otherwise(F.col("header"))
    for files in (files_frame(spark).withColumn("header", wrong), files_frame(spark).where("source = 'bestsellers'")):
        status = refreshed(spark, scratch, files=files)
        assert status["raw_author_nationality"] == ("failed", None)
        assert status["dim_author_nationality"] == ("blocked", None) and status["dim_authors"][0] == "built"


def test_output_check_asks_the_catalog(spark, scratch):
    staged = staging.stg_bestsellers(golden.entries(spark))
    checks = lambda: {r.table_name: tuple(r)[1:] for r in refresh.check_fact_totals(spark, staged, "check_test").collect()}
    spark.sql("CREATE DATABASE IF NOT EXISTS check_test")
    assert set(checks().values()) == {(False, None, None, 11, False)}
    refresh.build_warehouse(spark, golden.entries(spark), golden.origins(spark), scratch, "check_test")
    assert checks() == {
        "fct_author_appearances": (True, 7, 11, 11, True), "fct_nationality_distribution": (True, 3, 11, 11, True),
        "fct_genre_overall": (True, 2, 11, 11, True), "fct_genre_by_year": (True, 6, 11, 11, True)}


def test_tables_are_profiled_by_name(spark, scratch):
    books = [("T", " A ", "4.5", "1", "2", "2019", None), ("T", "A", "x", None, "2", "19", "")]
    names = refresh.build_warehouse(spark, golden.entries(spark, books), golden.origins(spark, []), scratch, "profile_test")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in refresh.profile_tables(spark, names).collect()}
    assert len(names) == 7 and len(found) == 28
    stg = lambda column: found["profile_test.stg_bestsellers", column]
    assert [stg(c) for c in ("author", "genre", "year", "year_partition_date", "user_rating")] == [
        ("string", 2, 0, 1), ("string", 2, 1, 1), ("bigint", 2, 0, 2), ("date", 2, 0, 2), ("double", 2, 1, 1)]
    assert found["profile_test.dim_author_nationality", "nationality"] == ("string", 1, 0, 1)
    empty = refresh.build_warehouse(spark, golden.entries(spark, []), golden.origins(spark, []), scratch, "profile_test")
    assert {tuple(r)[3:] for r in refresh.profile_tables(spark, empty).collect()} == {(0, 0, 0)}


def test_year_range_prunes_stored_partitions(spark, scratch):
    from chartwell.plans import reports
    refreshed(spark, scratch)
    ranged = reports.in_years(table(spark, "stg_bestsellers"), (2010, 2010))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_partition_date" in plan
    assert ranged.count() == 4


def test_refresh_without_a_year_leaves_no_partition(spark, scratch):
    refreshed(spark, scratch)
    refreshed(spark, scratch, [b for b in golden.BOOKS if b[5] != "2009"])
    assert table(spark, "stg_bestsellers").where("year = 2009").count() == 0
    assert not any("year_partition_date=2009" in f for f in table(spark, "stg_bestsellers").inputFiles())


def test_failed_refresh_keeps_previous_tables(spark, scratch):
    refreshed(spark, scratch)
    before = rows(table(spark, "fct_author_appearances"))
    # A made-up line whose year does not fit the declared type fails the book checks.
    status = refreshed(spark, scratch, golden.BOOKS + [("Odd", "Zed Ray", "4.0", "10", "1", "abc", "Fiction")])
    assert status["raw_bestsellers"] == ("failed", None) and status["fct_author_appearances"] == ("blocked", None)
    assert status["raw_author_nationality"][0] == "built"
    assert rows(table(spark, "fct_author_appearances")) == before


def test_files_cover_ranges_of_authors(spark, scratch):
    """Made-up rows, a third of them by one author, whom the titles spread over several files."""
    books = spark.range(30_000).selectExpr("if(id % 3 = 0, 'hot', 'a' || id % 997) AS author", "'t' || id AS name")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_table(books, f"{scratch}/t", cluster_by=["author"], split_by=["name"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(f"{scratch}/t").groupBy(F.input_file_name().alias("f")).agg(
        F.min("author").alias("low"), F.max("author").alias("high"), F.count("*").alias("n")).orderBy("low", "high").collect()
    assert len(files) > 4 and all(a.high <= b.low for a, b in zip(files, files[1:]))
    assert sum(f.low <= "hot" <= f.high for f in files) > 2 and max(f.n for f in files) < 10_000


def test_split_write_does_not_sort(spark, scratch):
    df = spark.range(100).selectExpr("id", "if(id % 3 = 0, 'a', 'b') AS side")
    write_split(df, f"{scratch}/t", "side")
    assert spark.read.parquet(f"{scratch}/t").groupBy("side").count().orderBy("side").collect() == [("a", 34), ("b", 66)]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if f"{scratch}/t" in p and "InsertIntoHadoopFsRelationCommand" in p]
    assert written and not any("Sort" in p for p in written)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_split_write_holds_no_rows_back(spark, scratch):
    """A task that sorts would spill here after every ten rows."""
    context, limit = spark.sparkContext, "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf, tracker, store = context._jsc.sc().conf(), context.statusTracker(), context._jsc.sc().statusStore()
    conf.set(limit, "10")
    context.setJobGroup(scratch, "split write")
    try:
        write_split(spark.range(0, 100, 1, 1).selectExpr("id", "if(id % 3 = 0, 'a', 'b') AS side"), f"{scratch}/t", "side")
    finally:
        conf.remove(limit)
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    stages = [s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert stages and [store.lastStageAttempt(s).memoryBytesSpilled() for s in stages] == [0] * len(stages)


def test_header_verdicts_reach_the_lines_without_a_shuffle(spark, tables_dir):
    from chartwell.sources import landed

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as if the file list were larger than Spark broadcasts by itself
    try:
        flagged = quality.flag_book_lines(landed.chart_entries(spark, tables_dir), landed.landed_files(spark, tables_dir))
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_raw_landing_replaces_only_the_relanded_batch(spark, scratch):
    first = golden.entries(spark, golden.BOOKS[:6], load_id="2025-01-01")
    second = golden.entries(spark, golden.BOOKS[6:], load_id="2025-01-02")
    raw_zone.land_raw(spark, first.unionByName(second), golden.origins(spark), scratch)
    relanded = golden.entries(spark, golden.BOOKS[:2], load_id="2025-01-01")
    raw_zone.land_source(relanded, scratch, BOOK_SOURCE)
    counts = {r.load_id: r.rows_landed for r in raw_zone.landed_batches(spark, scratch).collect()
              if r.source == BOOK_SOURCE}
    assert counts == {"2025-01-01": 2, "2025-01-02": 5}


def test_raw_landing_needs_a_destination(spark):
    with pytest.raises(ValueError):
        raw_zone.land_raw(spark, golden.entries(spark), golden.origins(spark))


def test_incremental_merge_resumes_without_double_counting(spark, scratch):
    batches = [golden.entries(spark, golden.BOOKS[i:i + 3], load_id=f"2025-01-0{i // 3 + 1}")
               for i in range(0, len(golden.BOOKS), 3)]
    entries = reduce(DataFrame.unionByName, batches)
    merge = lambda **few: incremental.merge_appearances(entries, scratch, **few)
    assert merge(max_batches=2) == ["2025-01-01", "2025-01-02"]
    # What a merge left that stopped before it listed its batches is not read.
    spark.createDataFrame([("Zed Ray", "Odd", 9, 1, 1)], incremental.APPEARANCES).write.parquet(
        f"{scratch}/appearances/merge=stopped")
    assert merge() == ["2025-01-03", "2025-01-04"]
    assert merge() == []
    assert rows(incremental.author_appearances(spark, scratch)) == rows(
        warehouse.fct_author_appearances(staging.stg_bestsellers(entries)))


def test_stream_restart_counts_each_row_once(spark, scratch):
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    books = raw_zone.source_path(raw, BOOK_SOURCE)
    early = golden.entries(spark, golden.BOOKS[:5], load_id="2025-01-01")
    late = golden.entries(spark, golden.BOOKS[5:], load_id="2025-01-02",
                          source_file="bestsellers_2025-01-02_p000_00001.csv")
    raw_zone.land_source(early, raw, BOOK_SOURCE)
    streaming.keep_genre_by_year(spark, books, state)
    streaming.keep_author_appearances(spark, books, f"{state}-authors")
    raw_zone.land_source(late, raw, BOOK_SOURCE)
    for folder, _, names in os.walk(f"{books}/load_id=2025-01-02"):
        for name in names:  # a file that arrives with an old time counts like any other
            os.utime(os.path.join(folder, name), (1e9, 1e9))
    got = streaming.keep_genre_by_year(spark, books, state)
    authors = streaming.keep_author_appearances(spark, books, f"{state}-authors")
    staged = staging.stg_bestsellers(early.unionByName(late))
    want = staged.where(F.col("year").isNotNull()).groupBy("year", "genre").count()
    assert rows(got) == rows(want)
    assert rows(authors) == rows(warehouse.fct_author_appearances(staged))


def test_a_replayed_batch_changes_nothing(spark, scratch):
    frame = lambda *found: spark.createDataFrame(found, "k string, n long")
    sink = streaming.batch_sink(f"{scratch}/changes")
    latest = lambda: {r.k: r.n for r in streaming.latest_rows(spark, f"{scratch}/changes", frame(), ["k"]).collect()}
    assert latest() == {}
    sink(frame(("a", 1), (None, 2)), 0)
    sink(frame(("a", 5)), 1)
    sink(frame(("a", 5)), 1)
    assert latest() == {"a": 5, None: 2}
    sink(frame((None, 7)), 2)
    assert latest() == {"a": 5, None: 7}
    assert read_batches(spark, f"{scratch}/changes", frame().schema).count() == 4


BOOK_CSV = (
    "\ufeffName,Author,User Rating,Reviews,Price,Year,Genre\r\n"
    "\"Salt, Iron\",  Ada Vale ,4.5,300,9,2011,Fiction\r\n"
    "\"The \"\"Long\"\" Road, Again\",Cléo Marsh,4.1,80,0,2010,Non Fiction\r\n"
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_strict_csv_load_keeps_padding_and_quotes(spark, scratch):
    path = _write(scratch, "books.csv", BOOK_CSV)
    got = rows(load_books_csv(spark, path))
    assert got == [("Salt, Iron", "  Ada Vale ", 4.5, 300, 9, 2011, "Fiction"),
                   ('The "Long" Road, Again', "Cléo Marsh", 4.1, 80, 0, 2010, "Non Fiction")]


def test_strict_csv_load_rejects_swapped_headers(spark, scratch):
    path = _write(scratch, "swapped.csv", "Author,Name,User Rating,Reviews,Price,Year,Genre\nA,B,4.1,1,1,2010,Fiction\n")
    with pytest.raises(Exception):
        load_books_csv(spark, path).collect()


def test_lenient_csv_reads_text_by_normalised_header(spark, scratch):
    path = _write(scratch, "books.csv", BOOK_CSV)
    df = read_csv_text(spark, path)
    assert df.columns == ["name", "author", "user_rating", "reviews", "price", "year", "genre"]
    assert sorted(r.author for r in df.collect()) == ["  Ada Vale ", "Cléo Marsh"]


def test_csv_columns_with_a_quoted_line_break(spark, scratch):
    path = _write(scratch, "lookup.csv", 'author,nationality\n"Ada\nVale",Norland\nBo Renn,Norland\n')
    got = rows(read_csv_columns(spark, path, ["author"], multi_line=True))
    assert got == [("Ada\nVale",), ("Bo Renn",)]
    assert load_lookup_csv(spark, path, multi_line=True).count() == 2


def test_landed_csv_lines_keep_line_numbers_and_batch(spark, scratch):
    from chartwell.sources.csv_files import read_landed_lines
    folder = os.path.join(scratch, "load_id=2025-01-02")
    os.makedirs(folder)
    _write(folder, "bestsellers_2025-01-02_p000_00001.csv", BOOK_CSV + "Bare,Bo Renn,,12,,2009,\r\n")
    got = [tuple(r) for r in read_landed_lines(spark, scratch).drop("landed_at").orderBy("line_no").collect()]
    assert got == [
        ("bestsellers_2025-01-02_p000_00001.csv", 2, "2025-01-02", "Salt, Iron", "  Ada Vale ", "4.5", "300", "9",
         "2011", "Fiction"),
        ("bestsellers_2025-01-02_p000_00001.csv", 3, "2025-01-02", 'The "Long" Road, Again', "Cléo Marsh", "4.1",
         "80", "0", "2010", "Non Fiction"),
        ("bestsellers_2025-01-02_p000_00001.csv", 4, "2025-01-02", "Bare", "Bo Renn", None, "12", None, "2009", None),
    ]
