"""Stored CSV files: parsing by their own header, ingesting corrections and comparing with landed lines."""

from __future__ import annotations

import csv
import io
import random

import pytest

from chartwell.plans import incremental, insights, reports, stored_files
from chartwell.sources.csv_files import csv_records, load_books_csv, read_csv_text
from chartwell.streaming.files import STORED_FILES, keep_book_files

HEADER = "Name,Author,User Rating,Reviews,Price,Year,Genre"
ENTRIES = ("source_file string, line_no long, load_id string, landed_at timestamp, name string, author string, "
           "user_rating string, reviews string, price string, year string, genre string")
ORIGINS = "source_file string, line_no long, load_id string, author string, nationality string"


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stored(spark, *files):
    """Stored versions from ``file name, version, text``, made up for the tests."""
    rows = [(f"{f}.v{v}", f, "bestsellers" if f.startswith("b") else "author_nationality", v, None, t.encode())
            for f, v, t in files]
    return spark.createDataFrame(rows, STORED_FILES)


def test_records_match_the_csv_module(spark):
    rng, files, want = random.Random(1), [], {}
    for i in range(60):
        rows = [[rng.choice(["", " ", "a", 'say "hi"', "x, y", "two\nlines", "r\r\nn", "é '", '"', ",", "plain text"])
                 for _ in range(3)] for _ in range(rng.randint(0, 6))]
        rows = [r for r in rows if any(r)]
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]),
                            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        names = rng.sample(["One", "two", " Thr  ee "], 3)
        writer.writerows([names, *rows])
        text = rng.choice(["", "﻿"]) + out.getvalue()
        files.append((i, (text.rstrip("\r\n") if i % 3 == 0 and rows and rows[-1][-1][-1:] not in ("\n", "") else text).encode()))
        at = [names.index(n) for n in ("One", "two", " Thr  ee ")]
        want[i] = [(k + 2, *[r[j] or None for j in at]) for k, r in enumerate(rows)]
    parsed = csv_records(spark.createDataFrame(files, "id int, content binary"), ["one", "two", "three"], "id").where("line_no > 1")
    assert parsed.where("not is_whole").count() == 0
    got = {i: [] for i in want}
    for r in parsed.select("id", "line_no", "one", "two", "three").orderBy("id", "line_no").collect():
        got[r["id"]].append(tuple(r)[1:])
    assert got == want


def test_files_without_text_have_an_empty_header(spark):
    df = spark.createDataFrame([(1, None), (2, b""), (3, b"\n\n")], "id int, content binary")
    assert [(r["id"], r["line_no"], r["header_line"]) for r in csv_records(df, ["a"], "id").orderBy("id").collect()] == [
        (1, 1, ""), (2, 1, ""), (3, 1, "")]


def test_strict_load_checks_columns_that_are_not_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "\nT,A,4.5,1,2,20x9,Fiction\n")
    with pytest.raises(Exception, match="declared type"):
        load_books_csv(spark, str(tmp_path)).select("name").collect()


def test_lenient_read_refuses_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Name,Author\nT,A\n")
    (tmp_path / "b.csv").write_text("Author,Name\nA,T\n")
    with pytest.raises(Exception):
        read_csv_text(spark, str(tmp_path)).collect()


def test_corrected_files_replace_their_lines(spark, tmp_path):
    folder, state = f"{tmp_path}/files", f"{tmp_path}/state"
    stored(spark, ("b1", 2, "Author,Name\nA,new\nA,new\n"), ("b2", 1, HEADER + "\nT,B,4.5,1,2,2019,Fiction\n"),
           ("n1", 1, "author,nationality\nA,Irish\n")).write.parquet(folder)
    first = [("b1", 2, "new", "A"), ("b1", 3, "new", "A"), ("b2", 2, "T", "B")]
    lines = lambda: values(keep_book_files(spark, folder, state, 1).select("source_file", "line_no", "name", "author"))
    assert lines() == first
    assert lines() == first  # nothing new has landed
    # An earlier version arrives late, one file is emptied by its correction, and one object lands twice.
    stored(spark, ("b1", 1, HEADER + "\nold,A,1,1,1,2019,F\n"), ("b2", 2, HEADER + "\n")).write.mode("append").parquet(folder)
    stored(spark, ("b1", 2, "Author,Name\nA,new\nA,new\n")).write.mode("append").parquet(folder)
    assert lines() == first[:2]


def test_comparison_with_landed_lines(spark):
    book = lambda n, name, price: ("b1", n, "d", None, name, "A", "4.5", "1", price, "2019", None)
    entries = spark.createDataFrame([book(2, "T", "5"), book(2, "T", "5"), book(3, "U", "$5"), book(4, "V", "7")], ENTRIES)
    origins = spark.createDataFrame([("n1", 2, "d", "A", None), ("n1", 3, "d", "B", "Irish")], ORIGINS)
    line = "{},A,4.5,1,{},2019,\n".format
    files = stored(
        spark, ("b1", 1, HEADER + "\n" + line("T", 5) + line("U", "$5") + line("V", 7)),
        ("b1", 2, HEADER.lower() + "\r\n" + line("T", 6)), ("b2", 1, HEADER + "\n" + line("W", 1)),
        ("b1", 3, HEADER + "\n"), ("n1", 1, '﻿author,nationality\nA,""\n"B",Welsh\n'))
    # object, records, matched, changed, new, missing, typed
    assert values(stored_files.compare_with_landed(files, entries, origins)) == [
        ("b1.v1", 3, 3, 0, 0, 0, 2), ("b1.v2", 1, 0, 1, 0, 2, 0), ("b1.v3", 0, 0, 0, 0, 3, 0),
        ("b2.v1", 1, 0, 0, 1, 0, 1), ("n1.v1", 2, 1, 1, 0, 0, 2)]


def test_lines_are_compared_by_short_digests(spark):
    book = lambda n, name, author: ("b1", n, "d", None, name, author, "4.5", "1", "5", "2019", "F")
    # Texts that only differ in where a field ends, and in null, empty and '-'; all made up for the test.
    texts = [("T" * 5000, "A"), ("TA", "B"), ("T", "AB"), (None, "A"), ("", "A"), ("-", "A"), ("A", None), ("1:A", None)]
    df = spark.createDataFrame([book(n, *t) for n, t in enumerate(texts)], ENTRIES)
    lines = [bytes(r.line) for r in stored_files.landed_lines(df, spark.createDataFrame([], ORIGINS)).collect()]
    assert {len(x) for x in lines} == {16} and len(set(lines)) == len(texts)


def test_year_partitions_grow_by_batch(spark, tmp_path):
    book = lambda load, year, name="T": ("f", 2, load, None, name, "A", "4", "1", "5", year, "F")
    early = [book("d1", "2019"), book("d1", "2019"), book("d1", None), book("d1", "2020", None)]
    late = [book("d2", "2019.0"), book("d2", "2021"), book("d3", "x")]
    root, merge = str(tmp_path), incremental.merge_into_staging
    assert merge(spark.createDataFrame(early, ENTRIES), root) == ["d1"]
    everything = spark.createDataFrame(early + late, ENTRIES)
    assert merge(everything, root, max_batches=1) == ["d2"]
    before = set(tmp_path.glob("staging/merge=*/*/*.parquet"))
    assert merge(everything, root) == ["d3"]
    assert merge(everything, root) == []
    assert values(incremental.partition_growth(spark, root)) == [
        ("d1", 2019, 2, 2), ("d1", None, 1, 1), ("d2", 2019, 1, 3), ("d2", 2021, 1, 1), ("d3", None, 1, 2)]
    assert before < set(tmp_path.glob("staging/merge=*/*/*.parquet"))  # no stored year was rewritten


def test_nationality_periods(spark):
    rows = [("f", 2, "d1", " A ", "Irish"), ("f", 3, "d1", "A", "Welsh "), ("f", 3, "d1", "A", "Welsh "),
            ("f", 2, "d2", "A", "Welsh"), ("f", 2, "d3", "A", None), ("f", 2, "d4", "A", None),
            ("f", 2, "d5", "A", "Welsh"), ("f", 2, "d2", "B", None), ("f", 2, "d2", "  ", "x"), ("f", 2, "d2", None, "x")]
    assert values(insights.author_nationality_history(spark.createDataFrame(rows, ORIGINS))) == [
        ("A", "Welsh", "d1", "d3"), ("A", "Welsh", "d5", None), ("A", None, "d3", "d5"), ("B", None, "d2", None)]


def test_report_page(spark):
    books = spark.createDataFrame(
        [("A", 2010, "F"), ("A", 2010, "N"), ("B", 2011, "F"), ("C", 2011, None), (None, 2011, None), ("D", 1999, "F")],
        "author string, year long, genre string")
    lookup = spark.createDataFrame([("A", "Irish"), ("A", "Welsh"), ("B", "Irish")], "author string, nationality string")
    page = reports.report_page(books, lookup, (2010, 2011), n=2, metric="distinct_authors")
    assert values(page) == sorted([
        ("dataset_rows", None, 1, None, 5), ("dataset_authors", None, 1, None, 3),
        ("authors", None, 1, "A", 2), ("authors", None, 2, None, 1),
        ("nationalities", None, 1, "Irish", 2), ("nationalities", None, 2, "Unknown", 1), ("nationalities", None, 3, "Welsh", 1),
        ("genres", None, 1, None, 2), ("genres", None, 2, "F", 2), ("genres", None, 3, "N", 1),
        ("genre_by_year", 2010, 1, "F", 1), ("genre_by_year", 2010, 2, "N", 1),
        ("genre_by_year", 2011, 1, None, 2), ("genre_by_year", 2011, 2, "F", 1)], key=repr)
    empty = values(reports.report_page(books, lookup, (1900, 1901)))
    assert empty == [("dataset_authors", None, 1, None, 0), ("dataset_rows", None, 1, None, 0)]
