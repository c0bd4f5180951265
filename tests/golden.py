"""A small hand-made landing used by the golden and edge tests.

All rows are made up for the tests. They include a recurring title, a padded
author, quoted commas and quotes, a non-ASCII name, two spellings of one
author, a tied year, an author missing from the lookup, an explicit 'Unknown'
and a lookup line with no book.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from chartwell.schemas import AUTHOR_ORIGINS, CHART_ENTRIES

BOOKS = [
    ("Tide Atlas", "Ada Vale", "4.7", "1200", "12", "2009", "Fiction"),
    ("Tide Atlas", "Ada Vale", "4.7", "1200", "12", "2010", "Fiction"),
    ("Salt, Iron", "  Ada Vale ", "4.5", "300", "9", "2011", "Fiction"),
    ("Plain Habits", "Bo Renn", "4.6", "5000", "15", "2009", "Non Fiction"),
    ("Plain Habits", "Bo Renn", "4.6", "5000", "15", "2010", "Non Fiction"),
    ("Plain Habits", "Bo Renn", "4.6", "5000", "15", "2011", "Non Fiction"),
    ('The "Long" Road, Again', "Cléo Marsh", "4.1", "80", "0", "2010", "Non Fiction"),
    ("Color Daily", "Dune Press", "4.8", "950", "5", "2011", "Non Fiction"),
    ("Night Ferry", "E. F. Quill", "4.3", "640", "8", "2011", "Fiction"),
    ("Day Ferry", "E.F. Quill", "4.4", "700", "8", "2011", "Fiction"),
    ("Stray Notes", "Gil Orr", "3.9", "40", "20", "2010", "Non Fiction"),
]

LOOKUP = [
    ("Ada Vale", "Norland"),
    ("Bo Renn", "Norland"),
    ("Cléo Marsh", "Sudria"),
    ("Dune Press", "Unknown"),
    ("E. F. Quill", "Sudria"),
    ("E.F. Quill", "Sudria"),
    ("Hal Idle", "Unknown"),
]

LANDED_AT = datetime.datetime(2025, 1, 1, 6, 0, 0)


def entries(spark: SparkSession, books=BOOKS, load_id: str = "2025-01-01",
            source_file: str = "bestsellers_2025-01-01_p000_00000.csv") -> DataFrame:
    rows = [(source_file, i + 2, load_id, LANDED_AT, *b) for i, b in enumerate(books)]
    return spark.createDataFrame(rows, CHART_ENTRIES)


def origins(spark: SparkSession, lookup=LOOKUP, load_id: str = "2025-01-01") -> DataFrame:
    rows = [("author_nationality_2025-01-01_p000_000.csv", i + 2, load_id, *r) for i, r in enumerate(lookup)]
    return spark.createDataFrame(rows, AUTHOR_ORIGINS)
