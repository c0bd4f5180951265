"""Edge cases of trimming, number parsing and rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartwell.functions import (
    decimal_value,
    fits_decimal,
    fits_integer,
    fits_year,
    lenient_year,
    normalize_header,
    percent,
    staged_whole,
    staged_year,
    trim_text,
    variant_key,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("\t Ada Vale ", "Ada Vale"),
    ("\xa0 Ada  Vale\u3000", "Ada  Vale"),
    ("  ", ""),
    ("Ada", "Ada"),
    (None, None),
])
def test_trim_removes_unicode_white_space(spark, text, expected):
    assert one(spark, trim_text, text) == expected


@pytest.mark.parametrize("text,staged,lenient", [
    ("2019", 2019, 2019),
    ("2019.0", 2019, 2019),
    (" 2019.00 ", 2019, 2019),
    ("2019.5", None, None),
    ("-2011", None, -2011),
    ("0", None, 0),
    ("10000", None, 10000),
    ("abc", None, None),
    ("20O9", None, None),
    (None, None, None),
])
def test_year_readings(spark, text, staged, lenient):
    assert one(spark, staged_year, text) == staged
    assert one(spark, lenient_year, text) == lenient


@pytest.mark.parametrize("text,whole,decimal", [
    ("12", 12, 12.0),
    ("9.99", None, 9.99),
    ("$5", None, None),
    ("12d", None, None),
    ("1,204", None, None),
    ("4,6", None, None),
    ("4.70", None, 4.7),
    ("56.0", 56, 56.0),
    ("-3", None, -3.0),
])
def test_number_readings(spark, text, whole, decimal):
    assert one(spark, staged_whole, text) == whole
    assert one(spark, decimal_value, text) == decimal


@pytest.mark.parametrize("text,dec,integer,year", [
    ("4.7", True, False, False),
    ("+12", True, True, False),
    (" 12", False, False, False),
    ("2019", True, True, True),
    ("0", True, True, False),
    ("10000", True, True, False),
    ("n/a", False, False, False),
    (None, True, True, True),
])
def test_strict_fits(spark, text, dec, integer, year):
    assert one(spark, fits_decimal, text) is dec
    assert one(spark, fits_integer, text) is integer
    assert one(spark, fits_year, text) is year


@pytest.mark.parametrize("n,d,expected", [(1, 32, 3.13), (23, 4000, 0.58), (201, 20000, 1.01), (1, 3, 33.33),
                                          (2, 3, 66.67), (0, 5, 0.0), (3, 0, None)])
def test_percent_rounds_exact_halves_up(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(percent("n", "d")).first()[0] == expected


def test_header_normalisation(spark):
    assert one(spark, normalize_header, "\ufeffName, Author ,User  Rating") == "name,author,user__rating"


def test_variant_key(spark):
    assert one(spark, variant_key, "E. F.\tQuill") == one(spark, variant_key, "e.f. quill") == "efquill"


def test_strict_checks_reject_a_trailing_line_break(spark):
    for check, value in ((fits_integer, "12"), (fits_decimal, "4.7"), (fits_year, "2019")):
        assert one(spark, check, value) and not one(spark, check, value + "\n")


@pytest.mark.parametrize("whole", [10**12 + 7, 10**13 + 1])
def test_percent_is_exact_for_very_large_counts(spark, whole):
    parts = [whole * k // 4001 for k in range(1, 4001)]
    df = spark.createDataFrame([(p, whole) for p in parts], "p long, w long")
    assert [r.x for r in df.select(percent("p", "w").alias("x")).collect()] == [
        (20000 * p + whole) // (2 * whole) / 100 for p in parts]


def test_variants_share_one_simple_lower_case(spark):
    assert one(spark, variant_key, "ΝΙΚΟΣ. Α") == one(spark, variant_key, "νικοσ α")
    assert one(spark, variant_key, "İ. Kaya") == "ikaya"
