"""Declared schemas of the landed inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The declared book-list header and the lookup header, as written in the files.
BOOK_HEADER = "Name,Author,User Rating,Reviews,Price,Year,Genre"
LOOKUP_HEADER = "author,nationality"
# The book header after report-side normalisation (strip, lower-case, '_').
BOOK_HEADER_NORMALIZED = "name,author,user_rating,reviews,price,year,genre"

BOOK_SOURCE = "bestsellers"
LOOKUP_SOURCE = "author_nationality"

UNKNOWN = "Unknown"

# One landed book-list line; every field is kept as the text of the file.
CHART_ENTRIES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("user_rating", T.StringType()),
    T.StructField("reviews", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("genre", T.StringType()),
])

BOOK_TEXT_FIELDS = ["name", "author", "user_rating", "reviews", "price", "year", "genre"]

# One landed lookup line.
AUTHOR_ORIGINS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("nationality", T.StringType()),
])

# The declared (typed) book schema of the raw warehouse table.
RAW_BESTSELLERS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("user_rating", T.DoubleType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("genre", T.StringType()),
])

RAW_AUTHOR_NATIONALITY = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("nationality", T.StringType()),
])

STG_BESTSELLERS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("year_partition_date", T.DateType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("user_rating", T.DoubleType()),
])

FCT_AUTHOR_APPEARANCES = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("bestseller_appearances", T.LongType()),
    T.StructField("distinct_books", T.LongType()),
    T.StructField("first_year", T.LongType()),
    T.StructField("last_year", T.LongType()),
])
