"""chartwell: a Spark-native warehouse for yearly bestseller-chart data.

The package turns landed book-list and author-nationality files into typed,
checked, partitioned tables and answers the questions a chart analyst asks of
them: which authors, nationalities and genres lead, overall and per year.

Layout:

- ``functions``  column expressions (trimming, number parsing, percentages)
- ``sources``    readers for landed tables and CSV files, table writers
- ``operators``  reusable DataFrame building blocks (ranking, dedupe, graphs)
- ``plans``      the warehouse models, report queries, audits and checks
- ``streaming``  Structured Streaming jobs that keep facts current
- ``jobs``       one function per published query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
