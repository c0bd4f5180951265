"""Published lookup-audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwell.jobs.common import publish
from chartwell.jobs.reference_sql import BOOK_AUTHORS_CTE, LAST_WINS_CTE
from chartwell.plans import audit
from chartwell.session import fresh_dir
from chartwell.sources import landed
from chartwell.sources.tables import write_table


def lookup_dedupe_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nationality per lookup author, the last landed line winning."""
    return audit.lookup_dedupe_last_wins(landed.author_origins(spark, tables_dir))


def missing_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charting authors with no lookup line, in code-point order."""
    return audit.missing_authors(landed.chart_entries(spark, tables_dir),
                                 landed.author_origins(spark, tables_dir))


def unknown_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup authors marked exactly 'Unknown', in code-point order."""
    return audit.unknown_authors(landed.author_origins(spark, tables_dir))


def lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup authors whose lines disagree on the nationality."""
    return audit.lookup_conflicts(landed.author_origins(spark, tables_dir))


def lookup_coverage_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coverage summary; the missing and 'Unknown' author lists are written beside it.

    The lists go to ``out_dir`` (a fresh folder beneath the shared checkpoint
    folder by default) as ``missing_authors`` and ``unknown_authors``, each
    numbered in code-point order.
    """
    entries = landed.chart_entries(spark, tables_dir)
    origins = landed.author_origins(spark, tables_dir)
    root = out_dir or fresh_dir(spark, "lookup_coverage_audit")
    write_table(audit.missing_authors(entries, origins), f"{root}/missing_authors")
    write_table(audit.unknown_authors(origins), f"{root}/unknown_authors")
    return publish(spark, "summary", audit.coverage_summary(entries, origins), root=root)


LOOKUP_DEDUPE_LAST_WINS_SQL = f"""WITH {LAST_WINS_CTE}
SELECT author, nationality FROM last_wins"""

MISSING_AUTHORS_SQL = f"""WITH {BOOK_AUTHORS_CTE}, {LAST_WINS_CTE}
SELECT row_number() OVER (ORDER BY author) AS position, author FROM (
    SELECT author FROM book_authors WHERE author NOT IN (SELECT author FROM last_wins))"""

UNKNOWN_AUTHORS_SQL = f"""WITH {LAST_WINS_CTE}
SELECT row_number() OVER (ORDER BY author) AS position, author
FROM last_wins WHERE nationality = 'Unknown'"""

LOOKUP_CONFLICTS_SQL = f"""WITH {LAST_WINS_CTE}
SELECT author, count(*) AS lines, list_sort(list_distinct(list(nationality))) AS nationalities
FROM lookup_rows GROUP BY author
HAVING count(DISTINCT nationality) >= 2"""

LOOKUP_COVERAGE_AUDIT_SQL = f"""WITH {BOOK_AUTHORS_CTE}, {LAST_WINS_CTE}
SELECT (SELECT count(*) FROM book_authors) AS dataset_authors,
       (SELECT count(*) FROM last_wins) AS seed_authors,
       (SELECT count(*) FROM book_authors WHERE author NOT IN (SELECT author FROM last_wins))
           AS missing_seed_rows,
       (SELECT count(*) FROM last_wins WHERE coalesce(nationality, '') = 'Unknown') AS unknown_nationalities"""
