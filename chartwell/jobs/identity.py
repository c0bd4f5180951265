"""Published author-identity clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwell.jobs.reference_sql import STAGED_CTE, trim_sql
from chartwell.plans import identity, staging
from chartwell.sources import landed


def author_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author spellings linked, directly or through others, by charting the same book."""
    staged = staging.staged_core(landed.chart_entries(spark, tables_dir), "reviews")
    return identity.author_identity_clusters(identity.staged_with_reviews_text(staged))


AUTHOR_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {STAGED_CTE},
keyed AS (
    SELECT DISTINCT name, {trim_sql('reviews_text')} AS r, author FROM staged
    WHERE author <> '' AND reviews_text IS NOT NULL
),
links AS (
    SELECT DISTINCT a.author AS x, b.author AS y FROM keyed a JOIN keyed b
    ON a.name = b.name AND a.r = b.r AND a.author <> b.author
),
reach(x, y) AS (
    SELECT x, y FROM links
    UNION
    SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y
),
comp AS (SELECT x AS author, least(x, min(y)) AS cluster_id FROM reach GROUP BY x)
SELECT author, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"""
