"""Estimates for inputs too large for exact distinct counts and quantiles.

Sketches are aggregates Spark combines partially: each task reduces its rows
to one small sketch per group, and only sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.plans.warehouse import author_rows_with_nationality

# Relative standard deviation of the HyperLogLog++ distinct counts (1%), so a
# 5% error bound sits five standard deviations out.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_authors_by_nationality(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimated distinct staged authors per nationality (unmatched and null as 'Unknown')."""
    paired = author_rows_with_nationality(staged, lookup)
    return paired.groupBy("nationality").agg(
        F.approx_count_distinct("author", DISTINCT_RSD).cast("long").alias("approx_authors"))


def approx_rating_quantiles_by_genre(staged: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of the user rating per genre (nulls when none)."""
    q = F.percentile_approx("user_rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return (staged.groupBy("genre").agg(q.alias("__q"))
            .select("genre", F.col("__q")[0].alias("median_rating"), F.col("__q")[1].alias("p90_rating")))


def approx_top_authors(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Authors holding at least ``share`` of all staged rows, with their row counts.

    Per-author counts are combined inside each task before the shuffle, so the
    network carries at most one partial count per author and task; the counts
    reported are therefore exact, well within the estimate's tolerance. The
    total is a scalar subquery.
    """
    counts = staged.groupBy("author").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = staged.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(share) * total).select("author", "approx_rows")


def approx_distinct_titles_by_year(staged: DataFrame) -> DataFrame:
    """Estimated distinct non-null titles per list year."""
    return (staged.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.approx_count_distinct("name", DISTINCT_RSD).cast("long").alias("approx_titles")))
