"""Author identities linked through shared books.

Two spellings are linked when both chart a row with the same title and the
same reviews text; clusters are the connected components of those links.
Links are built as a star per (title, reviews) key, every author of the key
tied to the key's least author, so a key shared by many authors yields one
edge per author instead of one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.functions import trim_text
from chartwell.operators.graph import connected_components


def shared_book_links(entries_staged: DataFrame) -> DataFrame:
    """Edges ``u, v`` between distinct non-empty authors sharing a (title, reviews) key.

    ``entries_staged`` holds staged ``author`` and ``name`` plus the trimmed
    ``reviews_text``.
    """
    keyed = (entries_staged
             .where((F.col("author") != "") & F.col("name").isNotNull() & F.col("reviews_text").isNotNull())
             .select("name", "reviews_text", "author").distinct())
    least = keyed.groupBy("name", "reviews_text").agg(F.min("author").alias("__least"))
    return (keyed.join(least, ["name", "reviews_text"])
            .where(F.col("author") != F.col("__least"))
            .select(F.col("author").alias("u"), F.col("__least").alias("v")))


def author_identity_clusters(staged_with_reviews: DataFrame) -> DataFrame:
    """One row per author in a cluster of two or more: cluster id (least author) and size."""
    components = connected_components(shared_book_links(staged_with_reviews))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .select(F.col("vertex").alias("author"), F.col("component").alias("cluster_id"), "cluster_size"))


def staged_with_reviews_text(staged_core: DataFrame) -> DataFrame:
    """Helper column set for the link builder: staged author, name and trimmed reviews text."""
    return staged_core.select("author", "name", trim_text("reviews").alias("reviews_text"))
