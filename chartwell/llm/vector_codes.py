"""Compressing vectors into short codes, one codebook entry per part.

A vector is cut into equal parts, and each part is replaced by the number of its
nearest entry in the codebook of that part. The codebooks are refined over all
vectors: every entry moves to the mean of the parts assigned to it.

The nearest entry is found by equal-average search (Guan and Kamel, 1992).
Entries are sorted by the sum of their components. If two points of ``d``
dimensions have sums that differ by ``g``, their squared distance is at least
``g * g / d``. So the search starts at the part's own sum, moves outwards, and
stops once that bound strictly exceeds the best distance found.

All arithmetic is on integers (components in steps of 1/256), so the result does
not depend on how Spark splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import stored
from chartwell.operators.skew import join_frequent_apart

_STEPS = 256  # integer steps per unit


def component_limit(size: int, parts: int) -> int:
    """Largest integer component for which every distance of a vector of ``size`` fits a long."""
    return int((2**62 / max(size, (size // parts) ** 2)) ** 0.5) // 2


def to_integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """``floor(256 * x)`` of every component, as an array of vectors by part by position within the part.

    Components beyond ``component_limit`` (131,072 for 64 dimensions and 16
    parts) are set to it.
    """
    n, size = vectors.shape
    limit = component_limit(size, parts)
    steps = np.floor(vectors.astype(np.float64) * _STEPS)
    return np.clip(steps, -limit, limit).astype(np.int64).reshape(n, parts, size // parts)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point; ties go to the lower number."""
    size = points.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries.sum(axis=1)[order]
    own = points.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    found = np.full(len(points), len(entries))
    best = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    while len(active):
        low, high, mine = left[active], right[active], own[active]
        can_low, can_high = low >= 0, high < len(sums)
        below = np.where(can_low, mine - sums[low], 0)
        above = np.where(can_high, sums[np.minimum(high, len(sums) - 1)] - mine, 0)
        go_low = can_low & (~can_high | (below <= above))
        gap = np.where(go_low, below, above)
        # Gap squared over dimension exceeds a distance just when it exceeds it rounded up to the next integer.
        go_on = (can_low | can_high) & (-(-gap * gap // size) <= best[active])
        active, go_low, low, high = active[go_on], go_low[go_on], low[go_on], high[go_on]
        entry = order[np.where(go_low, low, high)]
        distance = ((points[active] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
        best[active[better]], found[active[better]] = distance[better], entry[better]
        left[active] -= go_low
        right[active] += ~go_low
    return found, best


def encode(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances of integer vectors, by part."""
    pairs = [nearest(vectors[:, p], codebooks[p]) for p in range(len(codebooks))]
    return np.column_stack([code for code, _ in pairs]), np.column_stack([distance for _, distance in pairs])


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, size)


def _cluster_sums(rows: DataFrame, size: int, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component sums and numbers of the parts assigned to every entry, over all rows."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = to_integers(_matrix(batch, size), parts)
            codes, _ = encode(vectors, codebooks)
            for p in range(parts):
                np.add.at(total[p], codes[:, p], np.column_stack([vectors[:, p], np.ones(len(vectors), np.int64)]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": used, "total": total.ravel()[used]})

    total = np.zeros(parts * entries * (width + 1), np.int64)
    # One row per component of the codebooks, however many vectors there are.
    for cell, value in rows.select("vector").mapInArrow(summed, "cell long, total long").groupBy("cell").agg(
            F.sum("total")).collect():
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    return total[..., :-1], total[..., -1]


def compress_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` for every usable vector of ``df``.

    Codebooks start as the parts of the ``entries`` vectors with the smallest ids
    and are refined ``rounds`` times; entries that no part uses stay. ``code`` has
    two hexadecimal digits per part, ``error`` is the vector's summed squared
    distance, and ``label_error`` the sum over all vectors of its label (nulls are
    one label). The last column is a digest of the final codebooks.

    Vectors that are null or hold a null, NaN or infinite component are left out,
    and so are vectors whose length ``parts`` does not divide or differs from that
    of the first usable one. Repeated rows each count; with fewer vectors than
    ``entries`` the codebooks are smaller. An empty table gives no rows.
    """
    finite = F.forall("vector", lambda x: F.abs(x) < F.lit(float("inf")))  # false for NaN, which Spark orders last
    rows = df.select(F.col(id_column).alias("vec_id"), F.col(label_column).cast("string").alias("label"),
                     F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & (F.size("vector") % parts == 0) & finite)
    by_id = (F.col("vec_id").asc_nulls_last(), "vector")
    first = rows.orderBy(*by_id).select("vector").first()
    size = len(first["vector"]) if first else parts
    rows = rows.where(F.size("vector") == size)
    start = rows.orderBy(*by_id).limit(entries).select("vector").collect()
    vectors = to_integers(np.array([r["vector"] for r in start]).reshape(-1, size), parts)
    codebooks = vectors.transpose(1, 0, 2).copy()
    for _ in range(rounds if start else 0):
        sums, counts = _cluster_sums(rows, size, codebooks)
        codebooks = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = encode(to_integers(_matrix(batch, size), parts), codebooks)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([bytes(c).hex() for c in codes.astype(np.uint8)]),
                 pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(coded, f"vec_id {kind}, label string, code string, error long"), "vector-codes")
    found = found.withColumn("group", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")))
    by_label = found.groupBy("group").agg(F.sum("error").alias("label_error"))
    return join_frequent_apart(found, by_label, "group").select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
