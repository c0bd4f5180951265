"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles. Two documents are linked when their fingerprints differ in at
most ``max_bits`` bits, and linked documents form groups.

Finding the links meets in the middle: every distinct fingerprint emits all
variants with up to half of ``max_bits`` bits flipped. Fingerprints within the
radius share at least one variant, and those that share one are within the
radius of each other. Only distinct fingerprints take part, so a variant never
gathers more of them than a ball holds (65 for two bits), however many copies a
document has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwell.llm.text import lower_words, per_text
from chartwell.operators.graph import connected_components

HASH_SEED = 42
_BLOCK = 1 << 16  # shingle hashes unpacked into bits at a time


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint as a signed 64-bit integer; 0 when the text has no words.

    Shingles are runs of ``shingle_words`` lower-cased words joined by a space,
    repeats included; a shorter text is one shingle.
    """
    words = lower_words(text)
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = np.array([digest(b" ".join(words), HASH_SEED)], np.uint64)
    else:
        runs = zip(*(words[i:] for i in range(shingle_words)))
        hashes = np.fromiter((digest(s, HASH_SEED) for s in map(b" ".join, runs)), np.uint64,
                             len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long."""
    return per_text(lambda: lambda t: simhash(t, shingle_words), "long", pa.int64())(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``u, v`` that connect all of ``fingerprint`` (distinct) within ``max_bits`` bits.

    ``max_bits`` is even. Fingerprints sharing a variant are chained in order,
    which keeps every group connected with one edge per member.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    flips = [_signed(sum(1 << b for b in bits)) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    variants = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "fingerprint")
    ball = Window.partitionBy("variant").orderBy("fingerprint")
    pairs = variants.select(F.col("fingerprint").alias("u"), F.lag("fingerprint").over(ball).alias("v"))
    return (pairs.where(F.col("v").isNotNull()).distinct()
            .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits))


def with_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """Add ``group``: the least linked fingerprint, the same for all rows of a group.

    ``rows`` has a ``fingerprint`` column and should be stored, as it is read twice.
    """
    groups = connected_components(linked_fingerprints(rows.select("fingerprint").distinct(), max_bits))
    return (rows.join(groups.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
            .withColumn("group", F.coalesce("component", "fingerprint")).drop("component"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the least
    id in the group. Null and empty texts have fingerprint zero and are linked
    like any other; rows with a null id take part, but never name a group unless
    all its ids are null. Repeated rows are returned as often as they occur, and
    no other column of ``docs`` is read. The fingerprints (two longs a row) are
    checkpointed, so texts are hashed once.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       fingerprint(text_column, shingle_words).alias("fingerprint")).checkpoint(eager=True)
    # One row per distinct fingerprint carries the ids, so a fingerprint that many copies share costs no more.
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    grouped = with_groups(least, max_bits).checkpoint(eager=True)
    named = grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group")
    return rows.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the least id stays; among rows that share it, the one whose
    text hash is least. Of exactly repeated rows one stays.
    """
    key = [F.col(id_column).alias("__id"), F.xxhash64(text_column).alias("__text_hash")]
    rows = docs.select(*key, fingerprint(text_column, shingle_words).alias("fingerprint")).checkpoint(eager=True)
    first = F.struct(F.col("__id").isNull().alias("no_id"), "__id", "__text_hash")
    least = rows.groupBy("fingerprint").agg(F.min(first).alias("first"))
    kept = (with_groups(least, max_bits).groupBy("group").agg(F.min("first").alias("first"))
            .select(F.col("first.__id").alias("__kept_id"), F.col("first.__text_hash").alias("__kept_hash")))
    # The document travels as one value, so no column of its own can clash with the keys.
    keyed = docs.select(F.struct("*").alias("document"), *key)
    same = keyed["__id"].eqNullSafe(kept["__kept_id"]) & (keyed["__text_hash"] == kept["__kept_hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["__id", "__text_hash"]).select("document.*")
