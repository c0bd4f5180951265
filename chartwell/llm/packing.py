"""Packing tokenised documents into training sequences of fixed length.

Documents are cut only where they exceed a whole sequence. Pieces are then
placed by the sum-of-squares rule (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing", JACM 2006): of all open sequences, a piece goes
where the squared counts of open sequences per remaining gap become smallest.
That keeps a mix of gaps open, so later pieces find exact fits.

Tasks pack independent groups of pieces. A group holds some thousand sequences,
so that the one or two it leaves unfilled do not matter, and the number of
groups grows with the data.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import remembered

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def run_encoder(tokenizer_json: str) -> Callable[[bytes | None], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit integers.

    Meant for lower-casing tokenizers that drop white space and end words at
    punctuation, so that ids never depend on what stands beyond: runs between
    ASCII white space are then encoded once and remembered, for all tasks of a
    Python worker. Special tokens are recognised but never added.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_new(runs: list[bytes]) -> list[bytes]:
        texts = [r.decode("utf-8", "replace") for r in runs]
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    marks = dict(zip(b".,", encode_new([b".", b","])))
    return remembered(encode_new, lambda stem, mark: stem + marks[mark], b"".join)


def pieces(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 1,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every document, ended by ``end_id``, into pieces of at most ``length`` tokens.

    One row per piece: ``doc_id, piece`` (from 0), ``start`` (tokens before it),
    ``length`` and the CRC-32 of its ids. A null text has only its end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file, a few MB
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = run_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").cast("binary").alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first, by the sum-of-squares rule.

    Lengths are from 1 to ``size``. Ties go to the smallest gap that fits.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = np.zeros(size + 1, np.int64)  # open bins by gap
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # What the sum of squares gains when a bin moves from its old gap to the new one; gaps 0 and size are not open.
        gain = 2 * (count[:size - n + 1] - count[n:]) + 2
        gain[count[n:] == 0] = np.iinfo(np.int64).max
        if count[n]:
            gain[0] = 1 - 2 * count[n]
        gain[-1] = 2 * count[size - n] + 1 if n < size else 0
        gap = n + int(np.argmin(gain))
        if gap == size:
            place, used = used, used + 1
        else:
            place = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = place, size - gap
        if gap > n:
            count[gap - n] += 1
            open_bins[gap - n].append(place)
    return bins, offsets


def pack(cut: DataFrame, length: int = 4096, sequences_per_group: int = 4_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``; offsets in a sequence have no gaps.

    ``cut`` is read twice, so store it first.
    """
    total = cut.agg(F.sum("length")).first()[0] or 0
    groups = max(1, ceil(total / (length * sequences_per_group)))
    schema = cut.schema.add("sequence_id", "long").add("offset", "long")

    def fill(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        bins, offsets = sum_of_squares(group["length"].to_numpy(), length)
        return (group.drop_columns(["group"]).append_column("sequence_id", pa.array(bins * groups + key[0].as_py()))
                .append_column("offset", pa.array(offsets)))

    # Exact copies are spread too, since the group also depends on what is unique to a row's place.
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    return cut.select("*", group).groupBy("group").applyInArrow(fill, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of ``docs`` with its place in a sequence of at most ``length`` tokens."""
    return pack(pieces(docs, tokenizer_json, length, end_id, id_column, text_column).checkpoint(eager=True), length)
