"""Finding benchmark items inside documents.

Every window of a document that is as long as a benchmark item can get a SimHash
fingerprint over its five-word shingles; a document shorter than the item is one
window as a whole. Splitting fingerprints into blocks
guarantees that two within the allowed distance agree almost exactly in one
block, so a lookup of slightly altered blocks finds all close items. The exact
weighted similarity of the shingles then decides.

A window that shares no shingle with an item has similarity zero to it, so only
windows around shared shingles are fingerprinted. The benchmark travels to the
tasks in parts of bounded size; a larger benchmark means more passes over the
documents, never a larger broadcast.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import per_text

SHINGLE_WORDS = 5
_BITS, _BLOCKS = 64, 8
_WORD = re.compile(r"\w+")
MATCH_SCHEMA = "doc_id long, item_id long, start_word int, n_words int, similarity double"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return _WORD.findall(text.lower()) if text else []


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingle occurrences over all occurrences."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared) if shared else 0.0


def _hashes(words: list[str]) -> np.ndarray:
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS)))
    return np.array([xxhash.xxh64_intdigest(" ".join(r)) for r in runs], np.uint64)


def window_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingle hashes, by running sums per bit."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, _BITS).astype(np.int32)
    sums = np.vstack([np.zeros((1, _BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    majority = 2 * (sums[size:] - sums[:-size]) > size
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


class ItemIndex:
    """Benchmark items by shingle and by altered fingerprint blocks."""

    def __init__(self, items: list[tuple[int, str]], max_bits: int):
        self.max_bits = max_bits
        self.vocabulary: dict[str, int] = {}
        self.shingles: dict[tuple[str, ...], set[int]] = defaultdict(set)
        self.counts: list[Counter] = []
        self.ids: list[int] = []
        self.sizes: list[int] = []
        self.prints: list[int] = []
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        width = _BITS // _BLOCKS
        flips = [sum(1 << b for b in bits) for k in range(max_bits // _BLOCKS + 1)
                 for bits in combinations(range(width), k)]
        for item_id, text in items:
            words = words_of(text)
            if len(words) < SHINGLE_WORDS:
                continue
            n, runs = len(self.ids), list(zip(*(words[i:] for i in range(SHINGLE_WORDS))))
            fingerprint = int(window_fingerprints(_hashes(words), len(runs))[0])
            self.ids.append(item_id)
            self.sizes.append(len(words))
            self.prints.append(fingerprint)
            self.counts.append(Counter(runs))
            for w in words:
                self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
            for run in runs:
                self.shingles[run].add(n)
            for block in range(_BLOCKS):
                value = fingerprint >> (block * width) & (1 << width) - 1
                for flip in flips:
                    self.blocks[len(words), block, value ^ flip].append(n)

    def _near(self, size: int, fingerprint: int) -> set[int]:
        """Items of ``size`` words whose fingerprint is within ``max_bits`` bits."""
        width = _BITS // _BLOCKS
        found: set[int] = set()
        for block in range(_BLOCKS):
            found.update(self.blocks.get((size, block, fingerprint >> (block * width) & (1 << width) - 1), ()))
        return {n for n in found if (self.prints[n] ^ fingerprint).bit_count() <= self.max_bits}

    def matches(self, text: str | None, threshold: float) -> list[tuple[int, int, int, float]]:
        """``item id, first word, words, similarity`` of each item's best window in the text."""
        words = words_of(text)
        known = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int32, len(words)) > 0
        places = len(words) - SHINGLE_WORDS + 1
        if places < 1:
            return []
        run = reduce(np.logical_and, (known[i:places + i] for i in range(SHINGLE_WORDS)))
        starts: dict[int, set[int]] = defaultdict(set)  # by item length
        for at in np.flatnonzero(run).tolist():
            for n in self.shingles.get(tuple(words[at:at + SHINGLE_WORDS]), ()):
                size = self.sizes[n]
                length = min(size, len(words))
                # A text with too few shingles for the threshold needs no fingerprint.
                if length == size or places / (size - SHINGLE_WORDS + 1) >= threshold:
                    starts[size].update(range(max(0, at + SHINGLE_WORDS - length), min(at, len(words) - length) + 1))
        best: dict[int, tuple[float, int, int]] = {}
        for size, firsts in starts.items():
            length = min(size, len(words))
            for low, high in _runs(sorted(firsts)):
                prints = window_fingerprints(_hashes(words[low:high + length]), length - SHINGLE_WORDS + 1)
                for first, fingerprint in zip(range(low, high + 1), prints.tolist()):
                    for n in self._near(size, fingerprint):
                        window = words[first:first + length]
                        alike = similarity(self.counts[n], Counter(zip(*(window[i:] for i in range(SHINGLE_WORDS)))))
                        if alike >= threshold and (n not in best or alike > best[n][0]):
                            best[n] = (alike, first, length)
        return [(self.ids[n], first, length, alike) for n, (alike, first, length) in sorted(best.items())]


def _runs(places: list[int]) -> Iterator[tuple[int, int]]:
    """Consecutive numbers as ``(first, last)``, cut so that no run is longer than 4096."""
    first = last = None
    for p in places:
        if first is not None and p == last + 1 and p - first < 4096:
            last = p
            continue
        if first is not None:
            yield first, last
        first = last = p
    if first is not None:
        yield first, last


def find_benchmark(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, max_bits: int = 20,
                   items_per_pass: int = 2_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item it contains: where, how long and how similar.

    ``benchmark`` has ``item_id, text``. Null texts and items of fewer than five
    words match nothing, since they have no shingle of their own. Repeated rows
    of ``docs`` are reported as often as they occur, and rows with a null id
    carry the null. ``max_bits`` is the fingerprint distance up to which
    windows are verified: at a similarity of 0.8 fingerprints differ in about 10
    of 64 bits, and in over 20 in fewer than one case in a thousand.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text")).where(F.col("text").isNotNull())
    found = []
    for items in _parts(benchmark, items_per_pass):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items.value, max_bits)
            for batch in batches:
                rows = [(d.as_py(), *m) for d, t in zip(batch["doc_id"], batch["text"])
                        for m in index.matches(t.as_py(), threshold)]
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)],
                    ["doc_id", "item_id", "start_word", "n_words", "similarity"])

        found.append(texts.mapInArrow(search, MATCH_SCHEMA))
    return reduce(DataFrame.unionByName, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, max_bits: int = 20,
                      items_per_pass: int = 2_000, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, all columns unchanged; null texts stay."""

    def holds_item(items: Broadcast) -> Callable[[], Callable[[bytes | None], bool]]:
        def make() -> Callable[[bytes | None], bool]:
            index = ItemIndex(items.value, max_bits)
            return lambda text: bool(text) and bool(index.matches(text.decode("utf-8", "replace"), threshold))
        return make

    for items in _parts(benchmark, items_per_pass):
        docs = docs.where(~per_text(holds_item(items), "boolean", pa.bool_())(docs[text_column]))
    return docs


def _parts(benchmark: DataFrame, items_per_pass: int) -> Iterator[Broadcast]:
    """The items with a text, broadcast in parts of about ``items_per_pass``; one empty part if there are none."""
    wanted = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, ceil(wanted.count() / items_per_pass))
    for k in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = {(r["item_id"], r["text"]) for r in part.collect()}
        yield benchmark.sparkSession.sparkContext.broadcast(sorted(rows, key=repr))
