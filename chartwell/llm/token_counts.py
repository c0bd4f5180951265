"""Counting the tokens of texts without producing them.

Byte-pair encoding starts with one symbol per byte of a word and keeps merging
the adjacent pair that was learned first. Each merge removes one symbol, so a
word's token count is its symbols less its merges, and no token ids are needed.
The symbols form a linked list and the candidate pairs a heap, which makes long
words cost n log n.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import per_text, remembered


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging, lowest rank first and leftmost among equals."""
    n = len(symbols)
    if n < 2:
        return n
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    left = n
    parts: list[str | None] = [*symbols, None]
    while heap:
        _, i, (first, second) = heappop(heap)
        j = after[i]
        if parts[i] != first or j >= n or parts[j] != second:
            continue  # one of the two was merged meanwhile
        parts[i], parts[j] = first + second, None
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get(pair := (parts[i], parts[k]))) is not None:
                heappush(heap, (rank, i, pair))
        if (h := before[i]) >= 0 and (rank := ranks.get(pair := (parts[h], parts[i]))) is not None:
            heappush(heap, (rank, h, pair))
    return left


class WordCounter:
    """Token counts under a lower-casing byte-level vocabulary file with an end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, splitter = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("expected a lower-casing byte-pair vocabulary with an end-of-word suffix")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        self.end = model["end_of_word_suffix"]
        self.word = regex.compile(splitter["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.bytes = byte_symbols()

    def word_count(self, word: str) -> int:
        symbols = [self.bytes[b] for b in word.encode()]
        symbols[-1] += self.end
        return merged_length(symbols, self.ranks)

    def count(self, run: bytes) -> int:
        """Tokens of a run without white space; a special token's text counts as one."""
        text = run.decode("utf-8", "replace")
        ordinary, special = [text], 0
        if "<" in text:
            ordinary, special = self.special.split(text), len(self.special.findall(text))
        # Characters are lower-cased one by one, so a final sigma stays as it is.
        lowered = (p.lower() if p.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", p)))
                   for p in ordinary)
        return special + sum(map(self.word_count, (w for p in lowered for w in self.word.findall(p))))


@lru_cache(maxsize=1)
def text_counter(tokenizer_json: str) -> Callable[[bytes | None], int]:
    """Token count of a whole text; runs that recur are counted once for each Python worker."""
    counter = WordCounter(tokenizer_json)
    return remembered(lambda runs: list(map(counter.count, runs)), lambda stem, _: stem + 1, sum)


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Tokens of a text column as a long; 0 for null and empty texts."""
    return per_text(lambda: text_counter(tokenizer_json), "long", pa.int64())(text)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``; other columns are ignored."""
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text_column, tokenizer_json).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
