"""A quality classifier trained without labels.

Simple heuristics vote good, bad or nothing on every document. Counting how
often each combination of votes occurs is enough to estimate, by expectation
maximisation, how accurate each heuristic is for good and for bad documents and
how likely each combination is to come from a good one. These posterior labels
then train a linear scorer on hashed features of the text, which also judges
documents on which the heuristics are silent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import per_text

GOOD, BAD, SILENT = 1, 0, 2
_BLOCK_WORDS = 200
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>{}\\^~=_")] = True


def _share_vote(share: float, good_below: float, bad_above: float) -> int:
    return GOOD if share <= good_below else BAD if share >= bad_above else SILENT


def votes(text: bytes | None) -> list[int]:
    """One vote per heuristic; all silent for a text without words."""
    words = (text or b"").split()
    if not words:
        return [SILENT] * len(HEURISTICS)
    n = len(words)
    raw = np.frombuffer(text, np.uint8)
    letters = np.count_nonzero(((raw | 32) >= 97) & ((raw | 32) <= 122)) or 1
    upper = np.count_nonzero((raw >= 65) & (raw <= 90))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    blocks = [words[i:i + _BLOCK_WORDS] for i in range(0, n, _BLOCK_WORDS)]
    distinct = sum(len(set(b)) for b in blocks)
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(raw) / n
    return [
        _share_vote(np.count_nonzero(_SYMBOLS[raw]) / n, 0.05, 0.25),
        _share_vote(upper / letters, 0.2, 0.5),
        _share_vote(np.count_nonzero((raw == 33) | (raw == 63)) / n, 0.1, 0.5),
        _share_vote(repeated / n, 0.05, 0.2),
        _share_vote(1 - distinct / n, 0.45, 0.65),
        _share_vote(1 - len(set(lines)) / len(lines), 0.35, 0.5) if len(lines) > 1 else SILENT,
        GOOD if 3 <= size <= 16 else BAD if size < 2 or size > 40 else SILENT,
    ]


HEURISTICS = ("symbols", "capitals", "exclamations", "repeated words", "few distinct words", "repeated lines",
              "word length")


def estimate_labels(patterns: dict[tuple[int, ...], int], steps: int = 100,
                    max_false_alarms: float = 0.01) -> dict[tuple[int, ...], float]:
    """Posterior probability of being good for each combination of votes.

    ``patterns`` counts the documents by votes; their number is bounded by three
    to the number of heuristics. Bad documents are bad in different ways, so
    there is one hidden class for good documents and one for each heuristic's
    kind of junk, and every heuristic gets its own accuracy in each class. A
    heuristic is taken to condemn at most ``max_false_alarms`` of the good ones.
    """
    keys = np.array(list(patterns))
    weight = np.array([patterns[k] for k in patterns], float)
    onehot = np.eye(3)[keys]  # pattern, heuristic, vote
    n = keys.shape[1]
    start = np.tile([0.05, 0.75, 0.20], (n + 1, n, 1))  # class x heuristic x vote (bad, good, silent)
    start[0] = [max_false_alarms, 0.89 - max_false_alarms, 0.11]
    start[np.arange(1, n + 1), np.arange(n)] = [0.85, 0.05, 0.10]
    rates, share = start.copy(), np.array([0.8] + [0.2 / n] * n)
    for _ in range(steps):
        logs = np.einsum("phv,chv->pc", onehot, np.log(rates)) + np.log(share)
        posterior = np.exp(logs - logs.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        mass = posterior * weight[:, None]
        rates = np.einsum("pc,phv->chv", mass, onehot) + 2.0 * start
        rates /= rates.sum(axis=2, keepdims=True)
        alarms = np.minimum(rates[0, :, BAD], max_false_alarms)
        rates[0, :, 1:] *= ((1 - alarms) / rates[0, :, 1:].sum(axis=1))[:, None]
        rates[0, :, BAD] = alarms
        share = (mass.sum(axis=0) + 1.0) / (weight.sum() + n + 1)
    return {k: float(p) for k, p in zip(patterns, posterior[:, 0])}


@lru_cache(maxsize=200_000)
def _shape(word: bytes) -> int:
    """A number for the look of a word: runs of lower case, capitals, digits and symbols."""
    kinds = ("x" if c.islower() else "X" if c.isupper() else "9" if c.isdigit() else c
             for c in word.decode("utf-8", "replace"))
    value = 7
    for kind, run in groupby(kinds):
        value = (value * 1000003 + ord(kind) * 2 + (next(run, None) and next(run, None) is not None)) & 0x7FFFFFFF
    return value


def features(text: bytes | None, buckets: int) -> np.ndarray:
    """Hashed counts of word shapes, neighbouring shapes and recurrences, scaled to length one."""
    words = (text or b"").split()
    if not words:
        return np.zeros(buckets, np.float32)
    shapes = np.fromiter(map(_shape, words), np.int64, len(words))
    last: dict[bytes, int] = {}
    gaps = np.empty(len(words), np.int64)
    for i, w in enumerate(words):
        gaps[i] = i - last.get(w, i - 4096)
        last[w] = i
    recent = np.log2(np.minimum(gaps, 4096)).astype(np.int64)  # words since the same word stood before
    hashed = np.concatenate([shapes * 31 + 1, (shapes[:-1] * 31 + shapes[1:]) * 17 + 2, recent * 7919 + 3])
    counts = np.bincount(hashed % buckets, minlength=buckets).astype(np.float32)
    return counts / np.sqrt(np.square(counts).sum())


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def probability(self, text: bytes | None) -> float:
        """Probability of good quality; 0 for a text without words."""
        vector = features(text, len(self.weights))
        return float(1 / (1 + np.exp(-(vector @ self.weights + self.bias)))) if vector.any() else 0.0


def _fit(x: np.ndarray, target: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, both classes weighing the same, by accelerated gradient steps."""
    share = float(np.clip(target.mean(), 1e-3, 1 - 1e-3))
    weight = target / share + (1 - target) / (1 - share)
    weight = (weight / weight.sum()).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_b = w, b
    for k in range(steps):
        p = 1 / (1 + np.exp(-(x @ ahead + ahead_b)))
        error = weight * (p - target).astype(np.float32)
        new, new_b = ahead - 4.0 * (x.T @ error + penalty * ahead), ahead_b - 4.0 * float(error.sum())
        push = k / (k + 3)
        ahead, ahead_b = new + push * (new - w), new_b + push * (new_b - b)
        w, b = new, new_b
    return w, float(b)


def train(docs: DataFrame, text_column: str = "text", max_examples: int = 10_000, buckets: int = 1024) -> QualityModel:
    """Train on the votes over all of ``docs``; the scorer learns from at most ``max_examples`` hashed texts.

    Needs no labels. Without any words in ``docs`` the model keeps every text
    that has words.
    """
    text = F.col(text_column)
    cast = per_text(lambda: votes, "array<int>", pa.list_(pa.int32()))
    voted = (docs.select(cast(text).alias("votes"), F.xxhash64(text).alias("key")).checkpoint(eager=True))
    patterns = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}
    patterns.pop((SILENT,) * len(HEURISTICS), None)
    if not patterns:
        return QualityModel(np.zeros(buckets, np.float32), 1.0)
    posterior = estimate_labels(patterns)

    # Half of the examples come from the likely bad documents, which are few.
    good = [list(k) for k, p in posterior.items() if p >= 0.5]
    is_good = F.col("votes").isin([F.array(*map(F.lit, k)) for k in good]) if good else F.lit(False)
    distinct = voted.where(F.exists("votes", lambda v: v != SILENT)).select("key", "votes").distinct()
    chosen = None
    for side in (is_good, ~is_good):
        part = distinct.where(side).orderBy("key").limit(max_examples // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most max_examples keys, so the broadcast is bounded; repeated texts give one example.
    vector = per_text(lambda: lambda t: features(t, buckets).tobytes(), "binary", pa.binary())
    examples = (docs.select(text.alias("text"), F.xxhash64(text).alias("key")).join(F.broadcast(chosen), "key")
                .dropDuplicates(["key"]).select(vector("text").alias("vector"), "votes").collect())
    x = np.frombuffer(b"".join(r["vector"] for r in examples), np.float32).reshape(-1, buckets)
    return QualityModel(*_fit(x, np.array([posterior[tuple(r["votes"])] for r in examples])))


def quality(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text is of good quality; 0 for null texts and texts without words."""
    return per_text(lambda: model.probability, "double", pa.float64())(text)
