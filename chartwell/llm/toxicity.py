"""Toxic passages as maximum-scoring segments of token log-odds.

Training compares how many toxic and harmless documents hold each token. A
Dirichlet prior (one document, shared out like the labels) stands behind both
counts. A token scores its log-odds, less three of their standard errors, so a
word seen in a document or two says nothing, like one never learned. On top of
that every word costs the same small amount, which ends a passage where harmless
text begins. Near copies of one text share a single vote, so that the ordinary
words of a toxic text spread many times do not look toxic.

In a text, a linear-time scan (Ruzzo and Tompa, ISMB 1999) finds all segments
whose score no extension or part improves. As in sequence alignment, the best
segment of a harmless text follows an extreme-value distribution, which turns a
segment's score into the number of equally good segments expected by chance.
The evidence of the significant passages adds up to the document's score, which
is calibrated on the training documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import per_text

_WORD = re.compile(r"[^\W\d_]+")
_ORDINARY = -0.25  # what every word adds to a segment besides its log-odds
_STANDARD_ERRORS = 3.0
_MIXERS = np.random.default_rng(3).integers(1, 2**63, 5, np.uint64) * np.uint64(2) + np.uint64(1)


def tokens(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall(text.lower())


def segments(scored: list[tuple[int, float]], gap: float = _ORDINARY) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a sequence of words.

    ``scored`` lists words by position with their scores; all others score ``gap``
    (negative). Runs in time linear in the listed words.
    """
    # First and last word, cumulative score before and after, and the nearest earlier segment that starts from less.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in scored:
        before = total + gap * (place - at)
        total, at = before + score, place + 1
        if score <= 0:
            continue
        first, earlier = place, len(found) - 1
        while True:
            while earlier >= 0 and found[earlier][2] >= before:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][3] >= total:
                break
            first, _, before, _, onward = found[earlier]
            del found[earlier:]
            earlier = onward
        found.append((first, place, before, total, earlier))
    return [(first, last, after - before) for first, last, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores and the calibration that turns segment scores into a probability."""

    words: dict[str, float]  # tokens whose log-odds differ from zero
    decay: float  # extreme-value parameters: expected chance segments = rate * words * exp(-decay * score)
    rate: float
    intercept: float = -3.0
    slope: float = 1.0
    max_expected: float = 0.05

    def scored(self, found: list[str]) -> list[tuple[int, float]]:
        return [(i, s) for i, s in enumerate(map(self.words.get, found)) if s is not None]

    def passages(self, text: str | None) -> list[tuple[int, int, float, float]]:
        """Significant passages: first word, last word, score, segments as good expected by chance."""
        found = tokens(text or "")
        scale = self.rate * len(found)
        scored = [(a, b, s, scale * math.exp(-self.decay * s)) for a, b, s in segments(self.scored(found))]
        return [x for x in scored if x[3] <= self.max_expected]

    def evidence(self, text: str | None) -> float:
        """Log of one plus the summed negative log expectations of the significant passages."""
        return math.log1p(sum(-math.log(max(e, 1e-300)) for *_, e in self.passages(text)))

    def probability(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-(self.intercept + self.slope * self.evidence(text))))


def sketch(text: str) -> list[int]:
    """Five independent minimum hashes of the word pairs; near copies agree in most of them."""
    found = tokens(text)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in found), np.uint64, len(found))
    pairs = hashes[:-1] * np.uint64(31) + hashes[1:]
    if not len(pairs):  # too short to compare, so only like itself
        pairs = np.array([xxhash.xxh64_intdigest(text)], np.uint64)
    return ((pairs ^ pairs >> np.uint64(32)) * _MIXERS[:, None]).min(axis=1).view(np.int64).tolist()


def votes(sketches: np.ndarray) -> np.ndarray:
    """One divided by the number of texts alike, itself included, for each row of sketches.

    The median over the five hashes ignores both a passage shared by otherwise
    different texts and a hash changed by an edit.
    """
    alike = np.empty(sketches.shape)
    for k, column in enumerate(sketches.T):
        _, place, n = np.unique(column, return_inverse=True, return_counts=True)
        alike[:, k] = n[place]
    return 1 / np.median(alike, axis=1)


def _count_tokens(batches: Iterator[pa.RecordBatch], vote: dict[tuple[int, ...], float]) -> Iterator[pa.RecordBatch]:
    """Votes of the documents holding each token, by label, summed per batch."""
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic, own in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "sketch"))):
            weight, count = vote.get((toxic, *own), 1.0), counts[toxic]
            for w in set(tokens(text or "")):
                count[w] += weight
        found = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({
            "token": pa.array(found, pa.string()), "toxic": pa.array([counts[1][w] for w in found], pa.float64()),
            "clean": pa.array([counts[0][w] for w in found], pa.float64())})


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the evidence by Newton steps with a weak prior."""
    x = np.column_stack([np.ones_like(evidence), evidence])
    beta, ridge = np.array([-3.0, 1.0]), np.diag([1e-2, 1e-1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(max(beta[1], 0.0))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, prior_documents: float = 1.0,
          id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic`` 0/1) and the texts of ``docs``.

    At most ``max_labelled`` labelled ids, chosen by hash, are used. Rows with a
    null id or label are ignored and an id labelled both ways counts as toxic. All
    their tokens are learned, from whole texts. Texts repeated exactly count once,
    and near copies with the same label count as one. Other columns of ``docs`` are
    ignored. Without toxic or without harmless examples the model finds nothing.
    """
    sketches = per_text(lambda: lambda t: sketch(t.decode("utf-8", "replace") if t else ""), "array<long>",
                        pa.list_(pa.int64()))
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # The chosen ids are bounded by max_labelled, so broadcasting them is safe at any size of docs.
    examples = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
                .join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                .dropDuplicates(["text"]).withColumn("sketch", sketches("text")).checkpoint(eager=True))
    vote, sizes = {}, {}
    seen = examples.select("toxic", "sketch").toPandas()  # at most max_labelled rows of five numbers
    for toxic, own in seen.groupby("toxic")["sketch"]:
        rows = np.array(own.tolist(), np.int64)
        weights = votes(rows)
        sizes[toxic] = float(weights.sum())
        vote.update({(toxic, *k): w for k, w in zip(rows.tolist(), weights.tolist()) if w < 1})
    n_toxic, n_clean = sizes.get(1, 0.0), sizes.get(0, 0.0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 1.0, 1.0)

    shared_votes = docs.sparkSession.sparkContext.broadcast(vote)
    counts = (examples.mapInArrow(lambda batches: _count_tokens(batches, shared_votes.value),
                                  "token string, toxic double, clean double")
              .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    both = n_toxic + n_clean
    toxic, clean = (F.col(name) + prior_documents * n / both for name, n in (("toxic", n_toxic), ("clean", n_clean)))
    log_odds = (F.log(toxic / (n_toxic + prior_documents - F.col("toxic")))
                - F.log(clean / (n_clean + prior_documents - F.col("clean"))))
    certain = F.abs(log_odds) - _STANDARD_ERRORS * F.sqrt(1 / toxic + 1 / clean)
    # Only tokens with clear log-odds come back: fewer than the labelled sample has words.
    learned = counts.where(certain > 0).select("token", (F.signum(log_odds) * certain).alias("score"))
    words = {r["token"]: r["score"] + _ORDINARY for r in learned.collect()}

    # How the words of harmless text score fixes the extreme-value distribution.
    raw = ToxicityModel(words, 1.0, 1.0)

    def chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[int] = Counter()
            for text in batch["text"].to_pylist():
                found = tokens(text or "")
                own = [round(10 * s) for _, s in raw.scored(found)]
                seen.update(own)
                seen[round(10 * _ORDINARY)] += len(found) - len(own)
            yield pa.RecordBatch.from_pydict({"score": pa.array(seen, pa.int64()), "n": pa.array(seen.values(), pa.int64())})

    seen = (examples.where("toxic = 0").mapInArrow(chance, "score long, n long").groupBy("score").agg(F.sum("n").alias("n"))
            .toPandas())  # one row per tenth of a score
    scores, numbers = seen["score"].to_numpy(float) / 10, seen["n"].to_numpy(float)
    # One more toxic word than was seen keeps the distribution defined.
    scores = np.append(scores, np.mean([s for s in words.values() if s > 0] or [1.0]))
    share = np.append(numbers, 1.0) / (numbers.sum() + 1)
    model = ToxicityModel(words, _decay(scores, share), float(share[scores > 0].sum()))

    evidence = per_text(lambda: lambda t: model.evidence(t.decode("utf-8", "replace") if t else None), "double",
                        pa.float64())
    found = examples.select(evidence("text").alias("evidence"), "toxic").toPandas()  # at most max_labelled rows
    intercept, slope = _calibrate(found["evidence"].to_numpy(), found["toxic"].to_numpy())
    return replace(model, intercept=intercept, slope=slope)


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive ``x`` at which the mean of ``exp(x * score)`` is one; small if harmless text scores above zero."""
    low, high = 1e-3, 1.0
    value = lambda x: float((share * np.exp(np.minimum(x * scores, 700))).sum()) - 1
    while value(high) < 0:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if value(mid) < 0 else (low, mid)
    return high


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the lowest score."""
    return per_text(lambda: lambda t: model.probability(t.decode("utf-8", "replace") if t else None), "double",
                    pa.float64())(text)


def toxic_passages(text: Column | str, model: ToxicityModel) -> Column:
    """The significant passages of a text, as word ranges with their score and chance expectation."""
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()),
                               ("expected", pa.float64())]))
    names = ("first_word", "last_word", "score", "expected")
    make = lambda: lambda t: [dict(zip(names, p)) for p in model.passages(t.decode("utf-8", "replace") if t else None)]
    return per_text(make, "array<struct<first_word int, last_word int, score double, expected double>>", kind)(text)
