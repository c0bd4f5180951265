"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word is a context: a Chinese restaurant whose customers are the words that
follow it. A new table there orders from the parent restaurants, which all
contexts share: the class of the next word given the class of the last one, then
the word within its class (a class is set by a word's last two bytes). Only tables
are customers of the parents. Gibbs sampling reseats customers in turn, and
predictions are averaged over the sampled seatings.

Word pairs and their counts grow with the corpus and never meet in one place. Each
chunk of documents lists its distinct words and pairs as keys, split over buckets
whose number follows the size of the corpus. A bucket sums what the chunks sent for
each key and returns the totals to the chunks that asked. However frequent a word
is, a chunk sends each of its pairs once.

The parents see the corpus through statistics of bounded size: tables for each pair
of classes, and for each class how many words have one table, two and so on.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import lower_words, stored

CLASSES = 512
END = b"\n"  # the token that ends every text and stands before its first word; no word is white space
SEATINGS = 4  # sampled seatings of each context that predictions average
STRENGTH = 1.0
_CHUNK_BYTES = 16 << 20
_BUCKET_BYTES = 32 << 20  # text whose keys share a bucket
_KEY_BITS = 56
_EXACT_COUNTS = 256  # larger counts share cells that grow by about a twentieth
_CELLS = 1 << 12
CHUNK_SCHEMA = "chunk long, doc_ids array<long>, held_out array<boolean>, sizes binary, tokens binary, words binary"
WORD, PAIR, TABLES, CLASS_PAIR, SEATED = range(5)  # kinds of rows
ASKED = "kind int, bucket int, chunk long, keys binary, amounts binary, place long, n long"
TOTALS = "kind int, bucket int, chunk long, totals binary, place long, words long, n long"


def word_class(word: bytes) -> int:
    return (word[-1] * 257 + (word[-2] if len(word) > 1 else 0)) % CLASSES


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from zero up as compressed bytes, their first bytes together, then their second ones."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, the same for the same input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _encode_chunk(docs: list[tuple[int | None, bool, bytes | None]]) -> pa.RecordBatch:
    """One row: the texts as word numbers, each ended by END, and the keys of the distinct words."""
    place: dict[bytes, int] = {END: 0}
    tokens, sizes = [], []
    for _, _, text in docs:
        words = lower_words(text)
        tokens += np.fromiter((place.setdefault(w, len(place)) for w in words), np.uint32, len(words)), [0]
        sizes.append(len(words) + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, place), np.uint64, len(place)) >> np.uint64(64 - _KEY_BITS)
    classes = np.fromiter(map(word_class, place), np.uint64, len(place))
    keys = hashes // np.uint64(CLASSES) * np.uint64(CLASSES) + classes  # a key's last bits are the word's class
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()),
        "doc_ids": pa.array([[d for d, _, _ in docs]], pa.list_(pa.int64())),
        "held_out": pa.array([[h for _, h, _ in docs]], pa.list_(pa.bool_())),
        "sizes": [pack(np.array(sizes))], "tokens": [pack(np.concatenate(tokens))], "words": [pack(keys)]})


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, size = [], 0
    for batch in batches:
        for doc_id, held, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
            docs.append((doc_id.as_py(), held.as_py(), text.as_py()))
            size += len(docs[-1][2] or b"")
            if size >= _CHUNK_BYTES:
                yield _encode_chunk(docs)
                docs, size = [], 0
    if docs:
        yield _encode_chunk(docs)


class _Chunk:
    """A chunk's tokens, distinct words and distinct pairs of neighbours, words and pairs in the order of their keys."""

    def __init__(self, row: dict):
        self.id, self.doc_ids, self.held_out = row["chunk"], row["doc_ids"], np.array(row["held_out"], bool)
        self.sizes, tokens, words = (unpack(row[c]) for c in ("sizes", "tokens", "words"))
        by_key = np.argsort(words)
        self.words, rank = words[by_key], np.empty_like(by_key)
        rank[by_key] = np.arange(len(words))
        self.tokens = rank[tokens]
        self.classes = self.words % CLASSES
        # Every text ends with END, which is also what stands before the next one's first word.
        pairs, of_token = np.unique(np.roll(self.tokens, 1) * len(words) + self.tokens, return_inverse=True)
        context, word = np.divmod(pairs, len(words))
        keys = (_mixed(_mixed(self.words[context].astype(np.uint64)) + self.words[word].astype(np.uint64))
                >> np.uint64(64 - _KEY_BITS)).astype(np.int64)
        by_key = np.argsort(keys)
        self.pairs, self.context, self.word = keys[by_key], context[by_key], word[by_key]
        rank = np.empty_like(by_key)
        rank[by_key] = np.arange(len(keys))
        self.pair_of_token = rank[of_token]


def _ask(kind: int, chunk: int, keys: np.ndarray, amounts: list[np.ndarray], buckets: int) -> dict[str, list]:
    """Rows that ask for the totals of sorted ``keys``, one for each bucket that holds any."""
    bucket = (keys >> (_KEY_BITS - 32)) * buckets >> 32
    found, start = np.unique(bucket, return_index=True)
    spans = [slice(a, b) for a, b in zip(start, [*start[1:], len(keys)])]
    return {"kind": [kind] * len(found), "bucket": found.tolist(), "chunk": [chunk] * len(found),
            "keys": [pack(np.diff(keys[s], prepend=0)) for s in spans],
            "amounts": [pack(np.concatenate([a[s] for a in amounts])) for s in spans],
            "place": [None] * len(found), "n": [None] * len(found)}


_ASKED_ARROW = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()),
                          ("amounts", pa.binary()), ("place", pa.int64()), ("n", pa.int64())])
_TOTALS_ARROW = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("chunk", pa.int64()), ("totals", pa.binary()),
                           ("place", pa.int64()), ("words", pa.int64()), ("n", pa.int64())])


def _total(asked: pa.Table) -> pa.Table:
    """Totals of one bucket for every chunk that asked, and how many keys have which total.

    Each reply holds, for the chunk's keys, whether this chunk is the one that
    answers for the key, then the totals of the amounts.
    """
    asked = asked.sort_by("chunk")
    kind, bucket, chunks = asked["kind"][0].as_py(), asked["bucket"][0].as_py(), asked["chunk"].to_pylist()
    keys = [np.cumsum(unpack(k.as_py())) for k in asked["keys"]]
    amounts = [unpack(a.as_py()).reshape(-1, len(k)) for a, k in zip(asked["amounts"], keys)]
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = [np.bincount(place, a, len(distinct)).astype(np.int64) for a in np.concatenate(amounts, axis=1)]
    answers = np.zeros(len(place), np.int64)
    answers[first] = 1
    ends = np.cumsum([len(k) for k in keys])
    replies = [pack(np.concatenate([answers[e - len(k):e], *(t[place[e - len(k):e]] for t in totals)]))
               for k, e in zip(keys, ends)]
    n = mean_tables(totals[-1]) if kind == TABLES else totals[-1]
    classes = distinct % CLASSES if kind != PAIR else np.zeros(len(distinct), np.int64)
    cells, of_key = np.unique((classes * _CELLS + count_cell(n))[n > 0], return_inverse=True)
    words, tokens = np.bincount(of_key, minlength=len(cells)), np.bincount(of_key, n[n > 0], len(cells)).astype(np.int64)
    rows, extra = [None] * len(chunks), [None] * len(cells)
    return pa.table({"kind": [kind] * (len(chunks) + len(cells)), "bucket": [bucket] * (len(chunks) + len(cells)),
                     "chunk": chunks + extra, "totals": replies + extra, "place": rows + cells.tolist(),
                     "words": rows + words.tolist(), "n": rows + tokens.tolist()}, schema=_TOTALS_ARROW)


def _replies(rows: pa.Table, kind: int, keys: int) -> np.ndarray:
    """What the buckets returned for a chunk's keys of one kind, in the order of the keys."""
    found = sorted((b, t) for k, b, t in zip(*(rows[c].to_pylist() for c in ("kind", "bucket", "totals"))) if k == kind)
    amounts = {SEATED: 1, TABLES: 3}.get(kind, 2)
    return np.concatenate([unpack(t).reshape(amounts, -1) for _, t in found], axis=1).reshape(amounts, keys)


def mean_tables(sampled: np.ndarray) -> np.ndarray:
    return (sampled + SEATINGS // 2) // SEATINGS


def seat(customers: np.ndarray, order: np.ndarray, discount: float,
         uniform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Tables taken when ``customers`` of one dish sit down one after another, for many dishes at once.

    A customer opens a table with a probability in proportion to ``order``, the
    weight of new tables times the parent's probability of the dish, and joins
    one in proportion to those seated. Beyond the first twenty, customers arrive in
    groups of a tenth of those seated, and a group opens its expected number of
    tables, rounded at random. ``uniform`` gives a random number from 0 to 1 for
    each of the dishes whose places it gets.
    """
    tables = (customers > 0).astype(float)
    seated, active = 1, np.flatnonzero(customers > 1)
    while len(active):
        group = max(1, seated // 10)
        opens = order[active] / (seated - discount * tables[active] + order[active])
        tables[active] += np.floor(np.minimum(group, customers[active] - seated) * opens + uniform(active))
        seated += group
        active = active[customers[active] > seated]
    return np.minimum(tables, customers)


def count_cell(n: np.ndarray) -> np.ndarray:
    """The cell of a count: itself up to 256, then steps of a twentieth."""
    large = _EXACT_COUNTS + np.floor(np.log(np.maximum(n, 1) / _EXACT_COUNTS) / math.log(1.05))
    return np.where(n <= _EXACT_COUNTS, n, large).astype(np.int64)


@dataclass(frozen=True)
class PitmanYorModel:
    """Averaged predictions of the shared parents, whose customers are the contexts' tables.

    All arrays are bounded by the number of classes and count cells.
    """

    next_class: np.ndarray  # log10 probability of a class after a class
    tables: np.ndarray  # tables of a word by class and count cell
    customers: np.ndarray  # customers by class
    escape: np.ndarray  # weight of new tables by class
    distinct: np.ndarray  # training words by class
    discount: float
    strength: float

    def word_given_class(self, n: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 probability of words with ``n`` customers within their class.

        Half of what new tables order goes to the class's known words in equal
        parts, half to words never seen.
        """
        cells = np.minimum(count_cell(n), self.tables.shape[1] - 1)
        seated = np.maximum(n - self.discount * self.tables[classes, cells], 0)
        new = self.escape[classes] * 0.5 / np.where(n > 0, np.maximum(self.distinct[classes], 1), 1)
        return np.log10((seated + new) / (self.customers[classes] + self.strength))


def sample_model(pairs: np.ndarray, cells: np.ndarray, sweeps: int = 12, burn_in: int = 4, strength: float = 1.0,
                 class_discount: float = 0.5, seed: int = 11) -> PitmanYorModel:
    """Gibbs sampling from class-pair counts and cells ``class, cell, words, tokens``."""
    rng = np.random.default_rng(seed)
    uniform = lambda dishes: rng.random(len(dishes))
    n, d = pairs.astype(float), class_discount
    total = n.sum(axis=1, keepdims=True)
    tables, shared, mean = (n > 0).astype(float), np.full(CLASSES, 1 / CLASSES), np.zeros_like(n)

    klass, cell, words, tokens = cells.T if len(cells) else np.zeros((4, 0), np.int64)
    once, twice = words[cell == 1].sum(), words[cell == 2].sum()
    discount = float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.95))
    by_class = lambda x: np.bincount(klass, x, minlength=CLASSES)
    count, distinct = np.round(tokens / np.maximum(words, 1)), by_class(words)
    word_tables, mean_tables = np.ones(len(words)), np.zeros(len(words))

    for sweep in range(sweeps):
        # The parent restaurant's customers are the tables of all contexts; its own new tables order evenly.
        ordered = tables.sum(axis=0)
        parent = seat(ordered, np.full(CLASSES, (strength + d * np.count_nonzero(ordered)) / CLASSES), d, uniform)
        shared = (ordered - d * parent + (strength + d * parent.sum()) / CLASSES) / (ordered.sum() + strength)
        new = strength + d * tables.sum(axis=1, keepdims=True)
        tables = seat(n.ravel(), (new * shared).ravel(), d, uniform).reshape(n.shape)
        open_word = strength + discount * by_class(words * word_tables)
        word_tables = seat(count, open_word[klass] * 0.5 / np.maximum(distinct[klass], 1), discount, uniform)
        if sweep >= burn_in:
            new = strength + d * tables.sum(axis=1, keepdims=True)
            mean += (n - d * tables + new * shared) / (total + strength) / (sweeps - burn_in)
            mean_tables += word_tables / (sweeps - burn_in)

    by_cell = np.zeros((CLASSES, int(cell.max(initial=0)) + 2))
    by_cell[klass, cell] = mean_tables
    return PitmanYorModel(np.log10(mean), np.maximum.accumulate(by_cell, axis=1), by_class(tokens),
                          strength + discount * by_class(words * mean_tables), distinct, discount, strength)


@dataclass(frozen=True)
class Counts:
    """Figures of all training texts."""

    tokens: int
    words: int
    discount: float  # of the word contexts

    def single(self, n: np.ndarray) -> np.ndarray:
        """Smoothed probability of words with ``n`` tokens, whatever stands before them."""
        return (n + 0.1) / (self.tokens + 0.1 * (self.words + 1))

    def sampled_tables(self, keys: np.ndarray, pairs: np.ndarray, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Tables of each pair, summed over the seatings.

        ``pairs``, ``contexts`` and ``words`` are the tokens of a pair and of its
        two words. New tables are weighted by the expected number of tables in the
        context and by the single word's probability. Random numbers follow from
        the key, so every chunk finds the same tables for a pair.
        """
        d = self.discount
        expected = math.gamma(STRENGTH + 1) / (d * math.gamma(STRENGTH + d)) * np.maximum(contexts, 1.0) ** d
        order = (STRENGTH + d * np.minimum(expected, np.maximum(contexts, 1))) * self.single(words)
        tables = (pairs > 0).astype(np.int64) * SEATINGS
        many = np.flatnonzero(pairs > 1)
        for seating in range(SEATINGS):
            state = _mixed(keys[many].astype(np.uint64) + np.uint64(seating + 1 << _KEY_BITS))

            def uniform(dishes: np.ndarray) -> np.ndarray:
                state[dishes] = _mixed(state[dishes] + np.uint64(0x9E3779B97F4A7C15))
                return (state[dishes] >> np.uint64(11)) / 2.0 ** 53

            tables[many] += seat(pairs[many], order[many], d, uniform).astype(np.int64) - 1
        return tables


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model of the rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` and ``perplexity``. Scores are log10 probabilities of whole texts: the
    base is a smoothed count of single words. A null or empty text is its end
    token alone. Without training rows everything is unknown. Repeated rows and
    null ids are scored like others.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), held_out.alias("held_out"),
                        F.col(text_column).cast("string").cast("binary").alias("text"))
    buckets = max(8, (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _BUCKET_BYTES)
    # Written once, so all steps see the same chunks even if a task is repeated.
    chunks = stored(texts.mapInArrow(_encode, CHUNK_SCHEMA), "language-chunks")

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                c = _Chunk(batch.slice(i, 1).to_pylist()[0])
                training = np.repeat(~c.held_out, c.sizes)
                for kind, keys, of_token in (WORD, c.words, c.tokens), (PAIR, c.pairs, c.pair_of_token):
                    n = np.bincount(of_token[training], minlength=len(keys))
                    yield pa.RecordBatch.from_pydict(_ask(kind, c.id, keys, [n], buckets), schema=_ASKED_ARROW)

    def totals(asked: DataFrame, label: str) -> DataFrame:
        return stored(asked.groupBy("kind", "bucket").applyInArrow(_total, TOTALS), label)

    def cells(found: DataFrame, kind: int) -> np.ndarray:
        """Rows ``class, cell, keys, their total`` for keys of one kind; their number is bounded."""
        rows = (found.where((F.col("kind") == kind) & F.col("chunk").isNull()).groupBy("place")
                .agg(F.sum("words").alias("words"), F.sum("n").alias("n")).toPandas().sort_values("place").to_numpy(np.int64))
        return np.column_stack([rows[:, 0] // _CELLS, rows[:, 0] % _CELLS, rows[:, 1:]])

    counted = totals(chunks.mapInArrow(ask_counts, ASKED), "language-counts")
    words, pairs = cells(counted, WORD), cells(counted, PAIR)
    once, twice = (int(pairs[pairs[:, 1] == n, 2].sum()) for n in (1, 2))
    counts = Counts(int(words[:, 3].sum()), int(words[:, 2].sum()), min(max(once / max(1, once + 2 * twice), 0.1), 0.95))

    def ask_tables(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        c = _Chunk(chunk.to_pylist()[0])
        (_, n), (answers, together) = _replies(replies, WORD, len(c.words)), _replies(replies, PAIR, len(c.pairs))
        tables = counts.sampled_tables(c.pairs, together, n[c.context], n[c.word])
        kept = pa.table({"kind": [SEATED], "bucket": [0], "chunk": [c.id], "keys": [None], "amounts": [pack(tables)],
                         "place": [None], "n": [None]}, schema=_ASKED_ARROW)
        tables = tables * answers  # each pair counts in one chunk only
        amounts = [np.bincount(side, tables, len(c.words)).astype(np.int64) for side in (c.context, c.word)]
        asked = pa.table(_ask(TABLES, c.id, c.words, amounts, buckets), schema=_ASKED_ARROW)
        by_class = np.bincount(c.classes[c.context] * CLASSES + c.classes[c.word], tables).astype(np.int64)
        seen = np.flatnonzero(by_class)
        blank = {f.name: pa.nulls(len(seen), f.type) for f in _ASKED_ARROW}
        return pa.concat_tables([kept, asked, pa.table(blank | {
            "kind": pa.array(np.full(len(seen), CLASS_PAIR), pa.int32()), "place": pa.array(seen, pa.int64()),
            "n": pa.array(by_class[seen], pa.int64())}, schema=_ASKED_ARROW)])

    def by_chunk(found: DataFrame) -> DataFrame:
        return found.where("chunk is not null").select("kind", "bucket", F.col("chunk").alias("of_chunk"), "totals")

    asked = stored(chunks.groupBy("chunk").cogroup(by_chunk(counted).groupBy("of_chunk")).applyInArrow(
        ask_tables, ASKED), "language-tables")
    tabled = totals(asked.where(F.col("kind") == TABLES), "language-parents")
    class_pairs = np.zeros(CLASSES * CLASSES)
    summed = asked.where(F.col("kind") == CLASS_PAIR).groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    class_pairs[summed["place"].to_numpy(np.int64)] = mean_tables(summed["n"].to_numpy(np.int64))
    model = docs.sparkSession.sparkContext.broadcast(
        sample_model(class_pairs.reshape(CLASSES, CLASSES), cells(tabled, TABLES), strength=STRENGTH))

    def score(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        c = _Chunk(chunk.to_pylist()[0])
        (_, n), (_, together) = _replies(replies, WORD, len(c.words)), _replies(replies, PAIR, len(c.pairs))
        (tables,) = _replies(replies, SEATED, len(c.pairs))
        _, in_context, as_word = _replies(replies, TABLES, len(c.words))
        parents = model.value.next_class[c.classes[c.context], c.classes[c.word]] + model.value.word_given_class(
            mean_tables(as_word), c.classes)[c.word]
        opened = STRENGTH + counts.discount * in_context[c.context] / SEATINGS
        by_pair = np.log10((together - counts.discount * tables / SEATINGS + opened * 10 ** parents)
                           / (STRENGTH + n[c.context]))
        starts = np.cumsum(c.sizes) - c.sizes
        by_text = lambda values: np.add.reduceat(values, starts)
        whole = by_text(by_pair[c.pair_of_token])
        return pa.table({
            "doc_id": pa.array(c.doc_ids, pa.int64()), "held_out": pa.array(c.held_out), "n_tokens": pa.array(c.sizes),
            "n_known": by_text((n[c.tokens] > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(whole), counts.tokens), pa.int64()),
            "base_score": by_text(np.log10(counts.single(n))[c.tokens]), "score": whole,
            "perplexity": 10 ** np.minimum(-whole / c.sizes, 300)})

    seated = asked.where(F.col("kind") == SEATED).withColumnRenamed("amounts", "totals")
    replies = by_chunk(counted).unionByName(by_chunk(tabled)).unionByName(by_chunk(seated))
    return chunks.groupBy("chunk").cogroup(replies.groupBy("of_chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double, perplexity double")
