"""Grouping spelling variants: a rare word one error away from a much more frequent one.

If two words differ by one inserted, deleted or replaced letter, then either the
first halves or the last halves of both are equal. Words are therefore dealt out
twice, once by their first half and once by their last, so that only words
sharing a half meet in one task, and no pairs are formed.

In a task, the words are searched with an FM-index: suffixes of the delimited
vocabulary in sorted order, where the suffixes that start with a given string
form one interval of ranks. The search matches the equal half exactly, letter by
letter from the end of the word, and then extends it across the other half,
allowing one error. For words that share their first half the same search runs
over reversed words, which together gives both directions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwell.llm.text import stored

LETTERS = "A-Za-zÀ-ÿ"  # one byte each in Latin-1, which the index relies on
MIN_LETTERS = 7
_HELD_WORDS = 300_000  # words counted in a task before they are passed on
_WORDS_PER_INDEX = 20_000


def count_words(docs: DataFrame, text_column: str = "text", min_count: int = 2) -> DataFrame:
    """``word, n`` for the runs of at least seven letters in whole texts, A-Z lower-cased; null texts have none."""
    run = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        batch_of = lambda: pa.RecordBatch.from_pydict({
            "word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for text in batch["text"]:
                counts.update(run.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
            if len(counts) > _HELD_WORDS:
                yield batch_of()
                counts.clear()
        yield batch_of()

    texts = docs.select(F.col(text_column).cast("string").cast("binary").alias("text"))
    return (texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


class SuffixIndex:
    """FM-index of distinct words, sorted by code point, each followed by a delimiter.

    Suffixes are compared up to their delimiter, equal ones by their word. So the
    whole words stand among the suffixes in the order of ``words``, and the number
    of delimiters before a rank tells which word starts there.
    """

    def __init__(self, words: list[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.ends = np.cumsum(sizes) - 1  # place of each word's delimiter
        self.starts = self.ends - sizes + 1
        letters = np.frombuffer("\0".join([*words, ""]).encode("latin-1"), np.uint8)
        alphabet, self.codes = np.unique(letters, return_inverse=True)  # the delimiter is code 0
        n = len(letters)
        left = np.repeat(self.ends, sizes) - np.arange(n)  # letters up to the delimiter
        key, width = np.zeros(n, np.int64), 7
        for k in range(width):
            key = key << 8 | np.where(left > k, letters[np.minimum(np.arange(n) + k, n - 1)], 0)
        rank = np.unique(key, return_inverse=True)[1]
        while width < sizes.max():  # rank by twice as many letters
            after = np.where(left > width, rank[np.minimum(np.arange(n) + width, n - 1)] + 1, 0)
            rank, width = np.unique(rank * (n + 1) + after, return_inverse=True)[1], 2 * width
        before = self.codes[np.argsort(rank, kind="stable") - 1]  # the letter before each suffix
        self.seen = np.zeros((n + 1, len(alphabet)), np.int32)  # how often each letter stands before earlier suffixes
        self.seen[np.arange(1, n + 1), before] = 1
        np.cumsum(self.seen, axis=0, out=self.seen)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.codes))[:-1]])

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes that have ``letter`` before those of ``low`` to ``high``."""
        return self.first[letter] + self.seen[low, letter], self.first[letter] + self.seen[high, letter]

    def one_error(self, word: np.ndarray, exact: np.ndarray, grow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(search, found word)`` one error away whose last ``exact`` letters are equal.

        ``word`` gives the word that each search starts from. With ``grow`` the
        found word has one more letter, otherwise one less or one replaced.
        """
        search, at = np.arange(len(word)), self.ends[word] - 1
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(self.ends))
        for k in range(exact.max(initial=0)):
            go = np.flatnonzero(exact > k)
            low[go], high[go] = self.extend(low[go], high[go], self.codes[at[go]])
            at[go] -= 1
        wrong = [np.zeros(0, np.int64)] * 4  # searches that have used their error: search, place, interval
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(search) or len(wrong[0]):
            # An interval of one holds the word itself alone.
            go = high - low > 1
            search, at, low, high = search[go], at[go], low[go], high[go]
            more = at >= self.starts[word[search]]  # letters of the word are left
            own = np.where(more, self.codes[at], 0)
            letters = self.seen[high] - self.seen[low]
            letters[:, 0] = 0
            growing = grow[search]
            letters[~growing & ~more] = 0
            letters[np.flatnonzero(~growing), own[~growing]] = 0
            row, letter = np.nonzero(letters)  # another letter inserted or in place of the word's own
            to, _ = self.extend(low[row], high[row], letter)
            cut = np.flatnonzero(~growing & more)  # the word's own letter left out
            wrong = [np.concatenate(x) for x in zip(
                wrong, (search[row], at[row] - ~growing[row], to, to + letters[row, letter]),
                (search[cut], at[cut] - 1, low[cut], high[cut]))]
            search, at, low, high = search[more], at[more], low[more], high[more]
            low, high = self.extend(low, high, self.codes[at])
            at = at - 1

            query, place, a, b = wrong
            done = place < self.starts[word[query]]
            starts = self.seen[a[done], 0]
            whole = self.seen[b[done], 0] > starts  # some word begins here
            found.append((query[done][whole], starts[whole]))
            query, place, a, b = (x[~done] for x in wrong)
            a, b = self.extend(a, b, self.codes[place])
            wrong = [x[b > a] for x in (query, place - 1, a, b)]
        pairs = np.unique(np.concatenate([q * len(self.ends) + w for q, w in found] or [np.zeros(0, np.int64)]))
        return pairs // len(self.ends), pairs % len(self.ends)


def _search_group(table: pa.Table) -> pa.Table:
    """For the words of one group: how many near words they have in it, and the most frequent of these."""
    _, place = np.unique(table["half"].to_numpy(), return_inverse=True)
    table = table.filter(pa.array(np.bincount(place)[place] > 1))  # alone with its half, a word finds nothing
    best: dict[str, tuple[int, tuple[int, str]]] = {}
    if table.num_rows:
        by_first = table["by_first"][0].as_py()
        turned = [w[::-1] if by_first else w for w in table["word"].to_pylist()]
        count = dict(zip(turned, table["n"].to_pylist()))
        words = sorted(count)
        number = {w: i for i, w in enumerate(words)}
        longer = table["longer"].to_numpy()
        first, last = longer // 2, longer - longer // 2
        grow = np.fromiter(map(len, turned), np.int64, len(turned)) < longer
        searches, others = SuffixIndex(words).one_error(np.array([number[w] for w in turned]),
                                                        first if by_first else last, grow)
        for search, other in zip(searches.tolist(), others.tolist()):
            mine, other = turned[search], words[other]
            if by_first and mine[:last[search]] == other[:last[search]]:
                continue  # their last halves are equal too, and the pair is counted there
            form = (-count[other], other[::-1] if by_first else other)
            near, so_far = best.get(mine, (0, form))
            best[mine] = near + 1, min(so_far, form)
        if by_first:
            best = {w[::-1]: found for w, found in best.items()}
    return pa.table({"word": pa.array(best, pa.string()), "near": pa.array([n for n, _ in best.values()], pa.int64()),
                     "minus_n": pa.array([f[0] for _, f in best.values()], pa.int64()),
                     "form": pa.array([f[1] for _, f in best.values()], pa.string())})


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word``, and ``n``, its count).

    ``n_near`` counts the words one error away. The most frequent of these (on a
    tie the first in code-point order) is the word's ``form`` if it is at least
    ``ratio`` times as frequent, and ``form_n`` is its count; otherwise both are
    null. ``root`` follows the forms to the last one, and is the word itself
    without a form. Words of fewer than two letters, or with letters that Latin-1
    lacks, are near to none. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    size = F.length("word")
    roles = [F.struct((size + more).alias("longer"), F.lit(by_first).alias("by_first"))
             for more in (0, 1) for by_first in (True, False)]
    dealt = (words.where((size > 1) & ~F.col("word").rlike("[^\u0001-\u00ff]"))
             .select("word", "n", F.explode(F.array(*roles)).alias("role")).select("word", "n", "role.*"))
    first = F.floor(F.col("longer") / 2).cast("int")
    half = F.when(F.col("by_first"), F.left("word", first)).otherwise(F.right("word", F.col("longer") - first))
    groups = 1 + 2 * words.count() // _WORDS_PER_INDEX
    dealt = dealt.withColumn("half", F.xxhash64("longer", half)).withColumn("group", F.pmod("half", F.lit(groups)))
    found = (dealt.groupBy("group", "by_first").applyInArrow(_search_group, "word string, near long, minus_n long, form string")
             .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best")))
    n_form = -F.col("best.minus_n")
    is_form = n_form >= ratio * F.col("n")
    known = stored(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, n_form).alias("form_n")), "spelling-forms")

    # Every round doubles the number of forms followed. Counts grow by ``ratio`` with each form, so chains are short.
    roots, moved = known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), 1
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        moved = roots.where("moved").count()
        roots = roots.drop("moved")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
