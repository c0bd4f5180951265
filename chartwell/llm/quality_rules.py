"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs suit one kind of text and fail another. Here every measure's
threshold comes from its distribution within a language and source, held in a
quantile sketch. Sketches merge, so a small group borrows from the distribution
of its language, and that from everything. A document is kept when all its
measures lie within the fences of its group. Fences rest on distinct texts and on
the lower half of each distribution, so junk sets no limits for itself until it
is half of a group. Repeated lines and words are absent from most texts, so that
half holds nothing to learn from; there the least width decides.

Only built-in functions are used. Per-document work happens in array functions,
so texts are never exploded into rows, and the measures (a few numbers a
document) are stored before sketches and filter both read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
MIN_WORDS = 10
_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_MARKS = _SYMBOLS + ".,;:!?'\"()[]{}"  # no digits, hyphens or slashes: numbers and addresses are no junk

#: Measures and the least distance between a group's median and its fence.
SHARES: dict[str, tuple[Callable[[], Column], float]] = {
    "mark_share": (lambda: F.col("n_marks") / F.col("word_chars"), 0.02),
    "duplicate_line_share": (lambda: F.col("n_dup_lines") / F.col("n_lines"), 0.3),
    "repeat_share": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.15),
    "capital_share": (lambda: F.col("n_capitals") / F.col("word_chars"), 0.02),
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 0.5),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times within ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, as an array; empty for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(found: Column) -> Column:
    """Words inside five-word windows that occur at least twice, the first occurrence included."""
    n = F.size(found)
    window = F.transform(F.sequence(F.lit(0), n - WINDOW_WORDS),
                         lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW_WORDS)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
            lambda x: x["i"])))
        # Each window adds the words that the one before it does not hold.
        first = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("total"))
        step = lambda a, s: F.struct(s.alias("last"),
                                     (a["total"] + F.least(F.lit(WINDOW_WORDS), s - a["last"])).alias("total"))
        return F.aggregate(starts, first, step, lambda a: a["total"])

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    return F.when(n < WINDOW_WORDS, F.lit(0)).otherwise(_let(window, count))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
            source_column: str = "source") -> DataFrame:
    """Counts per document; a null text counts as empty."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    counted = _let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("repeat")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    by_line = _let(lines, lambda a: F.struct(F.size(a).alias("n"), F.size(F.array_distinct(a)).alias("distinct")))
    return docs.select(
        F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"),
        F.xxhash64(text).alias("text_key"), counted.alias("words"), by_line.alias("lines"),
        (F.length(text) - without(_SPACE)).alias("word_chars"), without(_SYMBOLS).alias("n_symbols"),
        without(_MARKS).alias("n_marks"), without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    ).select(
        "doc_id", "lang", "source", "text_key", F.col("words.n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeat").cast("long").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"), "n_marks", "n_capitals")


def thresholds(measured: DataFrame, even_at: int = 20, fence: float = 5.0) -> DataFrame:
    """Highest accepted value of each measure per ``lang, source``, null keys being groups of their own.

    Each text counts once in its group. The fence lies ``fence`` times the
    distance from the twentieth part to the median above the median. Every group
    mixes its own fence with that of its language, and a language with that of
    all documents: evenly at ``even_at`` distinct texts, and the more of its own
    the more texts it has, so one more text never changes the rules abruptly.
    """
    distinct = measured.where(F.col("n_words") > 0).dropDuplicates(["lang", "source", "text_key"])
    sketches = distinct.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(value()).alias(name) for name, (value, _) in SHARES.items()])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SHARES]]

    def fences(level: DataFrame, prefix: str, *keys: str) -> DataFrame:
        quantile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
        width = lambda name: fence * (quantile(name, 0.5) - quantile(name, 0.05))
        return level.select(*keys, (F.col("n") / (F.col("n") + even_at)).alias(f"{prefix}_weight"), *[
            (quantile(name, 0.5) + F.greatest(F.lit(least), width(name))).alias(f"{prefix}_{name}")
            for name, (_, least) in SHARES.items()])

    def mixed(prefix: str, name: str, wider: Column) -> Column:
        """Geometric mean, so that a language of very different sources hardly widens the fence of one."""
        weight = F.col(f"{prefix}_weight")
        return F.pow(F.col(f"{prefix}_{name}"), weight) * F.pow(wider, 1 - weight)

    own = fences(sketches, "own", "lang", "source")
    by_lang = fences(sketches.groupBy("lang").agg(*merged), "lang", F.col("lang").alias("of_lang"))
    overall = fences(sketches.agg(*merged).where("n > 0"), "all")
    joined = own.join(by_lang, own["lang"].eqNullSafe(by_lang["of_lang"])).join(F.broadcast(overall))  # one row
    return joined.select("lang", "source", *[
        mixed("own", name, mixed("lang", name, F.col(f"all_{name}"))).alias(f"max_{name}") for name in SHARES])


def within_limits() -> Column:
    """Whether all measures of a row lie within its limits; a few marks more in a short text say little."""
    chance = {"mark_share": "n_marks", "capital_share": "n_capitals"}  # counts, with twice their sampling error
    within = F.lit(True)
    for name, (value, _) in SHARES.items():
        error = 2 * F.sqrt(chance[name]) / F.col("word_chars") if name in chance else F.lit(0.0)
        within = within & (value() - error <= F.col(f"max_{name}"))
    return within


def apply_rules(docs: DataFrame, even_at: int = 20, fence: float = 5.0) -> DataFrame:
    """The counts of every row of ``docs`` with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words and those with over a
    fifth of their words in repeated windows, as null and empty texts. Repeated
    rows are judged alike, and columns beyond id, text, lang and source are ignored.
    """
    measured = measure(docs).checkpoint(eager=True)
    limits = thresholds(measured, even_at, fence).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(F.coalesce(within_limits(), F.lit(True))).alias("kept"))
