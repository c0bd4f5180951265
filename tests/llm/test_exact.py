"""Corpus operators against brute force, exact round trips and the tokenizer library."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from chartwell.llm import (decontamination, language_model, near_duplicates, packing, quality_rules, sharding,
                           token_counts, toxicity)
from chartwell.llm.jobs import read_vocabulary
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " a ", "a a a a a a", "é b\nc\n\né b\n \nc|d", "a b c"]
    texts += [rng.choice(" \n").join(rng.choices("a b c d* é".split(), k=rng.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in quality_rules.apply_rules(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_thresholds_follow_the_group(spark):
    # In source "code" symbols are ordinary, in "news" they mark junk.
    rows = [(i, prose(i), "en", "news") for i in range(60)] + [(99, prose(99).replace(" ", " ## "), "en", "news")]
    rows += [(i, prose(i).replace(" ", " ## "), "en", "code") for i in range(100, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality_rules.apply_rules(docs).collect() if not r["kept"]} == {99}


def test_junk_sets_no_limit_for_itself(spark):
    # Made-up junk: three in ten texts of one source, and one text copied many times in the other.
    junk = lambda seed: prose(seed).replace(" ", " ## ")
    rows = [(i, junk(i) if i % 10 < 3 else prose(i), "en", "news") for i in range(200)]
    rows += [(i, junk(999) if i % 5 else prose(i), "en", "web") for i in range(1000, 1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r["doc_id"] for r in quality_rules.apply_rules(docs).collect() if not r["kept"]}
    assert dropped == {i for i, text, *_ in rows if "#" in text}


def test_fences_match_plain_quantiles_and_move_smoothly(spark):
    def plain(groups, own):
        def fence(values):
            low, mid = (sorted(values)[max(0, -(-len(values) * q // 100) - 1)] for q in (5, 50))
            return mid + max(0.5, 5 * (mid - low)), len(values) / (len(values) + 20)
        everything = [v for values in groups.values() for v in values]
        (mine, weight), (wide, wide_weight) = fence(groups[own]), fence(everything)
        return mine ** weight * (wide ** wide_weight * wide ** (1 - wide_weight)) ** (1 - weight)

    def limits(sizes):
        texts = {s: [prose(1000 * k + i) for i in range(n)] for k, (s, n) in enumerate(sizes.items())}
        docs = spark.createDataFrame([(i, t, "en", s) for s, found in texts.items() for i, t in enumerate(found)],
                                     "doc_id long, text string, lang string, source string")
        got = {r["source"]: r["max_word_length"] for r in quality_rules.thresholds(quality_rules.measure(docs)).collect()}
        lengths = {s: [sum(map(len, t.split())) / len(t.split()) for t in found] for s, found in texts.items()}
        assert all(abs(got[s] - plain(lengths, s)) < 1e-9 for s in sizes)
        return got["a"]

    assert abs(limits({"a": 49, "b": 90, "c": 1}) - limits({"a": 50, "b": 90, "c": 1})) < 0.1


def test_near_duplicates_match_all_pairs(spark):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rng, texts = random.Random(2), [None, "", "A b", "a B", "a b c"]
    for i in range(60):
        words = prose(i, 300).split()
        texts.append(" ".join(words))
        for _ in range(3):  # copies of copies, so that groups are chains
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(group) - 40
    kept = [r["doc_id"] for r in near_duplicates.keep_one_per_group(docs.union(docs)).collect()]
    assert sorted(kept) == sorted(set(group))


def test_decontamination_matches_every_window():
    rng = random.Random(3)
    items = [(i, prose(i, rng.randint(12, 60))) for i in range(40)]
    counts = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    index = decontamination.ItemIndex(items, 20)
    close = 0
    for seed in range(120):
        item = decontamination.words_of(items[seed % 40][1])
        for _ in range(seed % 3):
            item[rng.randrange(len(item))] = "changed"
        words = decontamination.words_of(prose(1000 + seed, 50)) + item + decontamination.words_of(prose(2000 + seed, 30))
        want = set()
        for i, text in items:
            own = decontamination.words_of(text)
            best = max(decontamination.similarity(counts(own), counts(words[a:a + len(own)]))
                       for a in range(len(words) - len(own) + 1))
            if best >= 0.8:
                want.add((i, round(best, 9)))
                close += best < 1
        assert {(i, round(s, 9)) for i, _, _, s in index.matches(" ".join(words), 0.8)} == want
    assert close > 3


def test_documents_shorter_than_an_item_match_it():
    counts = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    rng, found = random.Random(8), 0
    items = [(i, prose(i, 12 + i)) for i in range(60)]
    index = decontamination.ItemIndex(items, 20)
    for i, text in items:
        whole = decontamination.words_of(text)
        for words in (whole[:-1], whole[1:], whole[2:-2], whole[:(w := rng.randrange(len(whole)))] + whole[w + 1:]):
            alike = decontamination.similarity(counts(whole), counts(words))
            want = [(i, 0, len(words), alike)] if alike >= 0.8 else []
            assert index.matches(" ".join(words), 0.8) == want
            found += len(want)
    assert found > 150


def library_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(read_vocabulary()).encode(text, add_special_tokens=False).ids


def test_tokens_match_the_tokenizer_library():
    odd = ["don't I'LL x'S", "a <|endoftext|>b <|ENDOFTEXT|>", "é é İstanbul ΑΣ", "12345 ½ 漢字 🙂🙂!!",
           "a b\u0085c", "end. End, x.y ..,", "w" * 3000, "", prose(4)]
    encode, count = packing.run_encoder(read_vocabulary()), token_counts.text_counter(read_vocabulary())
    for text in odd:
        ids = library_ids(text)
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == ids, text[:40]
        assert count(text.encode()) == len(ids), text[:40]


def test_packing_is_whole_gapless_and_tight(spark):
    texts = [prose(i, 20 + i * i % 700) for i in range(300)] + [prose(1, 30_000), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, read_vocabulary()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*library_ids(text or ""), 1], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [(p["start"], p["length"]) for p in pieces] == [(a, len(ids[a:a + 4096])) for a in range(0, len(ids), 4096)]
        assert [p["ids_crc32"] for p in pieces] == [zlib.crc32(ids[a:a + 4096].tobytes()) for a in range(0, len(ids), 4096)]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 4096) + 1


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["hot"] * 200 + [prose(i // 3) for i in range(240)] + [prose(1000 + i) for i in range(400)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        places[texts[r["doc_id"]]].add(r["shard"])
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]].encode()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 8
    assert sum(len(p) > 1 for t, p in places.items() if t != "hot") <= 8  # of 81; "hot" outgrows a shard


def test_segments_match_their_definition():
    """Ruzzo and Tompa's segments: repeatedly take the best remaining run, here by brute force."""
    def plain(scores, low, high):
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)),
                   default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        return plain(scores, low, best[2]) + [(best[2], best[3] - 1)] + plain(scores, best[3], high)

    rng = random.Random(4)
    for _ in range(400):
        scores = [rng.choice([-0.25] * 3 + [rng.uniform(-1, 0), rng.uniform(0, 2)]) for _ in range(rng.randint(1, 25))]
        got = toxicity.segments([(i, s) for i, s in enumerate(scores) if s != -0.25])
        assert [(a, b) for a, b, _ in got] == plain(scores, 0, len(scores))
        assert all(abs(s - sum(scores[a:b + 1])) < 1e-9 for a, b, s in got)


def test_many_scattered_hits_are_scanned_in_linear_time():
    rng = random.Random(5)
    for step in (1, 9, 40):
        hits = [(i * step, rng.uniform(0.1, 3)) for i in range(200_000)]
        start = time.process_time()
        toxicity.segments(hits)
        assert time.process_time() - start < 4  # quadratic time would take hours


def test_language_model_is_a_distribution():
    rng = np.random.default_rng(5)
    n = language_model.CLASSES
    pairs = rng.poisson(0.05, (n, n))
    model = language_model.sample_model(pairs, np.array([[k, c, 5, 5 * c] for k in range(n) for c in (1, 2, 9)]))
    assert np.allclose((10 ** model.next_class).sum(axis=1), 1)
    classes = np.zeros(4, int)
    one, two, nine, new = 10 ** model.word_given_class(np.array([1, 2, 9, 0]), classes)
    assert abs(5 * (one + two + nine) + new - 1) < 1e-6 and one < two < nine


def test_tables_of_a_pair_follow_the_exact_seating_distribution():
    counts = language_model.Counts(tokens=1000, words=50, discount=0.7)
    context, word, d = 60, 200, 0.7
    expected = math.gamma(2) / (d * math.gamma(1 + d)) * context ** d
    order = (1 + d * expected) * float(counts.single(np.array(word)))
    for customers in (1, 2, 5, 15):
        chance = {1: 1.0}  # of each number of tables, one customer after another
        for seated in range(1, customers):
            after: dict[int, float] = {}
            for tables, p in chance.items():
                opens = order / (seated - d * tables + order)
                after[tables + 1] = after.get(tables + 1, 0) + p * opens
                after[tables] = after.get(tables, 0) + p * (1 - opens)
            chance = after
        full = lambda n: np.full(40_000, n)
        sampled = counts.sampled_tables(np.arange(40_000), full(customers), full(context), full(word))
        assert abs(sampled.mean() / language_model.SEATINGS - sum(t * p for t, p in chance.items())) < 0.02


def test_language_model_matches_a_plain_one(spark):
    # Every pair of neighbours occurs once, so each has one table in every seating.
    end, classes = language_model.END, language_model.CLASSES
    training = {i: f"s{i} the m{i} of e{i}" for i in range(60)}
    held = {100: "s3 THE m9 of", 101: "some new words", 102: "", 103: "the the of e5", 104: None}
    neighbours = lambda text: list(zip([end, *(words := [*(text or "").lower().encode().split(), end])], words))
    pairs = Counter(p for text in training.values() for p in neighbours(text))
    assert set(pairs.values()) == {1}
    n = Counter(word for _, word in pairs)

    matrix = np.zeros((classes, classes))
    for context, word in pairs:
        matrix[language_model.word_class(context), language_model.word_class(word)] += 1
    cells = Counter((language_model.word_class(w), count) for w, count in n.items())
    parents = language_model.sample_model(matrix, np.array([[k, c, words, words * c] for (k, c), words in sorted(cells.items())]))

    def probability(context, word):
        before, own = language_model.word_class(context), language_model.word_class(word)
        parent = 10 ** (parents.next_class[before, own] + parents.word_given_class(np.array([n[word]]), np.array([own]))[0])
        return (pairs[context, word] * (1 - 0.95) + (1 + 0.95 * n[context]) * parent) / (1 + n[context])

    docs = spark.createDataFrame([*training.items(), *held.items()], "doc_id long, text string").repartition(6)
    scored = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert len(scored) == 65
    for doc_id, text in (training | held).items():
        found, expected = scored[doc_id], neighbours(text)
        assert (found["n_tokens"], found["n_known"]) == (len(expected), sum(n[w] > 0 for _, w in expected))
        assert abs(found["score"] - sum(math.log10(probability(*p)) for p in expected)) < 1e-6
