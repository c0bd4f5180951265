"""Web archives, vector codes and spelling variants against round trips and brute force, odd rows included."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import io
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwell.llm import spelling, vector_codes, warc


def test_archives_give_back_every_page(spark, tmp_path):
    rng = random.Random(1)
    noise = "".join(chr(rng.randrange(32, 0x2000)) for _ in range(50_000))  # hardly compressible
    rows = [(i, f"https://a.example/{i}", f"<p>{i % 7 * i}</p>{noise[:i * 37 % 9000]}") for i in range(200)]
    rows += [(300, None, noise * 5), (301, "https://a.example/x\r\nEvil: 1", None), (302, "u", ""), (303, "u", noise * 5),
             (None, None, "no id"), (304, "u", "WARC/1.1\r\n\r\n"), (304, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    path = str(tmp_path / "archive")
    assert warc.write_warc(pages.repartition(3), path, max_file_bytes=100_000) == len(rows)
    largest = defaultdict(int)
    for i, _, html in rows:
        largest[html or ""] = max(largest[html or ""], i or 0)
    sha1 = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    want = sorted((f"<urn:page:{i}>", "response" if i in (None, largest[html or ""]) else "revisit",
                   len((html or "").encode()), sha1(html)) for i, _, html in rows)
    # Ranges that cut many records, and one longer than a file.
    for size in (20_000, 1 << 26):
        found = warc.read_warc(spark, path, range_bytes=size).collect()
        assert sorted((r["record_id"], r["record_type"], r["payload_bytes"], r["payload_digest"]) for r in found) == want
    pages_by_id = {f"<urn:page:{i}>": (html or "").encode() for i, _, html in rows}
    for r in found:
        holder = r["refers_to"] if r["record_type"] == "revisit" else r["record_id"]
        assert pages_by_id[holder] == pages_by_id[r["record_id"]]
        assert r["payload"] == (b"" if r["record_type"] == "revisit" else pages_by_id[r["record_id"]])
    assert {r["target_uri"] for r in found if r["record_id"] == "<urn:page:301>"} == {"https://a.example/x%0D%0AEvil:%201"}
    files = glob.glob(path + "/*")
    assert len(files) > 3 and all(gzip.open(f).read(8) == b"WARC/1.1" for f in files)


def test_a_record_begins_only_where_it_decodes():
    record = lambda text: b"WARC/1.1\r\n\r\n" + text
    false_start = b"\x1f\x8b\x08\x00 looks like a member \x1f\x8b"
    parts = [gzip.compress(record(false_start * k), 0) for k in range(1, 40)]  # stored as is, so the openings show
    data, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
    for step in (1, 50, 999):
        found = [m for a in range(0, len(data), step) for m in warc.members(io.BytesIO(data), a, a + step)]
        assert found == [record(false_start * k) for k in range(1, 40)]
    with pytest.raises(EOFError):
        list(warc.members(io.BytesIO(data[:ends[-1] - 20]), 0, len(data)))


def test_short_pages_are_stored_again_and_no_pages_give_no_archive(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", text) for i, text in enumerate(["same", "same", "longer", "longer"])],
                                  "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "a"), min_revisit_bytes=5)
    kinds = {r["record_id"]: r["record_type"] for r in warc.read_warc(spark, str(tmp_path / "a"), payloads=False).collect()}
    assert [kinds[f"<urn:page:{i}>"] for i in range(4)] == ["response", "response", "revisit", "response"]
    assert warc.write_warc(pages.limit(0), str(tmp_path / "b")) == 0
    assert warc.read_warc(spark, str(tmp_path / "b")).collect() == []


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing every part with every codebook entry, in plain integers."""
    rows = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows]
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in sorted(rows)[:entries]] for p in range(parts)]
    assign = lambda v: [min((far(cut(v, p), e), k) for k, e in enumerate(books[p])) for p in range(parts)]
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, _ in rows:
            for p, (_, k) in enumerate(assign(v)):
                members[p, k].append(cut(v, p))
        for (p, k), found in members.items():
            books[p][k] = [sum(x) // len(found) for x in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = {i: assign(v) for i, v, _ in rows}
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += sum(d for d, _ in codes[i])
    return {(i, "".join(f"{k:02x}" for _, k in codes[i]), sum(d for d, _ in codes[i]), by_label[label], digest)
            for i, _, label in rows}


@pytest.mark.parametrize("coarse", [False, True])
def test_vector_codes_match_a_full_comparison(spark, coarse):
    rng = random.Random(2)
    number = lambda: rng.randrange(-2, 3) / 256 if coarse else rng.gauss(0, 1)  # coarse ones tie often
    rows = [(i, [number() for _ in range(12)], rng.choice([None, 1, 1, 1, 2])) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(100)]  # one very common vector
    odd = [(2000, None, 1), (2001, [], 1), (2002, [1.0] * 11, 1), (2003, [None] + [1.0] * 11, 1),
           (-1, [float("nan")] + [1.0] * 11, 1), (-2, [float("inf")] + [1.0] * 11, None), (2004, [1.0] * 24, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit(1))
    shape = dict(parts=4, entries=16, rounds=2)
    got = vector_codes.compress_vectors(table, **shape).drop("label").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain_codes(rows, *shape.values())
    assert vector_codes.compress_vectors(table.limit(0)).collect() == []


def one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))): rng.choice([2, 3, 20, 30, 400, 5000]) for _ in range(700)}
    words |= {"a" * 3000: 2, "a" * 3001: 40, "漢字漢字": 50, "漢字漢": 2}
    found = {r["word"]: r for r in spelling.group_variants(
        spark.createDataFrame(list(words.items()), "word string, n long").withColumn("form", F.lit("own"))).collect()}
    assert found.keys() == words.keys()
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_error(w, v)] if 1 < len(w) < 10 and w[0] != "漢" else []
            for w in words}
    near |= {"a" * 3000: ["a" * 3001], "a" * 3001: ["a" * 3000]}
    near = {w: [v for v in others if len(v) > 1] for w, others in near.items()}
    form = {w: min(((-words[v], v) for v in others if words[v] >= 10 * words[w]), default=(None, None))
            for w, others in near.items()}
    for w, r in found.items():
        root = w
        while form[root][1]:
            root = form[root][1]
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (
            words[w], len(near[w]), form[w][1], form[w][0] and -form[w][0], root), w
    assert sum(form[f[1]][1] is not None for f in form.values() if f[1]) > 20  # some chains of forms
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_in_whole_texts(spark, odd_docs):
    texts = ["Abcdefg abcdefgh1Écharpes", "écharpes Écharpes ABCDEFG_abcdef " * 3000, None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("abcdefg", 3001), ("Écharpes", 3001), ("écharpes", 3000)}
    assert spelling.group_variants(spelling.count_words(odd_docs)).count() > 0
