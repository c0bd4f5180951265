"""Trained corpus operators on held-out examples, made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from chartwell.llm import language_model, licenses, quality_classifier, toxicity
from chartwell.llm.text import table
from tests.llm.conftest import prose


def test_quality_agrees_with_labels_it_never_saw(spark, tables_dir):
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = quality_classifier.train(docs)
    judged = docs.join(labels, "doc_id").select("quality", (quality_classifier.quality("text", model) >= 0.3).alias("kept"))
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right >= 0.98


def test_toxicity_on_held_out_documents(spark):
    insults = ["grobnak", "skulfen", "drivvox"]  # made-up insults
    rng, rows = random.Random(6), []
    for i in range(600):
        words = prose(i, 80).split()
        if i % 6 == 0:
            for at in rng.sample(range(80), 5):
                words[at] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 400").select("toxic", toxicity.toxicity("text", model).alias("p"),
                                                toxicity.toxic_passages("text", model).alias("passages")).collect()
    assert all((r["p"] >= 0.7) == bool(r["toxic"]) for r in scored)
    assert all(bool(r["passages"]) == bool(r["toxic"]) for r in scored)


def test_toxic_words_stay_known_with_more_labels_and_copies_add_none(spark):
    def lexicon(n):
        # Made-up insults: one in half of the toxic texts, one in a fifth of them and in few clean ones.
        rows, copied = [], prose(1, 60).split()
        for i in range(n):
            words = [w + "q" for w in prose(i + 10, 30).split()]
            if i % 10 == 0:
                words += ["grobnak"] * (i % 20 == 0) + ["skulfen"] * (i % 50 == 0)
                if i % 80 == 10:  # near copies of one text, each with a word of its own
                    words = copied[:30] + [f"own{i}"] + copied[30:]
            elif i % 500 == 1:
                words += ["skulfen"]
            rows.append((i, " ".join(words), int(i % 10 == 0)))
        docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
        return {w for w, score in model.words.items() if score > 0}

    assert lexicon(800) == lexicon(16_000) == {"grobnak", "skulfen"}


def test_licences_with_small_changes_and_without(spark):
    texts = {"Apache-2.0": "licensed under the Apache License version 2.0", "MIT": prose(1) + "\nReleased under the MIT license",
             "GPL-3.0": "This work is licensed under the GNU General Public License, version 3!", None: prose(2),
             "": "The license of the driver was released under pressure."}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    background = spark.createDataFrame([(i, prose(i)) for i in range(200)], "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in licenses.find_licenses(docs, licenses.train(background)).collect()}
    assert found == {0: "Apache-2.0", 1: "MIT", 2: "GPL-3.0"}


def test_usual_licence_texts_wrapped_and_on_one_line(spark):
    background = spark.createDataFrame([(i, prose(i)) for i in range(200)], "doc_id long, text string")
    model, rng = licenses.train(background), random.Random(9)
    cases = []
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            words = notice.split()
            if len(words) > 12:  # one word lost
                del words[rng.randrange(4, 8)]
            wrapped = "\n".join(" * " + " ".join(words[i:i + 11]) for i in range(0, len(words), 11))
            gap = " " if notice[-1] in ".:" else "\n"  # without an end mark, a notice has a line of its own
            cases += [(family, " ".join(words)), (family, f"{prose(5)}\n *\n{wrapped}\n *\n{prose(6)}"),
                      (family, f"{prose(7, 27)}{gap}{notice}{gap}{prose(8, 27)}")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {(r["doc_id"], r["family"]) for r in licenses.find_licenses(docs, model).collect()}
    missed = [case for i, case in enumerate(cases) if (i, case[0]) not in found]
    assert len(missed) <= 0.05 * len(cases), missed
    assert {cases[i][0] for i, _ in found} == set(licenses.NOTICES)
    assert licenses.find_licenses(background, model).count() == 0


def test_language_model_beats_single_words_on_held_out_texts(spark, data_root):
    docs = table(spark, os.path.join(data_root, "sf0.01"), "documents")
    scored = language_model.score_texts(docs, F.col("doc_id") % 10 == 0).where("held_out")
    base, score, tokens = scored.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert score / tokens > base / tokens + 0.2
