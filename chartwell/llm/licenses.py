"""Licence notices in documents, found by a trained paragraph classifier.

Each licence family is described by its usual notices. A sparse logistic
regression over word one- to three-grams learns them from altered copies, next
to ordinary sentences of the corpus as the unknown class. The class probabilities
are calibrated on copies kept out of training, and a prediction stands only if
the paragraph also resembles a notice of the predicted family.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices and main paragraphs of each licence family. "BSD" stands for the terms that its two forms share.
NOTICES = {
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "Licensed under the Simplified BSD License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide.",
        "Released into the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
UNKNOWN = "unknown"
_WORD = re.compile(r"[^\W_]+")
_PARAGRAPH = re.compile(r"\n(?:[^\w\n]*\n)+")  # lines without a word, such as bare comment marks, part paragraphs
_SENTENCE = r"(?<=[.!?])\s+"
RESULT_SCHEMA = "doc_id long, paragraph int, family string, probability double, similarity double"


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def grams(words: list[str]) -> list[tuple[str, ...]]:
    """Word one-, two- and three-grams."""
    return [tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _altered(notice: str, rng: random.Random, filler: list[str]) -> list[str]:
    """A copy of a notice with up to two words dropped or replaced and up to four added at its ends."""
    words = words_of(notice)
    for _ in range(rng.choice((0, 0, 1, 1, 2))):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice(([], [rng.choice(filler)]))
        if not words:
            return words_of(notice)
    extra = lambda: [rng.choice(filler) for _ in range(rng.choice((0, 0, 0, 1, 2)))]
    return extra() + words + extra()


@dataclass
class LicenseModel:
    families: list[str]  # the unknown class is the last
    vocabulary: dict[tuple[str, ...], int]
    weights: np.ndarray  # gram x class; the last two rows: strange words, bias
    temperature: float = 1.0
    min_probability: float = 0.5
    min_similarity: float = 0.6
    known: frozenset[str] = field(default_factory=frozenset)
    telling: frozenset[str] = field(default_factory=frozenset)  # every text that resembles a notice holds one of these
    templates: dict[str, list[Counter]] = field(default_factory=dict)

    @cached_property
    def longest(self) -> int:
        """Words of the longest notice."""
        return max(t.total() for found in self.templates.values() for t in found)

    def vector(self, words: list[str]) -> tuple[list[int], list[float]]:
        """Columns and values: grams scaled by the root of the length, and the share of strange words."""
        found = [i for g in grams(words) if (i := self.vocabulary.get(g)) is not None]
        strange = sum(w not in self.known for w in words) / max(1, len(words))
        scale = 1 / np.sqrt(max(1, len(words)))
        return [*found, len(self.vocabulary), len(self.vocabulary) + 1], [scale] * len(found) + [strange, 1.0]

    def probabilities(self, words: list[str]) -> np.ndarray:
        at, values = self.vector(words)
        logits = np.array(values) @ self.weights[at] / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def similarity(self, words: list[str], family: str) -> float:
        """Dice similarity of the words to the family's closest notice."""
        own = Counter(words)
        return max(2 * sum((own & t).values()) / (len(words) + sum(t.values())) for t in self.templates[family])

    def may_match(self, words: list[str]) -> bool:
        """False where no notice can be as similar as asked for: too long a text, or too few known words."""
        part = self.min_similarity / (2 - self.min_similarity)  # of both texts' words must be shared
        return 0 < len(words) <= self.longest / part and sum(w in self.known for w in words) >= part * len(words)

    def classify(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, probability and similarity, or None where no licence is recognised."""
        if not self.may_match(words):
            return None
        p = self.probabilities(words)
        best = int(p.argmax())
        if best == len(self.families) - 1 or p[best] < self.min_probability:
            return None
        alike = self.similarity(words, self.families[best])
        return (self.families[best], float(p[best]), alike) if alike >= self.min_similarity else None

    def notices(self, text: str) -> Iterator[tuple[str, float, float]]:
        """The notice that a paragraph is, or else those among its sentences, or else among a sentence's lines."""
        words = words_of(text)
        if self.telling.isdisjoint(words):
            return
        if found := self.classify(words):
            yield found
            return
        parts = re.split(_SENTENCE, text)
        if len(parts) == 1:
            parts = text.split("\n")
        if len(parts) > 1:
            for part in parts:
                yield from self.notices(part)


def _telling_words(templates: dict[str, list[Counter]], usual: Counter, min_similarity: float) -> frozenset[str]:
    """Each notice's words but for the commonest, which are too few to make a text resemble it."""
    part, found = min_similarity / (2 - min_similarity), set()
    for notice in (t for notices in templates.values() for t in notices):
        ranked = sorted(notice.elements(), key=lambda w: (-usual[w], w))
        found.update(ranked[int(np.ceil(part * len(ranked))) - 1:])
    return frozenset(found)


def train(docs: DataFrame, notices: dict[str, list[str]] | None = None, copies: int = 20, max_ordinary: int = 2_000,
          max_sentences: int = 6_000, steps: int = 200, seed: int = 7, text_column: str = "text") -> LicenseModel:
    """Learn the notices against at most ``max_sentences`` sentences from ``max_ordinary`` documents of ``docs``.

    Both are chosen by hash, from whole texts. Sentences that resemble a notice are left out of the unknown class. An empty
    ``docs`` leaves only words without meaning as ordinary text.
    """
    notices, rng = notices or NOTICES, random.Random(seed)
    families = [*sorted(notices), UNKNOWN]
    known = frozenset(w for texts in notices.values() for t in texts for w in words_of(t))
    templates = {f: [Counter(words_of(t)) for t in texts] for f, texts in notices.items()}
    vocabulary = {g: i for i, g in enumerate(sorted({g for ts in notices.values() for t in ts for g in grams(words_of(t))}))}
    model = LicenseModel(families, vocabulary, np.zeros((len(vocabulary) + 2, len(families))), known=known,
                         templates=templates)

    key = F.xxhash64(F.col(text_column))
    wanted = docs.where(F.length(text_column) > 0).select(key.alias("key")).distinct().orderBy("key").limit(max_ordinary)
    # At most max_ordinary keys are broadcast. Sentences much longer than any notice never reach the classifier.
    sentence = F.explode(F.split(F.col("text"), r"\n|(?<=[.!?])\s+")).alias("sentence")
    chosen = (docs.select(key.alias("key"), F.col(text_column).cast("string").alias("text"))
              .join(F.broadcast(wanted), "key").dropDuplicates(["key"]).select(sentence)
              .where(F.length("sentence").between(1, 2000)).distinct()
              .orderBy(F.xxhash64("sentence"), "sentence").limit(max_sentences).collect())
    ordinary = [w for r in chosen if (w := words_of(r["sentence"]))]
    ordinary = [w for w in ordinary if not model.may_match(w)
                or max(model.similarity(w, f) for f in templates) < model.min_similarity]
    usual = Counter(w for s in ordinary for w in s)
    model.telling = _telling_words(templates, usual, model.min_similarity)
    filler = sorted(usual) or ["lorem", "ipsum"]
    ordinary += [[rng.choice(filler + sorted(known)) for _ in range(rng.randint(1, 15))] for _ in range(500)]

    examples = [(w, len(families) - 1) for w in ordinary]
    examples += [(_altered(t, rng, filler), k) for k, f in enumerate(families[:-1]) for t in notices[f]
                 for _ in range(copies)]
    rng.shuffle(examples)
    held, used = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    _fit(model, used, steps)
    model.temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0), key=lambda t: _loss(model, held, t))
    return model


def _fit(model: LicenseModel, examples: list[tuple[list[str], int]], steps: int) -> None:
    """Multinomial logistic regression on sparse rows with adaptive gradient steps."""
    rows = [model.vector(w) for w, _ in examples]
    sizes = [len(a) for a, _ in rows]
    row, row_starts = np.repeat(np.arange(len(rows)), sizes), np.cumsum([0, *sizes[:-1]])
    column, value = np.concatenate([a for a, _ in rows]).astype(int), np.concatenate([v for _, v in rows])[:, None]
    by_column = np.argsort(column, kind="stable")
    used, column_starts = np.unique(column[by_column], return_index=True)
    target = np.eye(len(model.families))[[k for _, k in examples]]
    seen = np.full_like(model.weights, 1e-6)
    for _ in range(steps):
        logits = np.add.reduceat(value * model.weights[column], row_starts)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(rows)
        gradient = 1e-5 * model.weights
        gradient[used] += np.add.reduceat((value * error[row])[by_column], column_starts)
        seen += gradient ** 2
        model.weights -= 0.5 * gradient / np.sqrt(seen)


def _loss(model: LicenseModel, examples: list[tuple[list[str], int]], temperature: float) -> float:
    model.temperature = temperature
    return -sum(np.log(model.probabilities(w)[k] + 1e-12) for w, k in examples) / max(1, len(examples))


def find_licenses(docs: DataFrame, model: LicenseModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per recognised notice: document, paragraph number, family, probability and similarity.

    Paragraphs are parted by blank lines, so a notice may be wrapped. One that is
    no notice as a whole may hold several, each a row. Null and empty texts have
    none; repeated rows are reported as often as they occur.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64())
        for batch in batches:
            rows = [(d.as_py(), i, *found) for d, t in zip(batch["doc_id"], batch["text"])
                    for i, p in enumerate(_PARAGRAPH.split(t.as_py() or "")) for found in model.notices(p)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "paragraph", "family", "probability", "similarity"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(scan, RESULT_SCHEMA)
