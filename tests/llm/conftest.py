"""Small documents that the corpus tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def prose(seed: int, n: int = 120) -> str:
    """Invented words in sentences, the same for the same seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3)))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids, and columns with clashing names."""
    rows = [(i, prose(i), "en", "a", 1) for i in range(30)] + [
        (100, None, "en", "a", 1), (101, "", None, "a", 1), (102, " \t\n", "en", None, None), (103, "one", "xx", "b", 1),
        (None, prose(3), "en", "a", 1), (None, None, None, None, None), (104, prose(5, 40_000), "en", "a", 1),
        (0, prose(0), "en", "a", 1), (0, prose(0), "en", "a", 1), (1, prose(77), "en", "a", 1)]
    clashes = ("fingerprint component_id group key row shard target votes quality kept score word n place chunk "
               "size piece length toxic item_id is_linked __id").split()
    return spark.createDataFrame([r + ("x",) * len(clashes) for r in rows],
                                 SCHEMA + "".join(f", `{c}` string" for c in clashes))
