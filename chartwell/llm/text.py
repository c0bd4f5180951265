"""Splitting texts into words inside tasks, shared by the corpus operators.

Texts travel to Python as UTF-8 bytes. ``bytes.split()`` and ``bytes.lower()``
treat exactly the six ASCII white-space characters and A-Z, so words are the
runs matching ``[^\\x20\\x09-\\x0D]+`` at C speed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from chartwell.session import fresh_dir


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; a null text has none."""
    return text.lower().split() if text else []


def per_text(make: Callable[[], Callable[[bytes | None], object]], returns: DataType | str,
             arrow_type: pa.DataType) -> Callable[[Column | str], Column]:
    """A column function applying ``make()(text)`` to every text, batch by batch.

    ``make`` runs once in each Python worker task, so it can build caches or
    load a model there. Null texts are passed on as None.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            yield pa.array([apply(t.as_py()) for t in batch], arrow_type)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(run, returns)

    def column(text: Column | str) -> Column:
        return udf((F.col(text) if isinstance(text, str) else text).cast("string").cast("binary"))

    return column


def remembered(compute: Callable[[list[bytes]], list], with_mark: Callable[[object, int], object],
               total: Callable[[list], object], limit: int = 600_000) -> Callable[[bytes | None], object]:
    """Apply ``compute`` to a text's runs between white space, each distinct run once, and ``total`` the results.

    ``compute`` must not depend on the case of A-Z, except in texts with a "<",
    which may hold special tokens. The first ``limit`` runs are kept, which are
    the frequent ones; others are computed for each text anew, so memory stays
    bounded. For a word followed by a full stop or comma, ``with_mark`` extends
    the result of the bare word.
    """
    known: dict[bytes, object] = {}

    def apply(text: bytes | None):
        text = text or b""
        runs = text.split() if b"<" in text else text.lower().split()
        found = list(map(known.get, runs))
        if None in found:
            new = {r for r, value in zip(runs, found) if value is None}
            own = known if len(known) + 2 * len(new) <= limit else {}
            marked = [r for r in new if r[-1] in b".," and r[-2:-1].isalpha()]
            bare = {*new.difference(marked), *(r[:-1] for r in marked)}
            own.update((r, known[r]) for r in bare if r in known)
            bare = [r for r in bare if r not in own]
            own.update(zip(bare, compute(bare)))
            own.update([(r, with_mark(own[r[:-1]], r[-1])) for r in marked])
            found = [own[r] if value is None else value for r, value in zip(runs, found)]
        return total(found)

    return apply


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once beneath the shared checkpoint folder and read back, so no later step repeats its work."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named corpus table beneath ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
