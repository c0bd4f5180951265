"""Helpers shared by the published jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartwell.session import fresh_dir
from chartwell.sources.tables import read_written, write_table


def publish(spark: SparkSession, name: str, df: DataFrame, partition_by: Sequence[str] = (),
            cluster_by: Sequence[str] = (), root: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` with its declared layout and return the stored rows.

    Without ``root`` the table goes to a fresh folder beneath the session's
    shared checkpoint folder. Columns come back in ``df``'s order.
    """
    path = f"{root.rstrip('/')}/{name}" if root else fresh_dir(spark, name)
    write_table(df, path, partition_by, cluster_by)
    return read_written(spark, path, df.schema).select(*df.columns)
