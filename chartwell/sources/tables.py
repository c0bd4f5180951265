"""Stored tables: their layout, their names in the session catalog, and results kept by batch.

- ``write_table`` writes a table to a new folder, and ``publish_table`` gives its
  name to that folder. A rebuild that fails before it publishes leaves the
  previous table under the name, and a rebuilt table has no partitions (years)
  left over from earlier versions.
- ``write_batch`` keeps one folder per micro-batch of a stream. A batch that Spark
  replays after a stop overwrites its own folder, so its rows count once.

Old versions stay on storage until someone deletes them; nothing here does.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def clustered(df: DataFrame, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = (),
              split_by: Sequence[str] = ()) -> DataFrame:
    """Deal rows to tasks by ranges of the keys, sorted within each file.

    Files then cover ranges that barely overlap, so a filter on a clustering key
    skips most of them by their statistics. ``split_by`` are further keys that cut
    a very frequent one (a best-selling author) into several ranges.
    """
    keys = [*partition_by, *cluster_by]
    if not keys:
        return df
    return df.repartitionByRange(*keys, *split_by).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = (),
                split_by: Sequence[str] = ()) -> int:
    """Write ``df`` as Parquet to the new folder ``path``; returns its number of rows, counted while writing."""
    seen = Observation()
    rows = clustered(df, partition_by, cluster_by, split_by).observe(seen, F.count("*").alias("n"))
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    n = seen.get["n"]
    if partition_by and not n:  # a partitioned table without rows has no file to hold its columns
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").parquet(path)
    return n


def write_split(df: DataFrame, path: str, column: str, most: int = 2) -> None:
    """Write ``df`` to the new folder ``path``, partitioned by a ``column`` of at most ``most`` values.

    Each task keeps a file open per value. By default Spark would first sort all
    rows of the task by ``column``, which spills once they outgrow its memory. It
    also sorts a task's remaining rows as soon as the set number of files is open,
    so that number is one more than the values need.
    """
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, most + 1)
    try:
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
    finally:
        conf.set(writers, before)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table back; with a schema, an empty partitioned write reads as empty."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def new_version(root: str, name: str) -> str:
    """An unused folder beneath ``root`` for the next version of table ``name``."""
    return f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"


def publish_table(spark: SparkSession, name: str, path: str, columns: Sequence[str]) -> DataFrame:
    """Let the qualified ``name`` stand for the table written to ``path`` from now on, and read it by that name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    chosen = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {chosen} FROM parquet.`{path}`")
    return spark.table(name)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows in the table at ``path``, replacing what an earlier attempt at the batch left."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored batches of the table at ``path`` with their number in ``batch``; no rows before the first."""
    return open_table(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]), [BATCH])


def open_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """The table at ``path``, created without rows if there is none."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(schema).parquet(path)
