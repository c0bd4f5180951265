"""Readers for the landing-zone tables.

The landing zone holds five Parquet tables: ``chart_entries`` (one row per
landed book-list line, fields kept as text), ``author_origins`` (one row per
landed lookup line), ``landed_files`` (one row per landed file),
``load_plan`` (one row per expected file) and ``landed_csv`` (one row per stored
file version, with its bytes). Readers only name the table; the
optimizer prunes the columns each query uses and pushes its filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_entries")


def author_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "author_origins")


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def load_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_plan")


def landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_csv")
