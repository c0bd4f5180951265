"""Published jobs: one function per query, taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the landed tables as Parquet
(``chart_entries.parquet``, ``author_origins.parquet``, ``landed_files.parquet``
and ``load_plan.parquet``).
"""
