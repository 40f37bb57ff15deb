"""Predefined queries over a directory of the standard tables, using default settings.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files use a
new directory under ``spark.checkpoint.dir`` unless ``out_dir`` is given. Where a result can be
expressed in plain SQL, the sibling ``*_sql`` module provides a DuckDB reference implementation as
an independent test.
"""
