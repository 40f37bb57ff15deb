"""Read catalog tables and Parquet tables stored in a data directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendcart.functions.names import quoted


def scan_table(
    spark: SparkSession, table: str, database: str | None = "default"
) -> DataFrame:
    """Read a full catalog table without changing the session's current database.

    Uses the session's catalog, so Hive tables are readable when Hive support is enabled.
    Pass ``database=None`` for a temporary view or a name that is already qualified.
    """
    return spark.table(
        table if database is None else f"{quoted(database)}.{quoted(table)}"
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def in_catalog(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[tuple[str, str]]:
    """Temporarily register a Parquet table in the catalog and yield its ``(table, database)``.

    Uses a global temporary view that is dropped on exit, so the metastore is not modified.
    """
    table = f"{name}_{uuid.uuid4().hex}"
    read_table(spark, data_dir, name).createGlobalTempView(table)
    try:
        yield table, spark.conf.get("spark.sql.globalTempDatabase")
    finally:
        spark.catalog.dropGlobalTempView(table)
