"""Read and write UTF-8 text files with one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into ``value``, one row per line, including blank lines."""
    return spark.read.text(path)


def write_lines(
    df: DataFrame, column: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write one column as text. For sorted input, part file names follow the sort order."""
    df.select(column).write.mode(mode).text(path)
