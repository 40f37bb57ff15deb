"""Read-only helpers for Hadoop-compatible file systems (HDFS, object store or local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding hidden entries that Spark ignores.

    Returns an empty list if the directory does not exist.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_total_and_max_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total and maximum size in bytes of the files Spark would read at ``path``."""
    files_df = spark.read.format("binaryFile").load(path)
    total_bytes, max_bytes = files_df.selectExpr("sum(length)", "max(length)").first()
    return total_bytes or 0, max_bytes or 0
