"""Checkpoint, store or cache DataFrames for reuse, in ways that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lendcart.plans.workspace import new_work_folder, ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared directory, and read it back.

    Unlike a checkpoint, a table has accurate size statistics. Use it for the lookup side of a
    join: Spark broadcasts it if it is under the broadcast threshold and shuffles otherwise.
    """
    path = path or new_work_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for an iterative step and unpersist it on exit.

    Lineage is preserved, so lost blocks are recomputed. An already cached DataFrame stays cached.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
