"""Run the stages of a corpus pipeline with checkpoints, so an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from lendcart.plans.reuse import store
from lendcart.sources.files import exists, list_names
from lendcart.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order and return ``documents`` and each stage's output, keyed by name.

    Attempt ``n`` of a stage writes to ``checkpoint_dir/name/n``. A stage with a successful attempt
    is read back instead of rerun, so use a separate directory for each corpus. Partial output from
    interrupted attempts is ignored but not deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    tables = {"documents": docs}
    for name, stage in stages:
        attempts = [
            f"{checkpoint_dir}/{name}/{n}"
            for n in list_names(spark, f"{checkpoint_dir}/{name}")
        ]
        if completed := [
            path for path in attempts if exists(spark, f"{path}/_SUCCESS")
        ]:
            docs = spark.read.parquet(completed[0])
        else:
            docs = store(
                stage(spark, docs, data_dir), f"{checkpoint_dir}/{name}/{len(attempts)}"
            )
        tables[name] = docs
    return tables
