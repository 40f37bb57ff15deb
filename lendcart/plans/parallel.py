"""Improve parallelism for under-partitioned inputs, skewed joins and many small jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.plans.reuse import store

MAX_CONCURRENT_JOBS = 8

# Only the most frequent keys are salted. A key past this cap has at most 1/MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000_000

Result = TypeVar("Result")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer than half as many partitions as there are cores.

    Large inputs are returned unchanged, so this never adds a shuffle at scale.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() < n_cores else df


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a table that was just grouped by its join key to enable skew join optimization.

    Otherwise Spark reuses the existing partitioning and cannot split a hot key on the other side
    across tasks, which requires a new shuffle on both sides.
    """
    return lookup_df.hint("rebalance")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, id_col: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting hot keys by ``id_col`` to spread them across tasks.

    Finding the hot keys takes an extra pass over ``df``. Only the ``lookup_df`` rows for those
    keys are replicated.
    """
    counts = df.groupBy(key).agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
    hot = F.broadcast(
        store(counts.filter("_salts > 1").sort(F.desc("_salts")).limit(MAX_HOT_KEYS))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    left, right = (
        side_df.join(hot, key, "left").withColumn("_salt", salt).drop("_salts")
        for side_df, salt in (
            (df, F.pmod(F.xxhash64(id_col), n_salts)),
            (lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )
    )
    return left.join(right, [key, "_salt"], how).drop("_salt")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
