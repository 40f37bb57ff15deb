"""Split rows into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.functions.encoding import N_BUCKETS, hash_bucket
from lendcart.plans.reuse import materialize

DEFAULT_WEIGHTS = (0.9, 0.1)
DEFAULT_SEED = 42


def assign_splits(
    df: DataFrame,
    weights: tuple[float, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a ``side`` column of ``train`` or ``test``, roughly in proportion to ``weights``.

    With a ``key``, the split is determined by the key's hash, which is added as ``bucket``. Rows
    sharing a key get the same split on every run, with no shuffle. Null keys go to the test set.

    Without a key, each row is assigned at random. The assignment depends on row order, which
    Spark does not guarantee, so it is checkpointed before being returned.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"Weights must not be negative or all zero: {weights}.")
    train_fraction = weights[0] / sum(weights)
    if key is None:
        split = F.when(F.rand(seed) < train_fraction, "train").otherwise("test")
        return materialize(df.withColumn("side", split))
    split = F.when(
        F.col("bucket") < round(train_fraction * N_BUCKETS), "train"
    ).otherwise("test")
    return df.withColumn("bucket", hash_bucket(F.col(key), seed)).withColumn(
        "side", split
    )


def sides(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets from the output of ``assign_splits``."""
    return split_df.filter("side = 'train'"), split_df.filter("side = 'test'")


def split_train_test(
    df: DataFrame,
    weights: tuple[float, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return disjoint training and test sets that cover every row; see ``assign_splits``."""
    train, test = sides(assign_splits(df, weights, seed, key))
    return train.select(*df.columns), test.select(*df.columns)
