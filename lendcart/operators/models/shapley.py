"""Exact Shapley values for a random forest's predicted probability.

The value of a feature subset is the forest's expected output when only those features are known.
Splits on other features follow both branches, weighted by their share of the training rows
(Lundberg et al., "Consistent Individualized Feature Attribution for Tree Ensembles", 2018).
A row's contributions sum to its probability minus the forest's expected value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.functions.names import quoted
from lendcart.operators.models.forest import Forest
from lendcart.plans.reuse import store

# Target chunk size, measured as rows * leaves.
CHUNK_CELLS = 20_000


class _Leaves:
    """Per-feature bounds and cover (fraction of training rows) for each leaf of a forest."""

    def __init__(self, forest: Forest, features: Sequence[str]):
        nodes = {(node.tree, node.node): node for node in forest.nodes}
        leaves = [node for node in forest.nodes if node.feature is None]
        n_trees = len({node.tree for node in leaves})
        shape = (len(features), 1, len(leaves))
        self.low = np.full(shape, -np.inf)
        self.high = np.full(shape, np.inf)
        self.cover = np.ones(shape)
        self.value = np.array([leaf.probability / n_trees for leaf in leaves])
        for leaf_index, child in enumerate(leaves):
            while child.node > 1:
                parent = nodes[child.tree, child.node // 2]
                index = features.index(parent.feature), 0, leaf_index
                self.cover[index] *= child.weight / parent.weight
                if child.node % 2:
                    self.low[index] = max(self.low[index], parent.threshold)
                else:
                    self.high[index] = min(self.high[index], parent.threshold)
                child = parent

    @property
    def average(self) -> float:
        return (self.cover.prod(axis=0) @ self.value).item()

    def explain(self, values: np.ndarray) -> np.ndarray:
        """Return each row's probability followed by its feature contributions.

        The input shape is ``(n_features, n_rows)``; the output is ``(n_rows, 1 + n_features)``.
        """
        in_bounds = (values[:, :, None] > self.low) & (values[:, :, None] <= self.high)
        effect = in_bounds - self.cover
        # A Shapley value is a feature's expected marginal contribution when each other feature is
        # known with probability t, integrated over [0, 1]. The integrand is a polynomial in t, so
        # Gauss-Legendre quadrature is exact.
        points, weights = np.polynomial.legendre.leggauss((len(values) + 1) // 2)
        integral = np.zeros(effect.shape)
        for t, weight in zip((points + 1) / 2, weights / 2):
            path_probs = self.cover + t * effect
            integral += weight * path_probs.prod(axis=0) / path_probs
        return np.vstack(
            [in_bounds.all(axis=0) @ self.value, (integral * effect) @ self.value]
        ).T


def explain_forest(forest: Forest, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``probability``, ``base_probability`` and a ``<feature>_contribution`` per feature.

    Features are binned by split threshold. Rows in the same bins have the same Shapley values,
    so these are computed once per distinct bin combination and joined back. The forest's
    thresholds bound the number of combinations.
    """
    leaves = _Leaves(forest, features)
    chunk_size = max(CHUNK_CELLS // len(leaves.value), 1)

    def explain(*columns: pd.Series) -> pd.Series:
        values = np.array(columns, dtype=float)
        chunks = np.array_split(
            values, range(chunk_size, values.shape[1], chunk_size), axis=1
        )
        return pd.Series([row for chunk in chunks for row in leaves.explain(chunk)])

    bin_cols = {
        f"_{name}_cell": _round_up_to_threshold(forest, name) for name in features
    }
    binned_df = df.withColumns(bin_cols)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    bins_df = binned_df.select(*bin_cols).distinct().repartition(n_cores)
    shapley_df = bins_df.withColumn(
        "_parts", F.pandas_udf(explain, "array<double>")(*bin_cols)
    )
    return binned_df.join(store(shapley_df), list(bin_cols)).select(
        *df.columns,
        F.col("_parts")[0].alias("probability"),
        F.lit(leaves.average).alias("base_probability"),
        *(
            F.col("_parts")[i].alias(f"{name}_contribution")
            for i, name in enumerate(features, 1)
        ),
    )


def _round_up_to_threshold(forest: Forest, feature: str) -> Column:
    """Round a feature up to the nearest threshold, or infinity, preserving all split decisions."""
    thresholds = sorted(
        {node.threshold for node in forest.nodes if node.feature == feature}
    )
    cases = " ".join(
        f"WHEN {quoted(feature)} <= {edge!r}D THEN {edge!r}D" for edge in thresholds
    )
    return (
        F.expr(f"CASE {cases} ELSE double('inf') END") if thresholds else F.lit(np.inf)
    )
