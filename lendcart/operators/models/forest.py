"""A random forest represented as a table of nodes for auditing, pruning and scoring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.plans.bounded import collect_bounded, create_local_df
from lendcart.plans.workspace import new_work_folder

MAX_NODES = 2_000_000

NODE_SCHEMA = "tree int, node int, feature string, threshold double, probability double, weight double"

# The subset of Spark's saved random forest schema that describes the nodes.
SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
                    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""


class Node(NamedTuple):
    """A tree node. Node ``n`` routes values <= ``threshold`` to ``2n`` and others to ``2n + 1``.

    The root is node 1 and a leaf has no feature. ``weight`` is the number of the tree's
    bootstrap rows that reach the node, and ``probability`` is the fraction of them in class 1.
    """

    tree: int
    node: int
    feature: str | None
    threshold: float | None
    probability: float
    weight: float


class Forest:
    """The nodes of all trees. The node count is bounded by tree count and depth, not data size."""

    def __init__(self, nodes: Iterable[Node]):
        self.nodes = sorted(nodes)

    @classmethod
    def from_model(cls, spark: SparkSession, model: PipelineModel) -> Forest:
        """Extract the trees from a fitted pipeline. Spark only exposes them in a saved model."""
        assembler, classifier = model.stages
        path = new_work_folder(spark, "forest")
        classifier.save(path)
        saved_df = spark.read.schema(SAVED_NODE_SCHEMA).parquet(f"{path}/data")
        nodes_df = saved_df.select("treeID", "nodeData.*").selectExpr(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "impurityStats",
            "split.featureIndex",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        rows = {
            (row.treeID, row.id): row
            for row in collect_bounded(nodes_df, "tree nodes", MAX_NODES)
        }
        features = assembler.getInputCols()

        def traverse(tree: int, saved_id: int, node_id: int) -> Iterator[Node]:
            row = rows[tree, saved_id]
            weight = sum(row.impurityStats)
            prob = row.impurityStats[1] / weight if weight else 0.0
            if row.leftChild < 0:
                yield Node(tree, node_id, None, None, prob, weight)
            else:
                yield Node(
                    tree,
                    node_id,
                    features[row.featureIndex],
                    row.threshold,
                    prob,
                    weight,
                )
                yield from traverse(tree, row.leftChild, 2 * node_id)
                yield from traverse(tree, row.rightChild, 2 * node_id + 1)

        return cls(
            node
            for tree in range(classifier.getNumTrees)
            for node in traverse(tree, 0, 1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by ``save``."""
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(path)
        return cls(
            Node(*row) for row in collect_bounded(nodes_df, "tree nodes", MAX_NODES)
        )

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write all nodes as a Parquet table."""
        create_local_df(spark, self.nodes, NODE_SCHEMA).coalesce(1).write.mode(
            mode
        ).parquet(path)

    def decision_table(self, spark: SparkSession) -> DataFrame:
        """Return only the split conditions and leaf probabilities needed for scoring."""
        return create_local_df(spark, self.nodes, NODE_SCHEMA).select(
            "tree",
            "node",
            "feature",
            "threshold",
            F.when(F.col("feature").isNull(), F.col("probability")).alias(
                "probability"
            ),
        )

    def cut(self, max_depth: int, n_trees: int) -> Forest:
        """Return the first ``n_trees`` trees, pruned to ``max_depth``.

        Trees are grown independently and top-down, so the result is a valid forest for those
        hyperparameters, and one fit covers a whole grid of smaller configurations.
        """
        last_level_start = 2**max_depth
        return Forest(
            (
                node._replace(feature=None, threshold=None)
                if node.node >= last_level_start
                else node
            )
            for node in self.nodes
            if node.tree < n_trees and node.node < 2 * last_level_start
        )

    def probability(self, features: tuple[str, ...]) -> Column:
        """Return each row's mean leaf probability across trees, given all the feature columns."""
        node_index = {
            (node.tree, node.node): index for index, node in enumerate(self.nodes)
        }
        roots = [index for index, node in enumerate(self.nodes) if node.node == 1]
        depth = max(node.node for node in self.nodes).bit_length() - 1
        # Siblings are adjacent. A leaf is its own left child and routes every value left.
        left = np.array(
            [node_index.get((n.tree, 2 * n.node), i) for i, n in enumerate(self.nodes)]
        )
        thresholds = np.array(
            [n.threshold if n.feature else np.inf for n in self.nodes]
        )
        feature_idx = np.array(
            [features.index(n.feature) if n.feature else 0 for n in self.nodes]
        )
        probabilities = np.array([node.probability for node in self.nodes])

        def predict_probability(*columns: pd.Series) -> pd.Series:
            values = np.array(columns, dtype=float)
            row_idx = np.arange(values.shape[1])
            total = np.zeros(len(row_idx))
            for root in roots:
                current = np.full(len(row_idx), root)
                for _ in range(depth):
                    current = left[current] + (
                        values[feature_idx[current], row_idx] > thresholds[current]
                    )
                total += probabilities[current]
            return pd.Series(total / len(roots))

        return F.pandas_udf(predict_probability, "double")(*features)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by Gini importance, normalized per tree and averaged over the trees."""
    assembler, classifier = model.stages
    importances = zip(assembler.getInputCols(), classifier.featureImportances.toArray())
    ranked = enumerate(sorted(importances, key=lambda pair: (-pair[1], pair[0])), 1)
    return create_local_df(
        spark,
        ((*pair, rank) for rank, pair in ranked),
        "feature string, importance double, importance_rank int",
    )
