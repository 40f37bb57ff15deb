"""Find near-duplicate candidates using a forest of prefix tries over MinHash signatures.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree encodes a text as a path of MinHash
symbols. Two texts with similarity ``s`` share a prefix of ``d`` symbols with probability ``s ** d``.
Each trie is stored as its sorted paths, so every subtree is a contiguous range.

The match prefix starts at the full path and is shortened until the forest reaches the target recall
at the similarity threshold. In sparse subtrees it is shortened further, which improves recall at
negligible cost. Dense subtrees stay at the depth required by the target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.llm.shingles import SYMBOL_BYTES
from lendcart.llm.text import to_utf8_buffers
from lendcart.plans.parallel import prepare_for_skew_join
from lendcart.plans.reuse import store


@dataclass(frozen=True)
class LshForest:
    """Configuration for an LSH forest of ``trees`` tries, each up to ``max_depth`` symbols deep.

    A pair exactly at the threshold is found with probability at least ``recall``. The match prefix
    is shortened by up to ``slack`` more symbols while its subtree has at most ``sparse_size`` texts.
    """

    trees: int = 32
    max_depth: int = 12
    recall: float = 0.9999
    slack: int = 1
    sparse_size: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.trees <= 256:
            raise ValueError("A forest has from 1 to 256 trees.")

    def depth(self, threshold: float) -> int:
        """Return the longest prefix length that meets the target recall. Paths need be no longer."""
        for depth in range(self.max_depth, 0, -1):
            if 1 - (1 - threshold**depth) ** self.trees >= self.recall:
                return depth
        raise ValueError(f"A recall of {self.recall} at {threshold} needs more trees.")


def find_candidate_buckets(
    nodes: DataFrame, forest: LshForest, depth: int
) -> DataFrame:
    """Map ``(node, signature)`` to ``(node, cells)`` for nodes with at least one candidate match.

    ``cells`` lists the node's buckets, each identified by the minimum node id in a matched subtree.
    Nodes that match in any tree share a bucket; those that match in many still share only a few.
    """
    min_depth = max(depth - forest.slack, 1)
    paths = store(
        _drop_singleton_paths(_sorted_paths(nodes, forest.trees, depth), min_depth)
    )
    prefixes = paths.withColumn(
        "depth", F.explode(F.lit(list(range(min_depth, depth + 1))))
    ).select(
        "node",
        "depth",
        F.substring("path", 1, 1 + SYMBOL_BYTES * F.col("depth")).alias("prefix"),
    )
    size = F.col("size")
    subtrees = (
        prefixes.groupBy("prefix", "depth")
        .agg(F.count("*").alias("size"), F.min("node").alias("cell"))
        .filter((size > 1) & ((size <= forest.sparse_size) | (F.col("depth") == depth)))
    )
    return (
        prefixes.join(prepare_for_skew_join(subtrees), ["prefix", "depth"])
        .repartition("node")
        .groupBy("node", F.substring("prefix", 1, 1).alias("tree"))
        .agg(F.min_by("cell", "depth").alias("cell"))
        .groupBy("node")
        .agg(F.collect_set("cell").alias("cells"))
    )


def _sorted_paths(nodes: DataFrame, n_trees: int, depth: int) -> DataFrame:
    """Return the sorted paths of all tries, each a tree index followed by MinHash symbols.

    Using ``node`` as a secondary sort key spreads a skewed path across multiple partitions.
    """
    width = depth * SYMBOL_BYTES
    paths = [
        F.concat(
            F.lit(bytes([tree])), F.substring("signature", tree * width + 1, width)
        )
        for tree in range(n_trees)
    ]
    return nodes.select(F.explode(F.array(*paths)).alias("path"), "node").orderBy(
        "path", "node"
    )


def _drop_singleton_paths(paths: DataFrame, depth: int) -> DataFrame:
    """Drop paths whose prefix at ``depth`` is unique. This typically removes nearly all paths."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            prefixes = to_utf8_buffers(batch["path"])[0].reshape(len(batch), -1)[
                :, : 1 + depth * SYMBOL_BYTES
            ]
            # Always keep the first and last paths, since they may match rows in adjacent batches.
            same_prefix = np.pad(
                (prefixes[1:] == prefixes[:-1]).all(axis=1), 1, constant_values=True
            )
            yield batch.filter(same_prefix[:-1] | same_prefix[1:])

    return paths.mapInArrow(filter_batches, "path binary, node long")
