"""Verify LSH candidates with exact Jaccard similarity, without materializing a row per pair.

A hot LSH bucket, one with many texts, usually comes from near-duplicates or from boilerplate that
unrelated texts share. Both cases are resolved in time linear in the bucket's size:

* Texts close to the consensus shingle set of their primary (lowest) bucket are similar to each
  other by the triangle inequality. They form a *clique*.
* A text with too many shingles that occur in no other hot-bucket text cannot be similar to any of
  them, so it is pruned from its hot buckets.

All other pairs are compared on their full shingle sets by matrix multiplication, each in the lowest
bucket that it shares. A bucket is split into blocks, and a *tile* of two blocks is one unit of
work. Tiles whose pairs all lie in one clique, or in one lower bucket, are skipped.

The ``cells`` column holds a text's buckets, ``crowds`` its hot buckets and ``home`` its primary
bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.llm.arrays import sizes_to_offsets
from lendcart.llm.expressions import indices
from lendcart.llm.frames import get_rows_per_salt
from lendcart.llm.lsh_forest import LshForest
from lendcart.llm.shingles import IntegerSets, hash_shingles
from lendcart.llm.text import Columns, map_texts
from lendcart.plans.parallel import prepare_for_skew_join
from lendcart.plans.reuse import store

MIN_CROWD = 64

# A primary bucket's consensus is the majority vote of about this many texts, sampled by hash.
CONSENSUS_SAMPLE_SIZE = 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingles have Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` words split on ASCII whitespace, with A-Z lowercased. A block
    has up to about ``block_texts`` texts and ``block_bytes``; neither limit affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    forest: LshForest = LshForest()
    block_texts: int = 1024
    block_bytes: int = 2 << 20

    def sets(self, texts: pa.ChunkedArray) -> IntegerSets:
        """Return the set of shingle hashes for each text."""
        return IntegerSets(*hash_shingles(texts.combine_chunks(), self.shingle_words))


def verify_candidates(
    candidates: DataFrame,
    add_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify the candidates and return zero or more ``(node, links, root)`` rows per node.

    ``candidates`` must be materialized and have the columns ``(row, node, cells, copies, bytes)``.
    A node's ``links`` sum to the copies of all nodes similar to it, and its edges to the roots
    connect it to all of them.
    """
    block_texts = get_rows_per_salt(
        candidates.sparkSession, candidates.count(), similarity.block_texts
    )
    min_weight = F.lit(similarity.block_bytes // block_texts + 1)
    max_weight = similarity.block_bytes
    weight = F.least(F.greatest("bytes", min_weight), F.lit(max_weight))
    nodes = candidates.withColumn("weight", weight)
    hot_nodes = store(add_texts(store(_find_hot_bucket_nodes(nodes))))

    members = store(_find_cliques(hot_nodes, similarity))
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    clique_matches = members.join(prepare_for_skew_join(cliques), "clique").filter(
        "size > copies"
    )

    unverified = (
        nodes.join(members.drop("copies"), "node", "left")
        .join(_find_dissimilar_nodes(hot_nodes, similarity), "node", "left")
        .withColumn("cells", F.coalesce(F.array_except("cells", "crowds"), "cells"))
    )
    tile_matches = _compare(
        add_texts(store(_assign_blocks(store(unverified), similarity))), similarity
    )
    return tile_matches.union(
        clique_matches.selectExpr("node", "size - copies", "root")
    )


def _find_hot_bucket_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes in at least one hot bucket, listing those buckets in ``crowds``."""
    memberships = nodes.withColumn("cell", F.explode("cells"))
    hot_buckets = (
        memberships.groupBy("cell").count().filter(F.col("count") >= MIN_CROWD)
    )
    return (
        memberships.join(prepare_for_skew_join(hot_buckets), "cell")
        .groupBy("row", "node", "copies", "weight", F.array_min("cells").alias("home"))
        .agg(F.collect_list("cell").alias("crowds"))
    )


def _find_dissimilar_nodes(
    hot_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, crowds)`` for texts sharing too few shingles to match any hot-bucket text."""

    def extract_shingles(texts: pa.Array) -> Columns:
        counts, hashes = hash_shingles(texts, similarity.shingle_words)
        offsets = sizes_to_offsets(counts).astype(np.int32)
        return {"shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))}

    return (
        map_texts(
            hot_nodes.select("node", "text"), extract_shingles, "shingles array<long>"
        )
        .withColumn("shingles", F.array_distinct("shingles"))
        .withColumn("size", F.size("shingles"))
        .select("node", "size", F.explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("node", "size")),
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .count()
        .filter(F.expr("(size - count) / size") < similarity.threshold)
        .join(hot_nodes, "node")
        .select("node", "crowds")
    )


def _find_cliques(hot_nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, copies, clique)``. Clique ids are negative, so they sort before bucket ids."""
    n_blocks = F.ceil(F.sum("weight") / similarity.block_bytes).alias("blocks")
    buckets = hot_nodes.groupBy("home").agg(F.count("*").alias("size"), n_blocks)
    members = hot_nodes.join(
        prepare_for_skew_join(buckets.filter(F.col("size") >= MIN_CROWD)), "home"
    )
    sample = members.filter(F.pmod(F.xxhash64("row"), "size") < CONSENSUS_SAMPLE_SIZE)
    sample = sample.withColumn("block", F.explode(indices(F.col("blocks"))))
    radius = (1 - similarity.threshold) / (1 + similarity.threshold)

    def filter_near_consensus(block: pa.Table) -> pa.Table:
        shingles = similarity.sets(block["text"])
        is_sample = block["votes"].to_numpy()
        is_near = shingles.distances_to_majority(is_sample) < radius * shingles.sizes
        return block.select(["node", "copies", "home"]).filter(is_near & ~is_sample)

    # Without the repartition, Spark would reuse the join's partitioning and process all blocks of
    # a primary bucket in one task.
    return (
        members.selectExpr(
            "*", "pmod(xxhash64(node), blocks) AS block", "false AS votes"
        )
        .unionByName(sample.withColumn("votes", F.lit(True)))
        .repartition("home", "block")
        .groupBy("home", "block")
        .applyInArrow(filter_near_consensus, "node long, copies long, home long")
        .selectExpr("node", "copies", "-1 - home AS clique")
    )


def _assign_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to blocks within each bucket that still needs comparisons.

    Each entry of ``seats`` holds a bucket, a block and the number of blocks to compare it with.
    The largest subset of a bucket already covered by one clique or lower bucket gets the last
    blocks, which are compared only with the blocks outside that subset.
    """
    memberships = nodes.withColumn("home", F.array_min("cells")).withColumn(
        "cell", F.explode("cells")
    )
    memberships = memberships.withColumn(
        "earlier", F.expr("if(home < cell, home, clique)")
    )
    largest_covered = F.expr(
        "max((weight, earlier)) FILTER (WHERE earlier IS NOT NULL)"
    )
    covered_weight = F.coalesce(largest_covered["weight"], F.lit(0))
    subsets = memberships.groupBy("cell", "earlier").agg(
        F.sum("weight").alias("weight")
    )
    buckets = subsets.groupBy("cell").agg(
        largest_covered["earlier"].alias("settled_by"),
        F.ceil(covered_weight / similarity.block_bytes).alias("n_settled"),
        F.ceil((F.sum("weight") - covered_weight) / similarity.block_bytes).alias(
            "n_open"
        ),
    )
    return (
        memberships.join(prepare_for_skew_join(buckets.filter("n_open > 0")), "cell")
        .selectExpr("*", "earlier = settled_by AS settled", "xxhash64(node) AS draw")
        .selectExpr(
            "*",
            "if(settled, n_open + pmod(draw, n_settled), pmod(draw, n_open)) AS block",
            "if(settled, n_open, n_open + n_settled) AS meets",
        )
        .groupBy(
            "row",
            "node",
            "copies",
            F.expr("array_compact(cells || array(clique)) AS cells"),
        )
        .agg(F.collect_list(F.struct("cell", "block", "meets")).alias("seats"))
    )


def _compare(seated: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _compute_tile_links(
            tile, key[0].as_py(), key[1].as_py(), key[2].as_py(), similarity
        )

    return (
        seated.select("node", "copies", "text", "cells", F.inline("seats"))
        .withColumn("other", F.explode(indices(F.col("meets"))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("meets", "other")
        .groupBy("cell", "low", "high")
        .applyInArrow(compare_tile, "node long, links long, root long")
    )


def _compute_tile_links(
    tile: pa.Table, bucket: int, low: int, high: int, similarity: SimilarityConfig
) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    shingles = similarity.sets(tile["text"])
    intersection_sizes = shingles.overlaps(left, right)
    union_sizes = (
        shingles.sizes[left, None] + shingles.sizes[right] - intersection_sizes
    )
    is_similar = intersection_sizes / union_sizes >= similarity.threshold

    # A pair that shares several buckets is counted only in the lowest one.
    buckets = pc.list_flatten(tile["cells"]).to_numpy()
    row_idx = pc.list_parent_indices(tile["cells"]).to_numpy()[buckets < bucket]
    lower_buckets = IntegerSets(
        np.bincount(row_idx, minlength=len(tile)), buckets[buckets < bucket]
    )
    is_similar &= lower_buckets.overlaps(left, right) == 0

    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    src = np.append(left[left_idx], right[right_idx])
    dst = np.append(right[right_idx], left[left_idx])
    links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = nodes[_find_component_roots(len(tile), src, dst)]
    return pa.table({"node": nodes, "links": links, "root": roots}).filter(links > 0)


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
