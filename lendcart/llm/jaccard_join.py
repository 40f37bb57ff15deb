"""Cluster near-duplicate texts by the Jaccard similarity of their word shingles.

Exact duplicates are first collapsed into one node. :mod:`lendcart.llm.lsh_forest` assigns candidate
matches to shared buckets, and :mod:`lendcart.llm.verification` checks every pair in a bucket
exactly. It returns each node's match count and a sparse set of edges that preserves connectivity.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.llm.arrays import to_binary_array
from lendcart.llm.expressions import column, text_digest, row_key, text_or_empty
from lendcart.llm.frames import semi_join, anti_join, with_texts
from lendcart.llm.lsh_forest import find_candidate_buckets
from lendcart.llm.shingles import hash_shingles, compute_minhash_signatures
from lendcart.llm.text import Columns, map_texts
from lendcart.llm.verification import SimilarityConfig, verify_candidates
from lendcart.operators.graphs import connected_components
from lendcart.plans.parallel import prepare_for_skew_join
from lendcart.plans.reuse import store


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``class_id``, ``class_size`` and ``n_links`` of each row.

    ``n_links`` counts the other rows similar to it, including exact duplicates. A cluster is a
    connected component of the similarity graph. ``class_id`` is its minimum id, and is null only
    if all its ids are null.

    A text shorter than one shingle matches only texts with the same words, so null and empty texts
    form one cluster. Texts are never truncated, and repeated rows count as exact duplicates. The
    threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    rows, clusters = _cluster_texts(docs, config, id_col, text_col)
    return rows.join(prepare_for_skew_join(clusters), "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("head.id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the lowest id and preserving all columns."""
    rows, clusters = _cluster_texts(docs, config, id_col, text_col)
    members = rows.join(prepare_for_skew_join(clusters), "digest")
    members = store(members.groupBy("row", F.expr("row = head.row AS is_head")).count())
    join_key = row_key(id_col, text_col)
    unique_docs = anti_join(
        docs, join_key, members.filter("NOT is_head OR count > 1").select("row")
    )
    # Rows with the same id and text share a join key, so they must be deduplicated separately.
    duplicate_keys = members.filter("is_head AND count > 1").select("row")
    if duplicate_keys.isEmpty():
        return unique_docs
    first_row = F.first(F.struct("*")).alias("kept")
    deduplicated = (
        semi_join(docs, join_key, duplicate_keys).groupBy(join_key).agg(first_row)
    )
    return unique_docs.union(deduplicated.select("kept.*"))


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(row, id, digest)`` for all rows, and clusters for texts with exact or near duplicates."""
    depth = config.forest.depth(config.threshold)
    rows = store(_compute_signatures(docs, config, depth, id_col, text_col))
    nodes = rows.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias("first"),
        *(F.first(name).alias(name) for name in ("bytes", "signature")),
    )
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))
    candidates = find_candidate_buckets(nodes, config.forest, depth).join(nodes, "node")
    candidates = store(
        candidates.select("node", "cells", "copies", "bytes", "first.row")
    )
    add_texts = partial(with_texts, docs=docs, id_col=id_col, text_col=text_col)
    edges = store(verify_candidates(candidates, add_texts, config))

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = degrees.join(
        connected_components(edges.select("node", "root").distinct()), "node"
    )
    members = (
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "digest",
            "first",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    members = store(members)
    representatives = members.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    return rows.select("row", "id", "digest"), members.join(
        prepare_for_skew_join(representatives), "component"
    )


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, depth: int, id_col: str, text_col: str
) -> DataFrame:
    def minhash_batch(batch: pa.Array) -> Columns:
        counts, hashes = hash_shingles(batch, config.shingle_words)
        signatures = compute_minhash_signatures(
            counts, hashes, config.forest.trees * depth
        ).view(np.uint8)
        return {
            "signature": to_binary_array(
                signatures, np.arange(len(batch) + 1) * signatures.shape[1]
            )
        }

    text = text_or_empty(text_col)
    texts = docs.select(
        row_key(id_col, text_col).alias("row"),
        column(id_col).alias("id"),
        text_digest(text).alias("digest"),
        F.octet_length(text).alias("bytes"),
        text.alias("text"),
    )
    return map_texts(texts, minhash_batch, "signature binary")
