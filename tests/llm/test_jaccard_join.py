"""Tests for the Jaccard similarity join and near-duplicate clustering."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from lendcart.llm import queries, verification
from lendcart.llm.jaccard_join import drop_near_duplicates, find_duplicate_clusters
from lendcart.llm.lsh_forest import LshForest
from lendcart.llm.shingles import hash_shingles, compute_minhash_signatures
from lendcart.llm.verification import SimilarityConfig
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, replace_random_words, frame, generate_text
from tests.support import assert_same_rows


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def get_classes_and_tile_input_count(docs):
    with mock.patch.object(
        verification, "_compare", wraps=verification._compare
    ) as compare_spy:
        clusters_df = find_duplicate_clusters(docs)
    (tile_input_count,) = (
        compare_spy.call_args.args[0]
        .selectExpr("inline(seats)")
        .groupBy()
        .sum("meets")
        .first()
    )
    return clusters_df, tile_input_count or 0


def test_clusters_and_link_counts_match_brute_force(spark, corpus_dir):
    expected = brute_force.similarity_classes(brute_force.read_rows(corpus_dir))
    assert_same_rows(queries.jaccard_join(spark, corpus_dir), expected)


def test_tiling_large_group_counts_each_link_once(spark):
    near_duplicates = [
        replace_random_words(generate_text(1, 150), seed, seed % 4)
        for seed in range(120)
    ]
    chain = [make_numbered_words("c", count) for count in range(50, 200, 9)]
    boundary_cases = [
        make_numbered_words("t", 44),
        make_numbered_words("t", 54),
        make_numbered_words("u", 43),
        make_numbered_words("u", 54),
    ]
    docs = list(enumerate(near_duplicates + chain + boundary_cases))
    expected = brute_force.similarity_classes(docs)
    assert [row[3] for row in expected[-4:]] == [1, 1, 0, 0]
    assert_same_rows(
        find_duplicate_clusters(frame(spark, docs), SimilarityConfig(block_texts=16)),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_cliques_and_tiles_match_brute_force_on_overlapping_groups(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(verification, "MIN_CROWD", 3)
    base_texts = [
        replace_random_words(generate_text(2, 200), seed, 2 * seed) for seed in range(6)
    ]
    texts = [
        replace_random_words(base_texts[seed % 6], seed, seed % 5)
        for seed in range(100, 250)
    ]
    docs = list(enumerate(texts + texts[:20]))
    clusters_df = find_duplicate_clusters(
        frame(spark, docs), SimilarityConfig(threshold, block_texts=16)
    )
    assert_same_rows(clusters_df, brute_force.similarity_classes(docs, threshold))


def test_near_duplicate_clique_skips_pairwise_comparison(spark):
    docs = frame(
        spark,
        [
            (seed, replace_random_words(make_numbered_words("w", 400), seed, 1))
            for seed in range(3000)
        ],
    )
    clusters_df, tile_input_count = get_classes_and_tile_input_count(docs)
    assert_same_rows(clusters_df, [(seed, 0, 3000, 2999) for seed in range(3000)])
    assert tile_input_count <= 2 * 3000


def test_prunes_candidates_that_only_share_a_passage(spark):
    texts = [
        f"{make_numbered_words('shared', 150)} {make_numbered_words(f'own{n}_', 50)}"
        for n in range(3000)
    ]
    texts += [f"{text} again" for text in texts[:10]]
    clusters_df, tile_input_count = get_classes_and_tile_input_count(
        frame(spark, enumerate(texts))
    )
    duplicate_rows = [
        (n + id_offset, n, 2, 1) for n in range(10) for id_offset in (0, 3000)
    ]
    assert_same_rows(
        clusters_df, duplicate_rows + [(n, n, 1, 0) for n in range(10, 3000)]
    )
    assert tile_input_count < 500


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = frame(spark, DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    clusters = brute_force.similarity_classes(DOCUMENTS)
    representatives = {
        row
        for row, (doc_id, cluster_id, _, _) in zip(DOCUMENTS, clusters)
        if doc_id == cluster_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), representatives)


def test_lsh_collision_rate_at_threshold_matches_theory():
    forest = LshForest()
    depth = forest.depth(0.8)
    texts = [
        make_numbered_words(f"p{pair}_", count)
        for pair in range(2000)
        for count in (44, 54)
    ]
    signatures = compute_minhash_signatures(
        *hash_shingles(pa.array(texts), 5), forest.trees * depth
    )
    collisions = (
        (signatures[::2] == signatures[1::2])
        .reshape(-1, forest.trees, depth)
        .all(axis=2)
    )
    assert collisions.mean() == pytest.approx(0.8**depth, rel=0.03)
    assert np.count_nonzero(~collisions.any(axis=1)) <= 1


def test_lsh_depth_decreases_with_lower_threshold_or_higher_recall():
    assert (
        LshForest().depth(0.5)
        < LshForest().depth(0.8)
        < LshForest(recall=0.9).depth(0.8)
    )
    with pytest.raises(ValueError, match="more trees"):
        LshForest(trees=2).depth(0.5)
