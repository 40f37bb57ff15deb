"""Tests for every code path in the mining operators against brute-force reference results."""

import itertools
import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendcart.operators.mining import (
    counting,
    pair_counts,
    per_group,
    tally,
)
from lendcart.operators.mining.baskets import (
    clean_baskets,
    group_into_baskets,
    split_baskets,
)
from lendcart.operators.mining.bitmaps import BasketBatch, CandidateItemsets
from lendcart.operators.mining.itemsets import (
    estimate_itemsets,
    frequent_itemsets,
    min_support_count,
)
from lendcart.operators.mining.top import top_itemsets
from lendcart.plans.bounded import create_local_df
from lendcart.queries import baskets as basket_queries
from lendcart.queries import baskets_sql
from lendcart.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, connect_duckdb, count_node_output_rows

ITEM_PROBABILITIES = {
    "a": 0.7,
    "b": 0.5,
    "": 0.4,
    "d\te": 0.3,
    "ｔ": 0.2,
    "🍵": 0.2,
    "d": 0.1,
    "h": 0.03,
}


def random_baskets(n, seed=0):
    """Generate ``n`` baskets, of which a third are identical and the rest are random."""
    rng = random.Random(seed)
    sampled = [
        [item for item, p in ITEM_PROBABILITIES.items() if rng.random() < p]
        for _ in range(n - n // 3)
    ]
    return [["b", "ｔ", "h"]] * (n // 3) + [
        [*basket, f"rare{rng.randrange(n)}"] for basket in sampled
    ]


def frame(spark, baskets):
    return create_local_df(spark, enumerate(baskets), "id bigint, items array<string>")


def collect_counts(itemsets):
    counts = [(tuple(row["items"]), row.freq) for row in itemsets.collect()]
    assert len(counts) == len(dict(counts))
    return dict(counts)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from("abcdef")), max_size=140), st.integers(1, 5))
def test_batch_counts_are_exact_and_include_negative_border(baskets, min_count):
    batch = BasketBatch(pa.array(baskets, pa.list_(pa.string())))
    record_batches = [batch.single_items(), *batch.larger_sets(min_count)]
    counts_table = pa.Table.from_batches(record_batches)
    actual = {
        tuple(sorted(row["items"])): row["freq"] for row in counts_table.to_pylist()
    }
    expected = brute_force.itemset_counts(baskets)
    assert all(expected[itemset] == n for itemset, n in actual.items())
    infrequent = [set(itemset) for itemset, n in actual.items() if n < min_count]
    assert all(
        any(s <= set(itemset) for s in infrequent)
        for itemset in expected.keys() - actual.keys()
    )
    assert np.array_equal(
        CandidateItemsets(counts_table["items"]).count(batch), counts_table["freq"]
    )


def test_min_support_count_uses_double_arithmetic():
    assert (
        min_support_count(0.07, 100),
        min_support_count(0.5, 8),
        min_support_count(0, 8),
    ) == (8, 4, 1)
    with pytest.raises(ValueError):
        min_support_count(1.5, 8)


def test_support_includes_empty_baskets_and_excludes_nulls(spark):
    baskets = frame(spark, [["a", "a"], ["a", "b"], [], [], None, None])
    assert_same_rows(frequent_itemsets(baskets, 0.5), [(["a"], 2, 0.5)])
    assert frequent_itemsets(baskets.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("module", "setting", "value", "proven"),
    [
        (tally, "SAMPLE_SEED", 42, True),
        (tally, "PROPOSAL_MARGIN", -20, False),
        (tally, "MAX_SAMPLE", 0, False),
        (counting, "MAX_BROADCAST_SETS", 20, True),
    ],
    ids=["proposal holds", "proposal misses sets", "no sample", "several slices"],
)
def test_itemsets_are_exact_regardless_of_sampled_candidates(
    spark, monkeypatch, module, setting, value, proven
):
    monkeypatch.setattr(module, setting, value)
    monkeypatch.setattr(
        tally, "_advance_frontier", mock.Mock(wraps=tally._advance_frontier)
    )
    baskets = random_baskets(15_000)
    df = frame(spark, baskets)
    for max_size in (2, 99):
        expected = brute_force.frequent(baskets, 0.05, max_size=max_size)
        assert collect_counts(frequent_itemsets(df, 0.05, max_size)) == expected
    assert tally._advance_frontier.called != proven


def test_max_size_bounds_search_on_duplicate_large_baskets(spark):
    large_basket = [f"item{i}" for i in range(200)]
    baskets = frame(spark, [large_basket] * 1000 + [[f"rare{i}"] for i in range(2000)])
    counts_by_size = (
        frequent_itemsets(baskets, 0.3, max_size=3)
        .groupBy(F.size("items"), "freq")
        .count()
    )
    assert_same_rows(
        counts_by_size, [(size, 1000, math.comb(200, size)) for size in (1, 2, 3)]
    )


def test_transient_tally_omits_items_seen_once(spark):
    baskets = frame(spark, [["a", "b", f"w{i}"] for i in range(500)])
    counts = tally.build_complete_tally(baskets, 500, 250).counts
    assert collect_counts(counts) == {
        (): 500,
        ("a",): 500,
        ("b",): 500,
        ("a", "b"): 500,
    }


@pytest.mark.parametrize("limit", [1000, 2], ids=["one slice", "several slices"])
def test_counts_candidate_itemsets(spark, monkeypatch, limit):
    monkeypatch.setattr(counting, "MAX_BROADCAST_SETS", limit)
    baskets = [*random_baskets(300), [], ["a", "a"]]
    candidates = [("a",), ("a", "b"), ("", "a", "🍵"), ("a", "unsold")]
    df = frame(spark, baskets).withColumn("parity", F.col("id") % 2)
    counts_by_parity = [
        brute_force.itemset_counts(baskets[parity::2]) for parity in (0, 1)
    ]
    expected = [
        (p, list(s), counts_by_parity[p][s])
        for p in (0, 1)
        for s in candidates
        if counts_by_parity[p][s]
    ]
    assert_same_rows(
        counting.count_itemsets(df, frame(spark, candidates), by="parity"), expected
    )

    partial_counts = counting.partial_counts(
        df, frame(spark, candidates[1:]), with_singles=True
    )
    expected_totals = {
        s: n
        for s, n in (counts_by_parity[0] + counts_by_parity[1]).items()
        if len(s) == 1 or s in candidates
    }
    totals = partial_counts.groupBy("items").agg(F.sum("freq").alias("freq"))
    assert collect_counts(totals) == expected_totals | {(): len(baskets)}


@pytest.mark.parametrize("n_items", [10, 64, 65])
def test_groups_rows_into_baskets(spark, n_items):
    df = spark.range(4 * n_items).selectExpr(
        "id % 2 AS basket", "string(id DIV 4) AS item"
    )
    df = df.filter("basket = 0 OR item = '7'")
    baskets = group_into_baskets(df, "basket", "item", assortment=df)
    expected = [(0, sorted(map(str, range(n_items)))), (1, ["7"])]
    assert_same_rows(baskets.select("basket", F.sort_array("items")), expected)
    unknown_item_df = df.union(
        create_local_df(spark, [(2, "stray")], "basket bigint, item string")
    )
    with pytest.raises(PySparkException, match="Not in the assortment: stray"):
        group_into_baskets(unknown_item_df, "basket", "item", assortment=df).collect()
    assert group_into_baskets(
        df.limit(0), "basket", "item", assortment=df.limit(0)
    ).isEmpty()


def test_per_group_itemsets_are_exact_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(per_group, "BLOCK_BASKETS", 40)
    monkeypatch.setattr(per_group, "BLOCK_HITS", 1)
    baskets = random_baskets(1500)
    stores = random.Random(3).choices(
        ["big", "small", "tiny", None], [90, 6, 0.3, 3], k=1500
    )
    schema = "id int, store string, items array<string>"
    df = create_local_df(spark, zip(range(1500), stores, baskets), schema)
    expected = []
    for store in ("big", "small", "tiny"):
        store_baskets = [
            basket
            for basket, basket_store in zip(baskets, stores)
            if basket_store == store
        ]
        counts = brute_force.frequent(store_baskets, 0.05, min_count=8)
        expected += [
            (store, list(s), n, len(store_baskets), n / len(store_baskets))
            for s, n in counts.items()
        ]
    assert_same_rows(per_group.itemsets_per_group(df, "store", "id", 0.05, 8), expected)


def brute_force_top_itemsets(counts, sizes, k):
    ranked = sorted(
        (-n, " ".join(itemset), len(itemset)) for itemset, n in counts.items()
    )
    return [
        (size, rank, text, -n)
        for size in sizes
        for rank, (n, text, _) in enumerate([r for r in ranked if r[2] == size][:k], 1)
    ]


def test_top_itemsets_on_sparse_data(spark):
    rng = random.Random(4)
    item_names = [f"{i}{suffix}" for i in range(20) for suffix in ("", "\t", "x")]
    baskets = [rng.sample(item_names, rng.randrange(5)) for _ in range(900)]
    expected = brute_force_top_itemsets(brute_force.itemset_counts(baskets), (2, 3), 30)
    assert_same_rows(top_itemsets(frame(spark, baskets), (2, 3), 30), expected)


def test_top_itemsets_with_billions_of_ties(spark):
    large_basket = [f"item{i:03}" for i in range(500)]
    small_baskets = [["x", "y", "z", "zz"]] * 3
    first_combinations = (
        itertools.islice(itertools.combinations(large_basket, size), 5)
        for size in (2, 4)
    )
    counts = brute_force.itemset_counts(small_baskets) + Counter(
        2 * list(itertools.chain(*first_combinations))
    )
    actual = top_itemsets(
        frame(spark, [large_basket, large_basket, *small_baskets]), (2, 4), 5
    )
    assert_same_rows(actual, brute_force_top_itemsets(counts, (2, 4), 5))


def test_top_itemsets_with_mix_of_typical_and_duplicate_large_baskets(spark):
    large_basket = ["a", "h", "🍵", *(f"rare{i}" for i in range(30))]
    baskets = random_baskets(3000)
    counts = brute_force.itemset_counts(baskets, 4)
    counts.update(dict.fromkeys(brute_force.itemset_counts([large_basket], 4), 50))
    actual = top_itemsets(
        frame(spark, baskets + [large_basket] * 50), (1, 2, 3, 4), 100
    )
    assert_same_rows(actual, brute_force_top_itemsets(counts, (1, 2, 3, 4), 100))


@pytest.mark.parametrize(
    "lane_load", [4_000_000, 100], ids=["light items", "heavy items"]
)
@pytest.mark.parametrize("limit", [1000, 1], ids=["items broadcast", "items joined"])
def test_pair_counts_match_brute_force(spark, monkeypatch, limit, lane_load):
    monkeypatch.setattr(pair_counts, "MAX_BROADCAST_ITEMS", limit)
    monkeypatch.setattr(pair_counts, "LANE_LOAD", lane_load)
    monkeypatch.setattr(pair_counts, "MAX_HELD_PAIRS", lane_load)
    large_basket = [*ITEM_PROBABILITIES, *(f"rare{i}" for i in range(60))]
    baskets = [*random_baskets(600), large_basket, large_basket[::-1], [], ["a"]]
    expected = brute_force.itemset_counts(baskets, max_size=2)
    actual = pair_counts.pair_counts(frame(spark, baskets), "id", 2).collect()
    assert all(
        (row.n_a, row.n_b) == (expected[row.item_a,], expected[row.item_b,])
        for row in actual
    )
    assert_same_rows(
        [(*sorted(row[:2]), row.n_both) for row in actual],
        [(*pair, n) for pair, n in expected.items() if len(pair) == 2 and n >= 2],
    )


def test_skewed_pair_counts_emit_each_pair_once_per_bucket(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "LANE_LOAD", 1000)
    actual = pair_counts.pair_counts(frame(spark, [["a", "b", "c"]] * 5000), "id", 2)
    assert [row.n_both for row in actual.collect()] == [5000] * 3
    assert (
        count_node_output_rows(actual, "FlatMapGroupsInArrow")
        == 3 * spark.sparkContext.defaultParallelism
    )


def test_approx_similar_items_have_exact_scores_and_high_recall(spark, any_dir):
    sql_result = connect_duckdb(any_dir).sql(
        f"""SELECT antecedent, consequent, freq, freq / (n_a + n_b - freq) AS jaccard
            FROM ({baskets_sql.co_purchases(baskets_sql.CLEAN_BASKETS)})
            WHERE antecedent < consequent AND least(n_a, n_b) >= 10 AND jaccard >= 0.5"""
    )
    expected = set(sql_result.fetchall())
    actual = set(
        map(tuple, basket_queries.approx_similar_items(spark, any_dir).collect())
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 0


def test_approx_item_reach_is_within_tolerance_for_every_item(spark, any_dir):
    sql_result = connect_duckdb(any_dir).sql(
        f"""SELECT item, count(*), count(DISTINCT card_id)
            FROM (SELECT unnest(items) AS item, card_id FROM ({baskets_sql.CLEAN_BASKETS})) GROUP BY item"""
    )
    actual = basket_queries.approx_item_reach(spark, any_dir).collect()
    expected = sorted(sql_result.fetchall())
    for row, (item, n_baskets, n_cards) in zip(sorted(actual), expected, strict=True):
        assert (row.item, row.n_baskets) == (item, n_baskets)
        assert row.n_cards == pytest.approx(n_cards, rel=0.05)


def test_itemset_estimates_are_not_biased_by_row_order(spark):
    baskets = random_baskets(90_000)
    actual = estimate_itemsets(frame(spark, baskets), 0.2).collect()
    supports = {
        s: n / len(baskets) for s, n in brute_force.frequent(baskets, 0.18).items()
    }
    assert {s for s, support in supports.items() if support >= 0.22} <= {
        tuple(s) for s, _ in actual
    }
    for itemset, estimate in actual:
        assert estimate != supports[tuple(itemset)] == pytest.approx(estimate, rel=0.1)


def test_approx_itemsets_are_within_tolerance_when_input_exceeds_sample_size(
    spark, medium_dir, tmp_path
):
    lines = read_table(spark, medium_dir, "basket_lines").select("line")
    exact_itemsets = frequent_itemsets(clean_baskets(lines, "line"), 0.018)
    supports = dict(
        exact_itemsets.selectExpr("array_join(items, ' ')", "support").collect()
    )
    repeated_line = F.explode(F.array_repeat("line", 300_000 // lines.count())).alias(
        "line"
    )
    lines.select(repeated_line).write.parquet(str(tmp_path / "basket_lines.parquet"))
    actual = basket_queries.approx_frequent_itemsets(spark, str(tmp_path)).drop(
        "n_items"
    )
    estimates = dict(actual.collect())
    assert {
        text for text, support in supports.items() if support >= 0.022
    } <= estimates.keys()
    expected = {text: supports[text] for text in estimates}
    assert expected != estimates == pytest.approx(expected, rel=0.1)


def test_approx_itemsets_are_exact_for_small_input(spark, any_dir):
    lines = read_table(spark, any_dir, "basket_lines")
    exact_itemsets = frequent_itemsets(clean_baskets(lines, "line"), 0.02)
    expected = exact_itemsets.selectExpr(
        "array_join(items, ' ')", "size(items)", "support"
    )
    assert_same_rows(basket_queries.approx_frequent_itemsets(spark, any_dir), expected)
