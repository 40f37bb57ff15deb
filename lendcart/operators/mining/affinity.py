"""Item affinity analysis, including items too rare for any practical support threshold."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.operators.graphs import connected_components
from lendcart.operators.mining.counting import count_itemsets
from lendcart.operators.mining.pair_counts import pair_counts
from lendcart.operators.ordering import top_per_group
from lendcart.plans.parallel import prepare_for_skew_join
from lendcart.plans.reuse import materialize, store

# Chernoff bound: for a count with mean m, P(count < m / 2) < exp(-m * HALVING_EXPONENT).
HALVING_EXPONENT = (1 - math.log(2)) / 2


def top_items_by_lift(
    baskets: DataFrame, id_col: str, min_count: int = 5, k: int = 5
) -> DataFrame:
    """Return each item's top ``k`` partners by lift, breaking ties by ``n_both``, then partner."""
    n_baskets = baskets.count()
    directed_pairs = pair_counts(baskets, id_col, min_count).selectExpr(
        "n_both",
        """stack(2, item_a, n_a, item_b, n_b, item_b, n_b, item_a, n_a)
           AS (item, n_item, partner, n_partner)""",
    )
    # Proportional to lift for a given item. Decimals avoid false ties from rounding to doubles.
    lift_score = F.expr(
        "CAST(n_both AS decimal(13, 0)) / CAST(n_partner AS decimal(24, 0))"
    )
    order_by = [lift_score.desc(), F.desc("n_both"), "partner"]
    confidence = F.expr("n_both / n_item")
    return top_per_group(directed_pairs, ["item"], order_by, k, "partner_rank").select(
        "item",
        "partner_rank",
        "partner",
        "n_both",
        confidence.alias("confidence"),
        (confidence / (F.col("n_partner") / n_baskets)).alias("lift"),
    )


def affinity_groups(
    baskets: DataFrame, id_col: str, min_count: int = 5, min_jaccard: float = 0.2
) -> DataFrame:
    """Group items into connected components, each labeled with its first item.

    Two items share an edge if they co-occur in at least ``min_count`` baskets and their Jaccard
    similarity is at least ``min_jaccard``.
    """
    similar_pairs = pair_counts(baskets, id_col, min_count).filter(
        _jaccard() >= min_jaccard
    )
    edges = store(similar_pairs.select("item_a", "item_b"))
    endpoints = edges.select(F.explode(F.array("item_a", "item_b")).alias("item"))
    degrees = endpoints.groupBy("item").agg(F.count("*").alias("n_links"))
    components = connected_components(edges).toDF("item", "group_item")
    group_sizes = components.groupBy("group_item").agg(F.count("*").alias("group_size"))
    joined = components.join(degrees, "item").join(
        prepare_for_skew_join(group_sizes), "group_item"
    )
    return joined.select("item", "group_item", "group_size", "n_links")


def find_similar_items(
    baskets: DataFrame,
    id_col: str,
    min_baskets: int = 10,
    min_jaccard: float = 0.5,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Find item pairs with high Jaccard similarity, returning exact ``n_both`` and ``jaccard``.

    Each item is sketched by its baskets with the lowest hashes. Similar items have overlapping
    sketches, so candidate pairs are generated at a cost independent of an item's sales volume,
    then verified against all baskets. Sketches are sized so that the false negative probability
    for a pair exactly at the threshold is at most ``miss_rate``.
    """
    if not (0 < miss_rate < 1 and 0 < min_jaccard <= 1):
        raise ValueError("The miss rate and the similarity must lie between 0 and 1.")
    sketch_size = -math.log(miss_rate) / HALVING_EXPONENT / min_jaccard
    min_overlap = math.ceil(min(min_baskets, sketch_size / 2) * min_jaccard)
    sketch_counts = pair_counts(baskets, id_col, min_overlap, min_baskets, sketch_size)
    n_min = F.least("n_a", "n_b")
    n_max = F.greatest("n_a", "n_b")
    expected_overlap = F.least(n_max, F.lit(sketch_size)) * min_jaccard
    filtered_pairs = sketch_counts.filter(
        (n_min / n_max >= min_jaccard) & (F.col("n_both") >= expected_overlap / 2)
    )
    candidates = materialize(
        filtered_pairs.selectExpr(
            "sort_array(array(item_a, item_b)) AS items", "n_a", "n_b"
        )
    )
    exact_counts = candidates.join(
        count_itemsets(baskets, candidates).toDF("items", "n_both"), "items"
    )
    similar_pairs = exact_counts.withColumn("jaccard", _jaccard()).filter(
        F.col("jaccard") >= min_jaccard
    )
    return similar_pairs.selectExpr(
        "items[0] AS item_a", "items[1] AS item_b", "n_both", "jaccard"
    )


def item_reach(baskets: DataFrame, shopper_col: str) -> DataFrame:
    """Return each item's exact ``n_baskets`` and approximate distinct count ``n_shoppers``.

    Shoppers are counted with mergeable HyperLogLog sketches (standard error about 1%), so a
    popular item shuffles one sketch per task and a rare item only a few bytes.
    """
    item_rows = baskets.select(shopper_col, F.explode("items").alias("item"))
    return item_rows.groupBy("item").agg(
        F.count("*").alias("n_baskets"),
        F.hll_sketch_estimate(F.hll_sketch_agg(shopper_col, 13)).alias("n_shoppers"),
    )


def _jaccard() -> Column:
    return F.expr("n_both / (n_a + n_b - n_both)")
