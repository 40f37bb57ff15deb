"""Find the top-k most frequent itemsets of given sizes without a support threshold.

Itemsets are extended one item at a time, in sorted order. An extension is never more frequent than
its prefix and its text sorts after it, so only a prefix that ranks ahead of the current k-th
itemset of a larger size can improve the result. Each pass over the baskets extends the best such
prefixes, which tightens the top-k cutoffs and prunes more of them. Large groups of tied itemsets
are pruned by their text without being counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lendcart.operators.mining.counting import count_extensions
from lendcart.operators.mining.itemsets import with_itemset_text
from lendcart.operators.ordering import top_per_group
from lendcart.plans.bounded import collect_bounded, create_local_df
from lendcart.plans.reuse import materialize

# The first pass extends every subset of this many top items to seed each size's top-k cutoff.
N_TOP_ITEMS = 7

# The limit on prefixes extended per itemset size quadruples each pass, up to this maximum.
MAX_PREFIXES = 25_000


def top_itemsets(baskets: DataFrame, sizes: Sequence[int], k: int) -> DataFrame:
    """Return the exact ``k`` most frequent itemsets of each size, breaking ties by itemset text."""
    normalized_items = F.sort_array(F.array_distinct("items")).alias("items")
    basket_counts = materialize(
        baskets.filter("size(items) > 0").groupBy(normalized_items).count()
    )
    sales = basket_counts.select(F.explode("items").alias("item"), "count")
    item_counts = sales.groupBy("item").agg(F.sum("count").alias("freq"))
    itemsets = item_counts.selectExpr(
        "array(item) AS items", "freq", "false AS extended"
    )
    prefix_limit, top_items = k, None
    while True:
        itemsets = materialize(itemsets)
        ranked = _rank_top_k(itemsets, ["n_items", "extended"], prefix_limit)
        ranked = sorted(
            collect_bounded(ranked, "leading sets", 2 * max(sizes) * prefix_limit),
            key=_sort_key,
        )
        cutoffs = {size: _kth_sort_key(ranked, size, k) for size in sizes}
        prefixes = {tuple(row["items"]) for row in ranked if _may_improve(row, cutoffs)}
        if not prefixes:
            top_k = _rank_top_k(
                itemsets.filter(F.size("items").isin(*sizes)), ["n_items"], k
            )
            return top_k.select("n_items", "itemset_rank", "itemset", "freq")
        if top_items is None:
            top_items = sorted(row.itemset for row in ranked[:N_TOP_ITEMS])
            prefixes.update(
                *(combinations(top_items, size) for size in range(1, max(sizes)))
            )
        min_freq = -max(cutoffs.values())[0]
        itemsets = _extend_prefixes(itemsets, basket_counts, sorted(prefixes)).filter(
            F.col("freq") >= min_freq
        )
        prefix_limit = max(min(4 * prefix_limit, MAX_PREFIXES), k)


def _extend_prefixes(
    itemsets: DataFrame, baskets: DataFrame, prefixes: list[tuple[str, ...]]
) -> DataFrame:
    """Add the extensions of ``prefixes`` to ``itemsets`` and mark the prefixes as extended."""
    prefix_lookup = F.broadcast(
        create_local_df(
            itemsets.sparkSession,
            enumerate(prefixes),
            "prefix bigint, items array<string>",
        )
    )
    counts = count_extensions(baskets, pa.array(prefixes)).join(prefix_lookup, "prefix")
    combined = itemsets.union(
        counts.selectExpr("array_append(items, item)", "freq", "false")
    )
    return combined.join(prefix_lookup, "items", "left").selectExpr(
        "items", "freq", "extended OR prefix IS NOT NULL AS extended"
    )


def _sort_key(row: Row) -> tuple[int, str]:
    return -row.freq, row.itemset


def _kth_sort_key(ranked: list[Row], size: int, k: int) -> tuple:
    """Return the k-th sort key for ``size``, or a sentinel that sorts last if there is none."""
    sort_keys = [_sort_key(row) for row in ranked if row.n_items == size]
    return sort_keys[k - 1] if len(sort_keys) >= k else (0,)


def _may_improve(row: Row, cutoffs: dict[int, tuple]) -> bool:
    larger_size_cutoffs = (
        cutoff for size, cutoff in cutoffs.items() if size > row.n_items
    )
    return not row.extended and any(
        _sort_key(row) < cutoff for cutoff in larger_size_cutoffs
    )


def _rank_top_k(itemsets: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    order_by = [F.desc("freq"), "itemset"]
    return top_per_group(
        with_itemset_text(itemsets), group_cols, order_by, k, "itemset_rank"
    )
