"""Mine frequent itemsets for many groups at once, even when group sizes are skewed.

Each group is hash-partitioned into blocks of bounded size. An itemset that is frequent in the
group is frequent in at least one of its blocks, so each block generates candidates locally and
then counts all of the group's candidates (Savasere et al., "An Efficient Algorithm for Mining
Association Rules in Large Databases", 1995). Both phases reuse the same shuffle of the baskets.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.mining.bitmaps import BasketBatch, CandidateItemsets
from lendcart.plans.reuse import store

BLOCK_BASKETS = 25_000

# Minimum expected count per block for an itemset at the support threshold. Blocks grow beyond
# ``BLOCK_BASKETS`` if needed to reach it.
BLOCK_HITS = 250


def itemsets_per_group(
    baskets: DataFrame, group: str, id_col: str, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return the itemsets that meet both ``min_support`` and ``min_count`` within each group.

    The output has the group column, ``items``, ``freq``, ``n_baskets`` and ``support``. Baskets
    with a null group are excluded. ``id_col`` identifies each basket, so that baskets with
    identical items are also spread across blocks.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"Support must be above 0 and at most 1, not {min_support}.")
    block_size = max(BLOCK_BASKETS, BLOCK_HITS / min_support)
    baskets = baskets.select(F.col(group).alias("group"), id_col, "items").dropna()
    threshold = F.greatest(F.ceil(F.count("*") * min_support), F.lit(min_count))
    group_stats = baskets.groupBy("group").agg(
        F.count("*").alias("n_baskets"),
        F.ceil(F.count("*") / block_size).alias("n_blocks"),
        threshold.alias("threshold"),
    )
    group_stats = store(group_stats.filter("n_baskets >= threshold"))
    block = F.pmod(F.xxhash64(id_col), "n_blocks").alias("block")
    blocks = (
        baskets.join(group_stats, "group")
        .select("group", block, "n_baskets", "threshold", "items")
        .repartition("group", "block")
    )

    itemsets_schema = f"group {group_stats.dtypes[0][1]}, items array<string>"
    local_candidates = blocks.groupBy("group", "block").applyInArrow(
        _generate_candidates, itemsets_schema
    )
    candidates = local_candidates.withColumn("items", F.sort_array("items")).distinct()
    replicated_candidates = candidates.join(group_stats, "group").selectExpr(
        "group",
        "explode(sequence(0, n_blocks - 1)) AS block",
        "n_baskets",
        "threshold",
        "items",
    )
    counts = (
        blocks.groupBy("group", "block")
        .cogroup(replicated_candidates.groupBy("group", "block"))
        .applyInArrow(
            _count_candidates,
            f"{itemsets_schema}, n_baskets bigint, threshold bigint, freq bigint",
        )
        .groupBy("group", "items", "n_baskets", "threshold")
        .agg(F.sum("freq").alias("freq"))
    )
    frequent = counts.filter("freq >= threshold").withColumn(
        "support", F.expr("freq / n_baskets")
    )
    return frequent.select(
        F.col("group").alias(group), "items", "freq", "n_baskets", "support"
    )


def _generate_candidates(block: pa.Table) -> pa.Table:
    """Return the locally frequent itemsets, scaling the group's threshold to the block's size."""
    batch = BasketBatch(block["items"])
    threshold = block["threshold"][0].as_py()
    n_baskets = block["n_baskets"][0].as_py()
    local_threshold = -(-threshold * batch.n_baskets // n_baskets)
    counts = pa.Table.from_batches(
        [batch.single_items(local_threshold), *batch.larger_sets(local_threshold)]
    )
    itemsets = counts["items"].filter(pc.greater_equal(counts["freq"], local_threshold))
    return pa.table(
        {"group": pa.repeat(block["group"][0], len(itemsets)), "items": itemsets}
    )


def _count_candidates(block: pa.Table, candidates: pa.Table) -> pa.Table:
    counts = CandidateItemsets(candidates["items"]).count(BasketBatch(block["items"]))
    return candidates.drop_columns("block").append_column("freq", pa.array(counts))
