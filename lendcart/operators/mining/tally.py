"""Find all frequent itemsets with one counting pass and no shuffle of the baskets.

FP-growth collects all baskets that share an item into one task's tree, which grows with the table.
Here the work per task stays fixed (Toivonen, "Sampling Large Databases for Association Rules",
1996):

1. Mine a random sample of bounded size for *candidate* itemsets and their *frontier* (the negative
   border): the non-candidates whose proper subsets are all candidates. The search is partitioned
   by each itemset's rarest item.
2. Count both kinds over **all** baskets. The resulting table of counts is the *tally*.
3. If no frontier itemset is frequent, no uncounted itemset can be, so the tally is complete.
   Otherwise promote the frequent ones to candidates and count the new frontier in another pass.

The same steps run at every scale. The sample affects only what is counted first, never a count or
a result, and no itemset with more than ``max_size`` items is ever generated.

A tally has the columns ``items``, ``freq`` and ``frontier``. It also includes the single items and
the empty itemset, whose count is the number of baskets. It can be persisted and updated
incrementally as baskets arrive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.mining import counting
from lendcart.operators.mining.bitmaps import BasketBatch
from lendcart.plans.bounded import create_local_df
from lendcart.plans.reuse import materialize

TALLY_SCHEMA = f"{counting.COUNTS_SCHEMA}, frontier boolean"

# The sample is sized so that an itemset at the support threshold has this expected count in it.
EXPECTED_SAMPLE_COUNT = 250
MIN_SAMPLE, MAX_SAMPLE = 5_000, 500_000
SAMPLE_SEED = 42

# Partitions for mining the sample, and salt buckets for distributing one itemset's extensions.
SEARCH_PARTITIONS = 4
EXTENSION_SALT_BUCKETS = 32

# A candidate's sample count may be up to this many standard deviations below the threshold.
PROPOSAL_MARGIN = 5.0


@dataclass(frozen=True)
class Tally:
    """Materialized itemset counts, with the total basket count and the maximum frontier count."""

    counts: DataFrame
    n_baskets: int
    frontier_freq: int

    @classmethod
    def of(cls, counts: DataFrame) -> Tally:
        """Build a tally from ``counts``, which must be checkpointed or stored."""
        max_freqs = counts.selectExpr("max(freq)", "max(if(frontier, freq, 0))").first()
        return cls(counts, *(freq or 0 for freq in max_freqs))

    def proves(self, min_count: int) -> bool:
        """Return whether every itemset that meets ``min_count`` is guaranteed to be included."""
        return self.frontier_freq < min_count

    def frequent(self, min_count: int) -> DataFrame:
        """Return ``items``, ``freq`` and ``support`` of non-empty sets that meet ``min_count``."""
        itemsets = self.counts.filter(
            (F.col("freq") >= min_count) & (F.size("items") > 0)
        )
        return itemsets.select(
            "items", "freq", (F.col("freq") / self.n_baskets).alias("support")
        )


def build_complete_tally(
    baskets: DataFrame,
    n_baskets: int,
    min_count: int,
    max_size: float = math.inf,
    threshold_ratio: float = 1.0,
) -> Tally:
    """Build a tally containing every itemset of up to ``max_size`` items that meets ``min_count``.

    Set ``threshold_ratio`` below 1 for a tally that will be updated incrementally. It then includes
    candidates down to that fraction of the threshold, so that it stays complete for longer, and
    also retains infrequent single items.
    """
    if n_baskets == 0:
        return Tally(
            create_local_df(baskets.sparkSession, [([], 0, False)], TALLY_SCHEMA), 0, 0
        )
    candidates = materialize(
        _generate_candidates(baskets, n_baskets, min_count, max_size, threshold_ratio)
    )
    counts = add_baskets(candidates, baskets)
    if threshold_ratio == 1:
        counts = _drop_rare_items(counts, min_count - 1)
    while not (tally := Tally.of(materialize(counts))).proves(min_count):
        counts = _advance_frontier(
            tally.counts, baskets, threshold_ratio * min_count, max_size
        )
    return tally


def add_baskets(
    counts: DataFrame, baskets: DataFrame, prune_threshold: int = 0
) -> DataFrame:
    """Update a tally's counts with new baskets, adding untracked items to the frontier.

    Frontier items with a count of at most ``prune_threshold`` are pruned so that one-off item codes
    do not accumulate. To compensate, a newly tracked item's count is increased by that threshold,
    which makes the frontier counts upper bounds. ``prune_threshold`` must never decrease between
    calls and must stay below the support threshold.
    """
    new_counts = counting.partial_counts(
        baskets, counts.filter("size(items) > 1"), with_singles=True
    )
    max_pruned_count = F.when(F.count("frontier") == 0, prune_threshold).otherwise(0)
    merged = (
        counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy("items")
        .agg(
            (F.sum("freq") + max_pruned_count).alias("freq"),
            F.coalesce(F.bool_and("frontier"), F.size("items") > 0).alias("frontier"),
        )
    )
    return _drop_rare_items(merged, prune_threshold)


def _drop_rare_items(counts: DataFrame, threshold: int) -> DataFrame:
    return counts.filter(
        F.expr("NOT frontier OR size(items) <> 1") | (F.col("freq") > threshold)
    )


def _generate_candidates(
    baskets: DataFrame,
    n_baskets: int,
    min_count: int,
    max_size: float,
    threshold_ratio: float,
) -> DataFrame:
    """Mine a sample for candidate itemsets and their frontier, with all counts initialized to 0.

    If the support is too low to estimate from ``MAX_SAMPLE`` baskets, the lowest support that can
    be estimated is used instead, and later passes find the remaining itemsets.
    """
    target_size = max(EXPECTED_SAMPLE_COUNT * n_baskets / min_count, MIN_SAMPLE)
    fraction = min(target_size, MAX_SAMPLE, n_baskets) / n_baskets
    expected = threshold_ratio * max(
        min_count * fraction, min(min_count, EXPECTED_SAMPLE_COUNT)
    )
    cutoff = max(
        math.floor(expected - PROPOSAL_MARGIN * math.sqrt(expected * (1 - fraction))), 1
    )
    n_partitions = SEARCH_PARTITIONS

    def mine_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            sample = BasketBatch(table["items"])
            partition_id = table["lane"][0].as_py()
            yield sample.single_items(cutoff)[partition_id::n_partitions]
            yield from sample.larger_sets(cutoff, max_size, partition_id, n_partitions)

    # Unlike ``sample``, a filter is pushed down below the expressions that build the baskets.
    sample = baskets.filter(F.rand(SAMPLE_SEED) < fraction)
    replicated = sample.selectExpr(
        "items", f"explode(sequence(0, {n_partitions - 1})) AS lane"
    )
    counts = replicated.repartitionById(n_partitions, "lane").mapInArrow(
        mine_sample, counting.COUNTS_SCHEMA
    )
    return counts.selectExpr(
        "sort_array(items) AS items", "0L AS freq", f"freq < {cutoff} AS frontier"
    )


def _advance_frontier(
    counts: DataFrame, baskets: DataFrame, min_count: float, max_size: float
) -> DataFrame:
    """Promote frontier itemsets that meet ``min_count`` and count the new frontier."""
    is_promoted = F.col("frontier") & (F.col("freq") >= min_count)
    updated = counts.withColumn("frontier", F.col("frontier") & ~is_promoted)
    candidates = updated.filter("NOT frontier").select("items")

    # Extend a promoted itemset with any item that can replace its first item to form a candidate.
    promoted = counts.filter(is_promoted & (F.size("items") < max_size)).selectExpr(
        "items",
        "slice(items, 2, size(items)) AS rest",
        f"explode(sequence(0, {EXTENSION_SALT_BUCKETS - 1})) AS salt",
    )
    extension_items = candidates.withColumn("item", F.explode("items")).selectExpr(
        "item",
        "array_remove(items, item) AS rest",
        f"pmod(hash(item), {EXTENSION_SALT_BUCKETS}) AS salt",
    )
    extensions = promoted.join(extension_items, ["rest", "salt"]).selectExpr(
        "sort_array(array_union(items, array(item))) AS items"
    )
    frontier = materialize(
        extensions.distinct()
        .join(counts, "items", "left_anti")
        .selectExpr(
            "items", "explode(transform(items, x -> array_remove(items, x))) AS subset"
        )
        .join(candidates.toDF("subset"), "subset", "left_semi")
        .groupBy("items")
        .count()
        .filter("count = size(items)")
        .selectExpr("items", "0L AS freq")
    )
    frontier_counts = frontier.union(
        counting.partial_counts(baskets, frontier)
    ).groupBy("items")
    return updated.union(
        frontier_counts.sum("freq").withColumn("frontier", F.lit(True))
    )
