"""Count itemsets over all baskets, broadcasting the itemsets to avoid shuffling the baskets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.mining.bitmaps import BasketBatch, CandidateItemsets
from lendcart.plans.bounded import map_slices

# Maximum itemsets broadcast at once. Larger inputs require additional passes over the baskets.
MAX_BROADCAST_SETS = 1_000_000

COUNTS_SCHEMA = "items array<string>, freq bigint"


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, by: str | None = None
) -> DataFrame:
    """Return the ``freq`` of each of the distinct, non-empty ``itemsets``, omitting zero counts.

    ``by`` names a non-null, low-cardinality column to group the counts by, such as a month.
    """
    keys = [by, "items"] if by else ["items"]
    return (
        partial_counts(baskets, itemsets, by)
        .groupBy(*keys)
        .agg(F.sum("freq").alias("freq"))
    )


def partial_counts(
    baskets: DataFrame,
    itemsets: DataFrame,
    by: str | None = None,
    with_singles: bool = False,
) -> DataFrame:
    """Return the partial counts that ``count_itemsets`` sums. Each task emits each itemset once.

    ``with_singles`` also counts every 1-itemset and the empty itemset, regardless of ``by``.
    """
    keyed = baskets.select("items", (F.col(by) if by else F.lit(True)).alias("key"))
    count_slice = partial(_count_slice, keyed, with_singles)
    slice_counts = map_slices(itemsets.select("items"), MAX_BROADCAST_SETS, count_slice)
    counts = reduce(DataFrame.union, slice_counts)
    return counts.withColumnRenamed("key", by) if by else counts.drop("key")


def count_extensions(baskets: DataFrame, prefixes: pa.Array) -> DataFrame:
    """Count the extensions of each prefix by one later-sorting item, as ``(prefix, item, freq)``.

    ``prefix`` is an index into ``prefixes``, each of which must be sorted and non-empty.
    ``baskets`` must have ``items`` and a ``count`` of the baskets with those items.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from BasketBatch(batch["items"]).extensions(
                prefixes, batch["count"].to_numpy()
            )

    counts = baskets.mapInArrow(
        count_partition, "prefix bigint, item string, freq bigint"
    )
    return counts.groupBy("prefix", "item").agg(F.sum("freq").alias("freq"))


def _count_slice(
    keyed: DataFrame, with_singles: bool, number: int, listed: pa.Table
) -> DataFrame:
    itemsets = listed["items"].combine_chunks().cast(pa.list_(pa.string()))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = CandidateItemsets(itemsets)
        counts_by_key = defaultdict(int)
        for batch in batches:
            for key in batch["key"].unique():
                basket_batch = BasketBatch(
                    batch["items"].filter(pc.equal(batch["key"], key))
                )
                counts_by_key[key] += candidates.count(basket_batch)
                if with_singles and number == 0:
                    yield _append_key_column(basket_batch.empty_set(), key)
                    yield _append_key_column(basket_batch.single_items(), key)
        for key, counts in counts_by_key.items():
            nonzero_idx = np.flatnonzero(counts)
            yield _append_key_column(
                pa.record_batch(
                    {"items": itemsets.take(nonzero_idx), "freq": counts[nonzero_idx]}
                ),
                key,
            )

    return keyed.mapInArrow(
        count_partition, f"{COUNTS_SCHEMA}, key {keyed.dtypes[1][1]}"
    )


def _append_key_column(counts: pa.RecordBatch, key: pa.Scalar) -> pa.RecordBatch:
    return counts.append_column("key", pa.repeat(key, len(counts)))
