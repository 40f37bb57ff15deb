"""Exact co-purchase counts for the whole item catalog, including the long tail.

No support threshold prunes rare items here, and exploding a basket into pairs would be quadratic
in its size. Instead, items are hash-partitioned into *buckets* of roughly equal load (the ``lane``
column). A basket is sent once to each bucket that owns one of its items, and each bucket counts
its own items' pairs in memory, so infrequent pairs are never emitted as rows. This also spreads
the work for a large basket across all buckets.

An item whose load alone exceeds a bucket's capacity is *heavy*. Its pairs with light items are
counted in those items' buckets. For pairs of two heavy items, the baskets themselves are
partitioned into additional buckets. These hold partial counts and cannot apply the threshold, so
they are made larger and pre-aggregate their pairs before emitting them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.operators.mining.bitmaps import dictionary_encode_lists, expand_ranges
from lendcart.plans.bounded import collect_if_small
from lendcart.plans.parallel import salted_join
from lendcart.plans.reuse import store

# Target load per bucket. An item's load is the total size of the baskets that contain it.
LANE_LOAD = 4_000_000

# A heavy bucket's load as a multiple of ``LANE_LOAD``, and the pairs it buffers before flushing.
HEAVY_BUCKET_LENGTH = 64
MAX_HELD_PAIRS = 4_000_000

# Maximum items to broadcast. Larger catalogs are joined to the exploded baskets instead,
# which are then regrouped into blocks of about ``ITEM_ROWS_PER_BLOCK`` rows.
MAX_BROADCAST_ITEMS = 500_000
ITEM_ROWS_PER_BLOCK = 500_000

# Each row concatenates the baskets one batch sends to one bucket. A basket lists the ``n_own``
# items that the bucket owns, followed by those of later buckets, so each pair is counted once.
PACKED_BASKETS_SCHEMA = (
    "lane bigint, part bigint, n_own array<int>, length array<int>, codes array<bigint>"
)


def pair_counts(
    baskets: DataFrame,
    id_col: str,
    min_pair_count: int,
    min_baskets: int = 1,
    baskets_per_item: float = math.inf,
) -> DataFrame:
    """Count the item pairs that co-occur in at least ``min_pair_count`` baskets.

    Returns each pair once, in either order: ``item_a``, ``item_b``, their individual basket counts
    ``n_a`` and ``n_b``, which must reach ``min_baskets``, and ``n_both``. Baskets must have unique
    ids and no duplicate items.

    With ``baskets_per_item``, ``n_both`` is computed from a sketch: each item is sampled down to
    about that many baskets, those with the lowest id hashes.
    """
    item_rows = baskets.select(
        F.size("items").alias("length"), F.explode("items").alias("item")
    )
    sample_rate = F.least(baskets_per_item / F.count("*"), F.lit(1.0))
    item_stats = item_rows.groupBy("item").agg(
        F.count("*").alias("n"),
        sample_rate.alias("share"),
        (sample_rate * F.sum("length")).alias("load"),
    )
    frequent_items = item_stats.filter(F.col("n") >= max(min_baskets, min_pair_count))
    catalog = store(frequent_items.withColumn("code", F.monotonically_increasing_id()))
    is_light = F.col("load") <= LANE_LOAD
    partition_estimates = catalog.agg(
        F.sum(F.when(is_light, F.col("load"))) / LANE_LOAD,
        F.sum(F.when(~is_light, F.col("load"))) / (HEAVY_BUCKET_LENGTH * LANE_LOAD),
        F.expr("sum(n * share)") / ITEM_ROWS_PER_BLOCK,
    )
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    n_light, n_heavy, n_blocks = (
        max(math.ceil(n or 0), parallelism) for n in partition_estimates.first()
    )

    # Buckets depend only on stored codes and basket ids, so routing is deterministic on task retry.
    routes = catalog.select(
        "item",
        "code",
        "share",
        F.when(is_light, _hash_bucket(n_light, "code")).alias("lane"),
    )
    hashed_baskets = baskets.select(
        F.col(id_col).alias("basket"),
        "items",
        (F.pmod(F.xxhash64(id_col), F.lit(2**53)) / 2**53).alias("draw"),
        (n_light + _hash_bucket(n_heavy, id_col)).alias("heavy_lane"),
    )
    collected_routes = collect_if_small(routes, MAX_BROADCAST_ITEMS)
    if collected_routes is None:
        packed_baskets = _route_by_join(hashed_baskets, routes, n_blocks)
    else:
        packed_baskets = _route_map_side(hashed_baskets, collected_routes)

    def count_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < n_light:
            return _count_bucket_pairs(batches, min_pair_count, math.inf)
        return _count_bucket_pairs(batches, 1, MAX_HELD_PAIRS)

    counts = (
        packed_baskets.groupBy("lane", "part")
        .applyInArrow(count_bucket, "a bigint, b bigint, n_both bigint")
        .groupBy("a", "b")
        .agg(F.sum("n_both").alias("n_both"))
        .filter(F.col("n_both") >= min_pair_count)
    )
    item_lookup = catalog.select("code", "item", "n")
    return (
        counts.join(item_lookup.toDF("a", "item_a", "n_a"), "a")
        .join(item_lookup.toDF("b", "item_b", "n_b"), "b")
        .select("item_a", "item_b", "n_a", "n_b", "n_both")
    )


def _hash_bucket(n: int, key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(n)).cast("bigint")


def _route_map_side(baskets: DataFrame, routes: pa.Table) -> DataFrame:
    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, item_idx, lengths = dictionary_encode_lists(batch["items"])
            item_rows = routes.drop_columns("item").take(
                pc.index_in(items, routes["item"]).take(item_idx)
            )
            basket_idx = np.repeat(np.arange(len(batch)), lengths)
            for name in ("basket", "draw", "heavy_lane"):
                item_rows = item_rows.append_column(name, batch[name].take(basket_idx))
            yield from _pack_baskets(
                item_rows.filter(pc.less(item_rows["draw"], item_rows["share"]))
            )

    return baskets.filter("items IS NOT NULL").mapInArrow(
        route_partition, PACKED_BASKETS_SCHEMA
    )


def _route_by_join(baskets: DataFrame, routes: DataFrame, n_blocks: int) -> DataFrame:
    def route_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_baskets(pa.Table.from_batches(batches))

    item_rows = salted_join(
        baskets.withColumn("item", F.explode("items")), routes, "item", "basket"
    )
    block_rows = item_rows.filter("draw < share").select(
        _hash_bucket(n_blocks, "basket").alias("block"),
        "basket",
        "code",
        "lane",
        "heavy_lane",
    )
    return block_rows.groupBy("block").applyInArrow(route_block, PACKED_BASKETS_SCHEMA)


def _pack_baskets(item_rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pack complete baskets, given as one row per item, into ``PACKED_BASKETS_SCHEMA`` batches."""
    basket_idx = (
        item_rows["basket"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    bucket = pc.coalesce(item_rows["lane"], item_rows["heavy_lane"]).to_numpy()
    code = item_rows["code"].to_numpy()
    is_heavy = item_rows["lane"].is_null().to_numpy()
    order = np.lexsort((code, bucket, basket_idx))
    basket_idx = basket_idx[order]
    bucket = bucket[order]
    code = code[order]
    is_heavy = is_heavy[order]
    stops = np.cumsum(np.bincount(basket_idx))[basket_idx]
    n_remaining = stops - np.arange(len(stops))
    # Only a basket with thousands of heavy items has more than one part.
    part = is_heavy * (n_remaining**2 // (2 * LANE_LOAD))

    run_starts = _run_starts(basket_idx, bucket, part)
    n_own = np.diff(run_starts, append=len(code))
    run_order = np.lexsort((part[run_starts], bucket[run_starts]))
    run_order = run_order[n_remaining[run_starts[run_order]] > 1]
    cumulative_size = np.cumsum(n_remaining[run_starts[run_order]])
    for runs in np.split(run_order, _run_starts(cumulative_size // LANE_LOAD)[1:]):
        starts = run_starts[runs]
        group_starts = _run_starts(bucket[starts], part[starts])
        offsets = np.r_[group_starts, len(runs)].astype(np.int32)
        code_offsets = np.r_[0, np.cumsum(n_remaining[starts])][offsets].astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "lane": bucket[starts[group_starts]],
                "part": part[starts[group_starts]],
                "n_own": pa.ListArray.from_arrays(
                    offsets, n_own[runs].astype(np.int32)
                ),
                "length": pa.ListArray.from_arrays(
                    offsets, n_remaining[starts].astype(np.int32)
                ),
                "codes": pa.ListArray.from_arrays(
                    code_offsets, code[expand_ranges(starts, stops[starts])[1]]
                ),
            }
        )


def _count_bucket_pairs(
    parcels: Iterator[pa.RecordBatch], min_count: int, max_buffered_pairs: float
) -> Iterator[pa.RecordBatch]:
    """Incrementally aggregate a bucket's pair counts, flushing above ``max_buffered_pairs``."""
    buffer = None
    for counts in chain.from_iterable(map(_count_pairs_in_chunks, parcels)):
        if buffer is not None and len(buffer) > max_buffered_pairs:
            yield from buffer.to_batches()
        elif buffer is not None:
            grouped = pa.concat_tables([buffer, counts]).group_by(
                ["a", "b"], use_threads=False
            )
            counts = grouped.aggregate([("n_both", "sum")]).rename_columns(
                {"n_both_sum": "n_both"}
            )
        buffer = counts
    yield from buffer.filter(pc.greater_equal(buffer["n_both"], min_count)).to_batches()


def _count_pairs_in_chunks(parcels: pa.RecordBatch) -> Iterator[pa.Table]:
    """Count the pairs in packed baskets, materializing at most about ``LANE_LOAD`` at a time."""
    codes, code_idx, _ = dictionary_encode_lists(parcels["codes"])
    n_own, length = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("n_own", "length")
    )
    stops = np.cumsum(length)
    basket_idx, owned_positions = expand_ranges(stops - length, stops - length + n_own)
    split_points = _run_starts(
        np.cumsum(stops[basket_idx] - owned_positions) // LANE_LOAD
    )[1:]
    for chunk_positions, chunk_stops in zip(
        np.split(owned_positions, split_points),
        np.split(stops[basket_idx], split_points),
    ):
        range_idx, partner_positions = expand_ranges(chunk_positions + 1, chunk_stops)
        pair_keys = (code_idx[chunk_positions] * len(codes))[range_idx] + code_idx[
            partner_positions
        ]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        a, b = np.divmod(pair_keys, len(codes))
        yield pa.table({"a": codes.take(a), "b": codes.take(b), "n_both": counts})


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the non-negative columns changes value, starting with 0."""
    return np.flatnonzero(
        np.any([np.diff(column, prepend=-1) != 0 for column in columns], axis=0)
    )
