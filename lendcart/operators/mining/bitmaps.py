"""Bitmap-based itemset counting for one batch of baskets within a task.

Each item is encoded as a bitmap with one bit per basket. The bitwise AND of an itemset's bitmaps
gives the baskets that contain it, testing 64 baskets per machine word regardless of basket size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words intersected per chunk, sized to fit in the CPU cache.
CHUNK_WORDS = 1 << 15

# Prefixes matched per chunk, and (prefix, item occurrence) pairs materialized per chunk.
CHUNK_PREFIXES = 256
CHUNK_SALES = 1 << 22


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(i, value)`` with ``starts[i] <= value < stops[i]``, as two arrays."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(lengths))[range_idx],
    )


def dictionary_encode_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode list elements, returning the dictionary, flat indices and list lengths."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    encoded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        lengths.astype(np.int64),
    )


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of small non-negative integers."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def set_bits(bitmaps: np.ndarray, rows: np.ndarray, basket_idx: np.ndarray) -> None:
    """Set the bit for each (row, basket) pair in place."""
    masks = np.uint64(1) << (basket_idx & 63).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1), rows * bitmaps.shape[1] + (basket_idx >> 6), masks
    )


def find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and basket indices of all set bits."""
    rows, words = np.nonzero(bitmaps)
    nonzero_idx, offsets = np.nonzero(
        (bitmaps[rows, words, None] >> np.arange(64, dtype=np.uint64)) & 1
    )
    return rows[nonzero_idx], 64 * words[nonzero_idx] + offsets


class BasketBatch:
    """A dictionary-encoded batch of baskets. Duplicate items within a basket count once."""

    def __init__(self, baskets: pa.Array | pa.ChunkedArray):
        self.items, item_idx, lengths = dictionary_encode_lists(baskets)
        self.n_baskets = len(lengths)
        basket_idx = np.repeat(np.arange(self.n_baskets), lengths)
        self._numbers, self._baskets = distinct_pairs(item_idx, basket_idx)
        self.item_counts = np.bincount(self._numbers, minlength=len(self.items))

    def bitmaps(self, items: pa.Array) -> np.ndarray:
        """Build one bitmap for each of the given distinct items."""
        rows = pc.index_in(self.items, items).fill_null(-1).to_numpy()[self._numbers]
        is_requested = rows >= 0
        bitmaps = np.zeros((len(items), self.n_baskets // 64 + 1), np.uint64)
        set_bits(
            bitmaps, rows[is_requested].astype(np.int64), self._baskets[is_requested]
        )
        return bitmaps

    def single_items(self, min_count: int = 1) -> pa.RecordBatch:
        """Return the 1-itemsets that reach ``min_count``, with their counts."""
        item_idx = np.flatnonzero(self.item_counts >= min_count)
        return build_counts_batch(
            self.items, item_idx[:, None], self.item_counts[item_idx]
        )

    def empty_set(self) -> pa.RecordBatch:
        """Return the empty itemset, whose count is the number of baskets."""
        return build_counts_batch(
            self.items, np.empty((1, 0), np.int64), np.array([self.n_baskets])
        )

    def larger_sets(
        self,
        min_count: int,
        max_size: float = np.inf,
        shard: int = 0,
        n_shards: int = 1,
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate itemsets and their counts level by level, starting at size two.

        As in Apriori, each candidate joins two itemsets that reach ``min_count`` and differ only
        in their last item. Every infrequent itemset is therefore either yielded, or contains a
        yielded infrequent itemset or an infrequent item. The search is partitioned into
        ``n_shards`` by each itemset's rarest item, and this call covers only ``shard``.
        """
        item_idx = np.flatnonzero(self.item_counts >= min_count)
        items = self.items.take(
            item_idx[np.argsort(self.item_counts[item_idx], kind="stable")]
        )
        itemsets = np.arange(len(items))[:, None]
        bitmaps = None
        while len(itemsets) > 1 and itemsets.shape[1] < max_size:
            prefix_ids = np.cumsum(
                np.r_[False, (itemsets[1:, :-1] != itemsets[:-1, :-1]).any(axis=1)]
            )
            starts = np.arange(len(itemsets)) + 1
            stops = np.searchsorted(prefix_ids, prefix_ids, "right")
            stops = np.where(itemsets[:, 0] % n_shards == shard, stops, starts)
            if bitmaps is None:
                bitmaps = self.bitmaps(items)
            left_idx, right_idx = expand_ranges(starts, stops)
            itemsets = np.column_stack([itemsets[left_idx], itemsets[right_idx, -1]])
            counts = _count_itemsets(bitmaps, itemsets)
            yield build_counts_batch(items, itemsets, counts)
            itemsets = itemsets[counts >= min_count]

    def extensions(
        self, prefixes: pa.Array, weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``(prefix, item, freq)`` rows summing the ``weights`` of baskets that contain a
        sorted prefix (given by its index in ``prefixes``) and an item sorting after its last.
        """
        order = pc.sort_indices(self.items).to_numpy()
        items = self.items.take(order)
        occurrences = np.sort(self._baskets << 32 | np.argsort(order)[self._numbers])
        for offset in range(0, len(prefixes), CHUNK_PREFIXES):
            prefix_chunk = prefixes.slice(offset, CHUNK_PREFIXES)
            last_items = prefix_chunk.values.take(
                prefix_chunk.offsets.to_numpy()[1:] - 1
            )
            last_item_idx = pc.index_in(last_items, items).fill_null(0).to_numpy()
            prefix_idx, basket_idx = find_set_bits(
                CandidateItemsets(prefix_chunk).match(self)
            )
            starts = np.searchsorted(
                occurrences, basket_idx << 32 | last_item_idx[prefix_idx], "right"
            )
            stops = np.searchsorted(occurrences, basket_idx + 1 << 32)
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(stops - starts) // CHUNK_SALES)) + 1
            )
            for match_chunk in np.split(np.arange(len(prefix_idx)), split_points):
                range_idx, occurrence_idx = expand_ranges(
                    starts[match_chunk], stops[match_chunk]
                )
                match_idx = match_chunk[range_idx]
                pair_keys = (
                    prefix_idx[match_idx] << 32
                    | occurrences[occurrence_idx] & 0xFFFFFFFF
                )
                pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
                freq = np.bincount(pair_idx, weights[basket_idx[match_idx]]).astype(
                    np.int64
                )
                item = items.take(pair_keys & 0xFFFFFFFF)
                yield pa.record_batch(
                    {"prefix": offset + (pair_keys >> 32), "item": item, "freq": freq}
                )


class CandidateItemsets:
    """Non-empty itemsets, encoded once for matching against multiple batches."""

    def __init__(self, itemsets: pa.Array | pa.ChunkedArray):
        self._items, item_idx, sizes = dictionary_encode_lists(itemsets)
        starts = np.cumsum(sizes) - sizes
        self._n_sets = len(sizes)
        self._by_size = [
            (sizes == size, item_idx[starts[sizes == size, None] + np.arange(size)])
            for size in np.unique(sizes)
        ]

    def count(self, batch: BasketBatch) -> np.ndarray:
        """Count the baskets that contain each itemset."""
        bitmaps = batch.bitmaps(self._items)
        counts = np.zeros(self._n_sets, np.int64)
        for size_mask, itemsets in self._by_size:
            counts[size_mask] = _count_itemsets(bitmaps, itemsets)
        return counts

    def match(self, batch: BasketBatch) -> np.ndarray:
        """Return one bitmap per itemset, marking the baskets that contain it."""
        bitmaps = batch.bitmaps(self._items)
        matches = np.zeros((self._n_sets, bitmaps.shape[1]), np.uint64)
        for size_mask, itemsets in self._by_size:
            matches[size_mask] = _intersect_bitmaps(bitmaps, itemsets)
        return matches


def build_counts_batch(
    items: pa.Array, itemsets: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build an ``(items, freq)`` batch from a matrix of item indices with one itemset per row."""
    offsets = np.arange(len(itemsets) + 1, dtype=np.int32) * itemsets.shape[1]
    lists = pa.ListArray.from_arrays(offsets, items.take(itemsets.reshape(-1)))
    return pa.record_batch({"items": lists, "freq": counts})


def _intersect_bitmaps(bitmaps: np.ndarray, itemsets: np.ndarray) -> np.ndarray:
    intersection = bitmaps[itemsets[:, 0]]
    for item_idx in itemsets.T[1:]:
        intersection &= bitmaps[item_idx]
    return intersection


def _count_itemsets(bitmaps: np.ndarray, itemsets: np.ndarray) -> np.ndarray:
    counts = np.empty(len(itemsets), np.int64)
    chunk_size = max(CHUNK_WORDS // bitmaps.shape[1], 1)
    for start in range(0, len(itemsets), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(
            _intersect_bitmaps(bitmaps, itemsets[chunk])
        ).sum(axis=1, dtype=np.uint32)
    return counts
