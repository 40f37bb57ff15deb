"""Word shingling, MinHash signatures and exact set intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lendcart.llm.arrays import (
    GOLDEN_RATIO,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from lendcart.llm.text import Words

SYMBOL_BYTES = 2
COLUMNS_PER_PRODUCT = 2048


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and a flat array of 64-bit hashes, including duplicates.

    A text with fewer than ``shingle_size`` words, even an empty one, yields a single shingle.
    """
    words = Words(texts, lower=True)
    lengths = np.maximum(words.counts, shingle_size)
    offsets = sizes_to_offsets(lengths)
    padded = np.zeros(offsets[-1] + shingle_size - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO + padded[i : i + len(rolling_hashes)]
        )
    counts = lengths - shingle_size + 1
    return counts, mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)])


def compute_minhash_signatures(
    counts: np.ndarray, hashes: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return the low 16 bits of each text's minimum hash under each permutation."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = sizes_to_offsets(counts)[:-1]
    min_hashes = np.empty((n_permutations, len(counts)), np.uint32)
    for row, (multiplier, xor_mask) in zip(
        min_hashes, mix64(np.arange(n_permutations)).view(np.uint32).reshape(-1, 2)
    ):
        row[:] = np.minimum.reduceat(
            (values ^ xor_mask) * (multiplier | np.uint32(1)), starts
        )
    return np.ascontiguousarray(min_hashes.T, dtype=np.uint16)


class IntegerSets:
    """Integer sets built from per-set counts and a flat member array, which may have duplicates."""

    def __init__(self, counts: np.ndarray, members: np.ndarray):
        order = np.argsort(members, kind="stable")
        members = members[order]
        set_ids = np.repeat(np.arange(len(counts)), counts)[order]
        distinct_mask = run_start_mask(members, set_ids)
        members = members[distinct_mask]
        set_ids = set_ids[distinct_mask]
        self.sizes = np.bincount(set_ids, minlength=len(counts))
        _, frequencies = find_runs(members)
        self._owners = set_ids[np.repeat(frequencies > 1, frequencies)]
        self._holders = frequencies[frequencies > 1]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set in ``left`` with every other set in ``right``."""
        intersections = np.zeros((len(left), len(right)))
        offsets = sizes_to_offsets(self._holders)
        for start in range(0, len(self._holders), COLUMNS_PER_PRODUCT):
            frequencies = self._holders[start : start + COLUMNS_PER_PRODUCT]
            set_ids = self._owners[offsets[start] : offsets[start + len(frequencies)]]
            incidence = np.zeros((len(self.sizes), len(frequencies)), np.float32)
            incidence[set_ids, np.repeat(np.arange(len(frequencies)), frequencies)] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections

    def distances_to_majority(self, votes: np.ndarray) -> np.ndarray:
        """Return the size of each set's symmetric difference with the majority set.

        The majority set holds the members found in most of the voting sets, and in at least two.
        """
        member_indices = np.repeat(np.arange(len(self._holders)), self._holders)
        in_majority = 2 * np.bincount(member_indices, votes[self._owners]) > max(
            votes.sum(), 2
        )
        intersections = np.bincount(
            self._owners[in_majority[member_indices]], minlength=len(self.sizes)
        )
        return self.sizes + in_majority.sum() - 2 * intersections
