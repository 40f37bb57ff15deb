"""Match sequential patterns against shoppers' visit histories within a task.

A history matches a pattern if greedily taking the earliest possible visit for each itemset
completes it. A *segment* of a history is summarized as a state transition table: for each pattern
and starting step, the step reached by the end of the segment. These summaries compose, so a
history of any length can be split anywhere and matched in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendcart.operators.mining.bitmaps import (
    BasketBatch,
    CandidateItemsets,
    dictionary_encode_lists,
    expand_ranges,
)

# Visits are chunked to limit the itemset-by-visit matrix to this many cells.
MAX_CELLS = 1 << 24
MAX_VISITS = (1 << 15) - 2


class SequencePatterns:
    """Sequences of non-empty itemsets, encoded once for matching against multiple batches."""

    def __init__(self, patterns: pa.Array):
        itemsets = patterns.flatten()
        _, item_idx, sizes = dictionary_encode_lists(itemsets)
        _, unique_idx, itemset_ids = np.unique(
            _left_pad(item_idx, sizes), True, True, axis=0
        )
        self._sets = CandidateItemsets(itemsets.take(unique_idx))
        self._steps = _left_pad(itemset_ids, pc.list_value_length(patterns).to_numpy())
        self._prefixes, prefix_ids = np.unique(
            self._steps[:, :-1], return_inverse=True, axis=0
        )
        self._families = np.split(
            np.argsort(prefix_ids), np.cumsum(np.bincount(prefix_ids))[:-1]
        )
        self._max_visits = min(MAX_CELLS // len(unique_idx) + 1, MAX_VISITS)

    def parts(self, visits: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split visits into chunks small enough for ``match``."""
        for start in range(0, len(visits), self._max_visits):
            yield visits.slice(start, self._max_visits)

    def match(
        self, visits: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Match the histories delimited by ``offsets``; the first and last may be incomplete.

        Returns per-pattern match counts for the interior histories, and segment summaries for
        the first and last.
        """
        next_position, last_match_end = self._index(visits, offsets)
        counts = np.zeros(len(self._steps), np.int64)
        for prefix, pattern_idx in zip(self._prefixes, self._families):
            position = offsets[1:-2]
            for step in prefix:
                position = next_position[step].take(position)
            counts[pattern_idx] = (
                last_match_end[self._steps[pattern_idx, -1], 1:-1] > position
            ).sum(1, np.int16)
        boundary_idx = sorted({0, len(offsets) - 2})
        return counts, [
            self._summarize(next_position, *offsets[i : i + 2]) for i in boundary_idx
        ]

    def _index(
        self, visits: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build two lookup tables with one row per itemset.

        The first maps each position to the position after the next matching visit. The second
        maps each history to the position after its last matching visit. The padding step, -1,
        gets an identity row in the first table.
        """
        bitmaps = self._sets.match(BasketBatch(visits)).view(np.uint8)
        is_match = np.unpackbits(
            bitmaps, axis=1, count=len(visits), bitorder="little"
        ).view(bool)
        positions = np.arange(len(visits) + 2, dtype=np.int16)
        next_position = np.full((len(is_match) + 1, len(positions)), positions[-1])
        np.copyto(next_position[:-1, :-2], positions[1:-1], where=is_match)
        np.minimum.accumulate(
            next_position[:, ::-1], axis=1, out=next_position[:, ::-1]
        )
        next_position[-1] = positions
        return next_position, np.maximum.reduceat(
            is_match * positions[1:-1], offsets[:-1], axis=1
        )

    def _summarize(
        self, next_position: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        n_patterns, n_steps = self._steps.shape
        summary = np.tile(np.arange(n_steps + 1, dtype=np.uint8), (n_patterns, 1))
        for first_step in range(n_steps):
            position = start
            for step in self._steps.T[first_step:]:
                position = next_position[step, position]
                summary[:, first_step] += position <= stop
        return summary


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose the summaries of two consecutive segments."""
    return np.take_along_axis(later, earlier, axis=1)


def is_full_match(summary: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the patterns that a segment matches in full."""
    return summary[:, 0] == summary.shape[1] - 1


def _left_pad(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Convert flattened lists to matrix rows, left-padding shorter lists with -1."""
    matrix = np.full((len(sizes), sizes.max()), -1)
    matrix[expand_ranges(sizes.max() - sizes, np.full(len(sizes), sizes.max()))] = (
        values
    )
    return matrix
