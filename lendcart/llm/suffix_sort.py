"""Sort suffixes to a fixed byte depth with a most-significant-digit (MSD) radix sort."""

from __future__ import annotations

import numpy as np

from lendcart.llm.arrays import run_start_mask

DIGIT_BYTES = 64


def find_equal_prefixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes that share their first ``depth`` bytes with another in their group.

    Each pass splits the groups by their next digit. Singleton groups are dropped, and groups whose
    digits are all equal skip the sort. Returns the indices of the remaining suffixes, with matches
    adjacent, and a boolean mask marking the start of each group of matches.
    """
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    digit_view = np.ndarray(len(data), f"V{DIGIT_BYTES}", padded, strides=(1,))
    order = np.argsort(groups, kind="stable")
    order, is_group_start = _drop_singletons(order, run_start_mask(groups[order]))
    for offset in range(0, depth, DIGIT_BYTES):
        digits = (
            digit_view[starts[order] + offset].view(np.uint8).reshape(-1, DIGIT_BYTES)
        )
        digits[:, depth - offset :] = 0
        group_ids = np.cumsum(is_group_start, dtype=np.uint32)
        needs_split = np.zeros(len(group_ids) + 1, bool)
        needs_split[group_ids[_differs_from_previous(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_split[group_ids])
        sort_keys = np.hstack(
            (
                group_ids[unsorted_idx, None].astype(">u4").view(np.uint8),
                digits[unsorted_idx],
            )
        )
        sorted_idx = unsorted_idx[
            np.argsort(sort_keys.view(f"S{4 + DIGIT_BYTES}").ravel(), kind="stable")
        ]
        order[unsorted_idx] = order[sorted_idx]
        is_group_start[unsorted_idx] |= _differs_from_previous(digits[sorted_idx])
        order, is_group_start = _drop_singletons(order, is_group_start)
    return order, is_group_start


def _differs_from_previous(digits: np.ndarray) -> np.ndarray:
    """Flag each digit that differs from the previous one.

    A digit is eight 64-bit words, so the eight comparison results can be read as a single uint64.
    """
    words = digits.view(np.uint64)
    differs = np.ones(len(digits), bool)
    differs[1:] = (words[1:] != words[:-1]).view(np.uint64).ravel() != 0
    return differs


def _drop_singletons(
    order: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_match = ~(is_group_start & np.roll(is_group_start, -1))
    return order[has_match], is_group_start[has_match]
