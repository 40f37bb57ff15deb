"""Group text windows into segments by minimizer so that identical windows share a bucket.

A window is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is the fixed-length
substring with the lowest hash, which depends only on the window's bytes. Identical windows thus have
the same anchor at the same offset, and adjacent windows usually share an anchor. A *segment* is a
run of ``count`` windows from ``start`` that share one anchor: its ``bucket`` is the anchor's hash,
and its ``lead`` is the anchor's offset within the first window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendcart.llm.arrays import run_start_mask, mix64, find_runs

CHUNK_BYTES = 1 << 17


class Segments(NamedTuple):
    """Segments as parallel arrays. ``start`` is a byte offset into the concatenated texts."""

    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray


def get_anchor_length(length: int) -> int:
    """Return about a third of the window length, rounded down to a power of two.

    Shorter anchors match by chance, while longer ones produce short segments.
    """
    return 1 << (max(length // 3, 1).bit_length() - 1)


def find_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    """Segment all windows of the texts delimited by ``offsets``, in chunks of ``CHUNK_BYTES``."""
    anchor_length = get_anchor_length(length)
    chunks = [np.zeros((4, 0), np.int64)]
    for base in range(0, len(data) - length + 1, CHUNK_BYTES):
        hashes = _rolling_hashes(
            data[base : base + CHUNK_BYTES + length - 1], anchor_length
        )
        anchors = _sliding_argmin(hashes, length - anchor_length + 1)
        positions_per_text = np.diff(np.clip(offsets, base, base + len(anchors)))
        bytes_left = np.repeat(offsets[1:] - base, positions_per_text) - np.arange(
            len(anchors)
        )
        windows = np.flatnonzero(bytes_left >= length)
        run_starts, count = find_runs(anchors[windows])
        start = windows[run_starts]
        anchor_pos = anchors[start]
        chunks.append(
            np.stack(
                (
                    base + start,
                    count,
                    anchor_pos - start,
                    hashes[anchor_pos].view(np.int64),
                )
            )
        )
    return Segments(*np.concatenate(chunks, axis=1))


def collapse_periodic_segments(
    data: np.ndarray, segments: Segments, length: int
) -> tuple[Segments, np.ndarray, np.ndarray]:
    """Deduplicate consecutive identical segments. A line of dashes, for example, has one per byte.

    Returns the remaining segments, and the start and end offsets of the collapsed repeats.
    """
    start, count, lead, bucket = segments
    is_run_start = run_start_mask(count, lead, bucket)
    is_run_start[1:] |= start[1:] != start[:-1] + count[:-1]
    run_starts, run_sizes = find_runs(np.cumsum(is_run_start))
    keep_mask, spans = np.ones(len(start), bool), []
    for first, n_copies in zip(run_starts[run_sizes > 1], run_sizes[run_sizes > 1]):
        period = count[first]
        low = start[first]
        high = start[first] + n_copies * period + length - 1
        if np.array_equal(data[low : high - period], data[low + period : high]):
            keep_mask[first + 1 : first + n_copies] = False
            spans.append((low, high))
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return Segments(*(values[keep_mask] for values in segments)), starts, ends


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` bytes (a power of two) by combining its halves' hashes."""
    hashes = data.astype(np.uint64)
    for level, factor in enumerate(
        mix64(np.arange(width.bit_length() - 1)) | np.uint64(1)
    ):
        half = 1 << level
        hashes = hashes[:-half] * factor + hashes[half:]
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while stride := min(covered, width - covered):
        minima = np.minimum(minima[:-stride], minima[stride:])
        covered = covered + stride
    return (minima & index_mask).astype(np.int64)
