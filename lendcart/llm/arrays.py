"""Small NumPy building blocks for ragged data and hashing inside tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of the consecutive parts starts, followed by their total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size - 1``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a column differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Cut a sequence into ``(from, to)`` that weigh less than ``limit`` plus their last element."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return list(pairwise([*starts.tolist(), len(sizes)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, which depends on nothing but those bytes."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    counts = sizes // 8 + 1
    bounds = sizes_to_offsets(counts)
    place = concat_ranges(0, counts)
    parts = octets[np.repeat(starts, counts) + 8 * place]
    # A span's last part holds its remaining 0 to 7 bytes, closed by a set bit.
    end_bit = np.uint64(1) << (8 * (sizes % 8)).astype(np.uint64)
    last = bounds[1:] - 1
    parts[last] = parts[last] & (end_bit - np.uint64(1)) | end_bit
    return np.add.reduceat(
        mix64(parts + place.astype(np.uint64) * GOLDEN_RATIO), bounds[:-1]
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between consecutive offsets as an Arrow array, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(owners: np.ndarray, rows: int, **fields: np.ndarray) -> pa.Array:
    """One list of structs per row, from fields that are in the order of their owning rows."""
    offsets = sizes_to_offsets(np.bincount(owners, minlength=rows)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)
