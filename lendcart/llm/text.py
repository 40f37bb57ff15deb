"""Pass texts to NumPy in size-bounded chunks and split them into words with vectorized code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendcart.llm.arrays import (
    to_binary_array,
    hash_spans,
    sizes_to_offsets,
    split_by_size,
)

# Small enough for a kernel's temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# By default an Arrow batch can reach 64 MB, and each task holds several off-heap copies of it.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

WHITE_SPACE = b"\t\n\x0b\x0c\r "

Columns = Mapping[str, Any]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    Spark reads the limit from the session at execution time, so the setting is not restored.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return df


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = 0,
) -> DataFrame:
    """Apply ``kernel`` to chunks of the ``text`` column and replace it with the output columns.

    Set ``block_bytes`` to use blocks of that size for kernels that benefit from larger inputs.
    """
    passthrough_schema = df.drop("text").schema
    kernel_schema = StructType.fromDDL(schema)
    passthrough_cols = passthrough_schema.names
    kernel_arrow_schema = to_arrow_schema(kernel_schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, block_bytes) if block_bytes else chunks(batches):
            result = to_record_batch(kernel(chunk["text"]), kernel_arrow_schema)
            columns = chunk.select(passthrough_cols).columns + result.columns
            yield pa.record_batch(columns, passthrough_cols + kernel_arrow_schema.names)

    output_schema = StructType(
        passthrough_schema.fields + kernel_schema.fields
    ).toNullable()
    return limit_arrow_batch_size(df).mapInArrow(apply_kernel, output_schema)


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``max_bytes`` of ``text``, without splitting any text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``max_bytes``, regardless of the input batch sizes."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks(batches):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= max_bytes:
            block = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        yield pa.concat_batches(buffer)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert Spark DDL to an Arrow schema. Call this on the driver: parsing needs a session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named NumPy or Arrow columns, ordered and cast to ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte array and the offsets that delimit each text. Nulls count as empty."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_any_of(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(values)] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


class Words:
    """The words in an array of texts, in order. A word is a maximal run of non-separator bytes.

    Word ``i`` is ``data[starts[i] : starts[i] + sizes[i]]`` and belongs to text ``owners[i]``.
    Text ``t`` has ``counts[t]`` words, indexed from ``bounds[t]``. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE
    ):
        data, self.offsets = to_utf8_buffers(texts)
        self.data = np.frombuffer(data.tobytes().lower(), np.uint8) if lower else data
        self._inside = ~is_any_of(self.data, separators)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.sizes = np.flatnonzero(is_boundary[1:] & self._inside) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.sizes)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(self.data[self._inside], sizes_to_offsets(self.sizes))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))
