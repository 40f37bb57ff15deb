"""Exact corpus token counts and a fixed-size symbol vocabulary for neural network input.

Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end-of-text token per
text, represented by the empty string. The most frequent tokens each get a dedicated symbol. All
others share symbols by word *shape*: their first two bytes, which hint at their language, and any
trailing punctuation.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.llm.arrays import to_binary_array, mix64, sizes_to_offsets
from lendcart.llm.text import (
    Words,
    arrow_schema,
    rebatch,
    chunks,
    limit_arrow_batch_size,
    is_any_of,
    to_record_batch,
    to_utf8_buffers,
)
from lendcart.plans.bounded import collect_bounded

N_WORD_SHAPES = 1 << 15

# The most frequent shapes each get a dedicated symbol; the rest share the last SHARED_SYMBOLS.
SHAPE_SYMBOLS, SHARED_SYMBOLS = 512, 32

BLOCK_BYTES = 14 << 20

# Longer words are excluded from the vocabulary, so its size in bytes is bounded too.
MAX_WORD_BYTES = 64


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: token ``i`` is ``distinct[codes[i]]``; ``offsets`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The subset of token statistics that is serialized with each task.

    ``words``, ``counts`` and ``word_symbols`` describe the most frequent tokens, end-of-text first.
    ``masses`` is, for each symbol, the sum of its tokens' add-one smoothed counts, plus 1 for shape
    symbols, which also cover unseen words. ``total`` and ``size`` are the total and distinct token
    counts.
    """

    words: pa.Array
    counts: np.ndarray
    word_symbols: np.ndarray
    shape_symbols: np.ndarray
    masses: np.ndarray
    total: int
    size: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is -1 for out-of-vocabulary words."""
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        in_vocab = indices >= 0
        symbols = np.where(
            in_vocab, self.word_symbols[indices], self.shape_symbols[_shapes(words)]
        )
        return symbols, np.where(in_vocab, self.counts[indices], -1)


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize a non-empty array of texts."""
    parts, counts = [], []
    for chunk in chunks([pa.record_batch({"text": texts})]):
        words = Words(chunk["text"], lower=True)
        data, offsets = to_utf8_buffers(words.strings())
        text_ends = words.bounds[1:]
        parts.append(
            to_binary_array(data, np.insert(offsets, text_ends, offsets[text_ends]))
        )
        counts.append(words.counts + 1)
    encoded = pa.concat_arrays(parts).dictionary_encode()
    offsets = sizes_to_offsets(np.concatenate(counts))
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return ``(word, shape, count)`` for each distinct token in the ``text`` column."""
    ddl = "word binary, shape int, count long"
    schema = arrow_schema(ddl)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, BLOCK_BYTES):
            words, codes, _ = tokenize(block["text"])
            columns = {
                "word": words,
                "shape": _shapes(words),
                "count": np.bincount(codes),
            }
            yield to_record_batch(columns, schema)

    partial_counts = limit_arrow_batch_size(texts.select("text")).mapInArrow(
        count_partition, ddl
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def build_vocabulary(counts: DataFrame, n_symbols: int, max_words: int) -> Vocabulary:
    """Select up to ``max_words`` frequent words and assign symbols by descending smoothed count."""
    if not SHAPE_SYMBOLS < n_symbols <= 1 << 16:
        raise ValueError(
            f"Expected more than {SHAPE_SYMBOLS} symbols and at most 65536."
        )
    frequent = _get_most_frequent_words(
        counts.filter(F.length("word").between(1, MAX_WORD_BYTES)), max_words
    )
    n_end_tokens = counts.filter("length(word) = 0").agg(F.sum("count")).first()[0] or 0
    words = pa.concat_arrays([pa.array([b""]), *frequent["word"].chunks]).cast(
        pa.large_binary()
    )
    word_counts = np.append(n_end_tokens, frequent["count"].to_numpy())
    shapes = _shapes(words)

    totals, sizes = by_shape = np.zeros((2, N_WORD_SHAPES), np.int64)
    shape_counts = counts.groupBy("shape").agg(F.sum("count"), F.count("*"))
    for shape, *sums in collect_bounded(shape_counts, "shapes", N_WORD_SHAPES):
        by_shape[:, shape] = sums

    # A small corpus leaves some symbols unused; they get near-zero mass.
    n_dedicated = min(len(words), n_symbols - SHAPE_SYMBOLS)
    masses = np.full(n_symbols, 1e-9)
    masses[:n_dedicated] = word_counts[:n_dedicated] + 1
    shape_masses = (
        totals
        + sizes
        - np.bincount(shapes[:n_dedicated], masses[:n_dedicated], N_WORD_SHAPES)
    )
    rank = np.argsort(np.argsort(-shape_masses, kind="stable"))
    n_dedicated_shapes = SHAPE_SYMBOLS - SHARED_SYMBOLS
    slots = np.where(
        rank < n_dedicated_shapes, rank, n_dedicated_shapes + rank % SHARED_SYMBOLS
    )
    masses[-SHAPE_SYMBOLS:] = np.bincount(slots, shape_masses.clip(0)) + 1
    order = np.append(0, 1 + np.argsort(-masses[1:], kind="stable"))
    symbol_ids = np.argsort(order).astype(np.uint16)
    shape_symbols = symbol_ids[-SHAPE_SYMBOLS:][slots]
    word_symbols = np.append(
        symbol_ids[:n_dedicated], shape_symbols[shapes[n_dedicated:]]
    )
    total, size = by_shape.sum(axis=1).tolist()
    return Vocabulary(
        words, word_counts, word_symbols, shape_symbols, masses[order], total, size
    )


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return at most ``max_words`` top words, using a log-scale histogram to pick the cutoff."""
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(
        collect_bounded(counts.groupBy(count_bin).count(), "levels of counts"),
        reverse=True,
    )
    cumulative = np.cumsum([n_words for _, n_words in histogram])
    cutoff = max(
        (bin_id for (bin_id, _), n in zip(histogram, cumulative) if n > max_words),
        default=-1,
    )
    frequent = counts.filter(count_bin > cutoff).select("word", "count").toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])


def _shapes(words: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(words)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = offsets[1:] - 1
    prefix = data[first].astype(np.int64) << 8 | data[np.minimum(first + 1, last)]
    trailing_punct = data[last] * is_any_of(data[last], string.punctuation.encode())
    shapes = mix64(prefix << 8 | trailing_punct) % np.uint64(N_WORD_SHAPES)
    return np.where(last < first, 0, shapes.astype(np.int32))
