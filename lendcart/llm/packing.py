"""Pack documents into training sequences by best fit, splitting only those that are too long.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). The result matches
best-fit decreasing over the whole corpus, regardless of partitioning: Spark counts the pieces by
length, :mod:`lendcart.llm.best_fit` builds a plan from that histogram, and each piece is assigned
a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from lendcart.llm.best_fit import best_fit_decreasing
from lendcart.llm.expressions import column, valid_utf8_or_empty
from lendcart.llm.text import (
    arrow_schema,
    chunks,
    limit_arrow_batch_size,
    to_record_batch,
)
from lendcart.llm.tokens import (
    WordwiseEncoder,
    default_tokenizer_file,
    read_tokenizer_definition,
)
from lendcart.operators.ordering import with_running_totals
from lendcart.plans.bounded import collect_bounded, create_local_df
from lendcart.plans.parallel import repartition_if_small
from lendcart.plans.reuse import store

SEQUENCE_LENGTH = 2048

# Bytes of text per batched word lookup. Each lookup scans all known words.
LOOKUP_BYTES = 1 << 20


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it if it exceeds ``capacity`` tokens.

    Returns the document id, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32). Every piece of a document except the first is full. A null or
    empty text yields one piece containing only ``eos_token_id``. Rows are not deduplicated.
    Null ids are preserved, other columns are ignored, and empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    definition = read_tokenizer_definition(tokenizer_file or default_tokenizer_file())
    texts = repartition_if_small(
        docs.select(
            column(id_col).alias("id"), valid_utf8_or_empty(text_col).alias("text")
        )
    )
    ddl = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    schema = arrow_schema(ddl)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordwiseEncoder(definition)
        for chunk in chunks(batches, LOOKUP_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
            doc_indices, pieces = _compute_piece_bounds(np.diff(offsets) + 1, capacity)
            pieces["id"] = chunk["id"].take(doc_indices)
            pieces["ids"] = to_binary_array(
                ids_with_eos.view(np.uint8), 4 * sizes_to_offsets(pieces["length"])
            )
            yield to_record_batch(pieces, schema)

    return (
        limit_arrow_batch_size(texts)
        .mapInArrow(tokenize, ddl)
        .withColumnRenamed("id", id_col)
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``length`` must be between 1 and ``capacity``. All other columns are passed through, so drop
    ``ids`` first if only the layout is needed. Existing ``sequence_id`` and ``offset`` columns are
    replaced. Ties between pieces of equal length are broken by their column values.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    row = F.struct(*map(column, passthrough_cols)).alias("row")
    rows = store(pieces.select(F.col("length").cast("long"), row))
    length_counts = collect_bounded(
        rows.groupBy("length").count(), "different lengths", capacity
    )
    plan = create_local_df(
        pieces.sparkSession,
        best_fit_decreasing(
            {length or 0: count for length, count in length_counts}, capacity
        ),
        "length long, first_item long, count long, first_bin long, per_bin long, offset long",
    )
    ranked = with_running_totals(
        rows.withColumn("item", F.lit(1)), ["length"], ["row"], ["item"]
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("place", F.col("item_before") - F.col("first_item"))
        .filter("place >= 0 AND place < count")
        .select(
            "row.*",
            F.expr("first_bin + place DIV per_bin").alias("sequence_id"),
            F.expr("offset + place % per_bin * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: ``sequence_id``, ``ids`` and piece ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), offsets)


def _compute_piece_bounds(
    token_counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    """Return each piece's document index, number, start and length, given tokens per document."""
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    end = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return doc_indices, {"piece": piece_indices, "start": start, "length": end - start}
