"""Exact substring deduplication: remove every long byte string that repeats in a corpus.

As in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), duplicates are
adjacent suffix array entries that share their first ``length`` bytes. Suffixes therefore only need
to be radix-sorted to that depth, and any groups still tied are duplicates.

Spark buckets suffixes by the leading radix digit, the hash of a window's anchor
(:mod:`lendcart.llm.anchors`). This resolves most suffixes without shuffling any text. The rest are
shuffled to their buckets and sorted by their bytes (:mod:`lendcart.llm.suffix_sort`), so anchor
hashes only affect partitioning and never determine a match.

Skewed buckets are salted into parts. Each part finds its own duplicates and forwards one copy of
each distinct window to the next pass, which uses longer anchors and therefore smaller buckets.

Duplicate word passages use the same sort, with each word encoded as its 64-bit hash. Positions and
lengths are therefore measured in symbols of ``width`` bytes, which are either bytes or words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcart.llm.anchors import (
    get_anchor_length,
    find_segments,
    collapse_periodic_segments,
)
from lendcart.llm.arrays import (
    to_binary_array,
    run_start_mask,
    hash_spans,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    split_by_size,
)
from lendcart.llm.expressions import (
    evaluate_once,
    column,
    text_digest,
    row_key,
    text_or_empty,
)
from lendcart.llm.frames import (
    join_lookup,
    get_rows_per_salt,
    bloom_prefilter,
    with_texts,
)
from lendcart.llm.suffix_sort import find_equal_prefixes
from lendcart.llm.text import (
    Columns,
    Words,
    arrow_schema,
    map_texts,
    to_record_batch,
    to_utf8_buffers,
)
from lendcart.plans.reuse import store

REPEAT_BYTES = 400
PASSAGE_WORDS = 50
MAX_BUCKET_SEGMENTS = 1024
SEGMENTS_PER_SORT = 256
ANCHOR_GROWTH_FACTOR = 8
BYTE_WIDTH, WORD_WIDTH = 1, 8

SPANS_TYPE = "array<struct<start: long, end: long>>"
SEGMENTS_TYPE = "array<struct<start: long, count: int, lead: int, bucket: long>>"
# A sort pass outputs runs of duplicate windows and, where ``bytes`` is set, next-pass segments.
SORT_OUTPUT_SCHEMA = (
    "row binary, start long, count int, lead int, bucket long, bytes binary"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    max_bucket: int = MAX_BUCKET_SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's id, ``n_bytes``, ``removed`` duplicate spans and ``kept`` bytes.

    A UTF-8 byte is removed if it falls in a window of ``length`` bytes that also occurs at another
    position, in the same text or any other, even if the two overlap. All occurrences are removed,
    so no tie-breaking is needed. ``removed`` lists the maximal spans as ``(start, end)``; they may
    split a multi-byte character.

    A duplicate passage of many short words can still be too short to remove. ``passage_words``
    adds a ``passages`` column: the maximal spans, as ``(start, end)`` word offsets, covered by
    duplicate windows of that many words. Words are split on any ASCII whitespace. Passages are
    reported whether or not they were removed, and do not affect other columns.

    Null and empty texts have zero bytes. Texts are never truncated. Duplicate rows match each
    other, so all their text is removed unless it is shorter than ``length``. Null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    if length < 2 or max_bucket < 2:
        raise ValueError(
            "Repeats have at least two bytes, and buckets at least two segments."
        )
    if passage_words is not None and passage_words < 2:
        raise ValueError("Passages have at least two words.")
    duplicates = _find_duplicate_spans(
        docs, length, BYTE_WIDTH, max_bucket, id_col, text_col
    )
    duplicates = duplicates.withColumnRenamed("spans", "removed")
    passage_cols = []
    if passage_words is not None:
        passages = _find_duplicate_spans(
            docs, passage_words, WORD_WIDTH, max_bucket, id_col, text_col
        )
        duplicates = duplicates.join(passages, "digest", "full")
        passage_cols = [
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("passages")
        ]

    text = text_or_empty(text_col).cast("binary")
    keyed_docs = docs.select(
        column(id_col).alias("id"),
        text_digest(text).alias("digest"),
        text.alias("text"),
    )
    removed_spans = F.coalesce("removed", F.array().cast(SPANS_TYPE))
    return join_lookup(keyed_docs, F.col("digest"), duplicates, "left").select(
        F.col("id").alias(id_col),
        F.length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        evaluate_once(
            F.col("text"), lambda full_text: _remove_spans(full_text, removed_spans)
        ).alias("kept"),
        *passage_cols,
    )


def _find_duplicate_spans(
    docs: DataFrame,
    length: int,
    width: int,
    max_bucket: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the ``digest`` of each text with duplicate windows and the ``spans`` they cover."""
    texts = store(_segment_distinct_texts(docs, length, width, id_col, text_col))
    all_segments = texts.select("row", F.inline("segments"))
    bucket_sizes = _find_shared_buckets(all_segments)
    max_bucket = get_rows_per_salt(
        docs.sparkSession, bucket_sizes.agg(F.sum("size")).first()[0] or 0, max_bucket
    )
    candidates = (
        bloom_prefilter(all_segments, "bucket", bucket_sizes)
        .join(bucket_sizes, "bucket")
        .groupBy("row")
    )
    candidates = candidates.agg(
        F.expr("collect_list(struct(start, count, lead, bucket, size)) AS own")
    )

    segments = _extract_segments(
        with_texts(store(candidates), docs, id_col, text_col), length, width
    )
    spans = texts.select("row", F.inline("repeats"))
    for pass_spans in _run_sort_passes(segments, length, width, max_bucket):
        spans = spans.union(pass_spans)
    return _merge_spans(spans).join(texts, "row").select("digest", "spans")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    words = Words(texts)
    return words.hashes(), words.bounds


def _segment_distinct_texts(
    docs: DataFrame, length: int, width: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``row`` key, ``segments`` and trivial ``repeats`` of each distinct text that fits
    a window. Trivial repeats are periodic spans, or the whole text if it has an exact duplicate.
    """

    def segment_texts(texts: pa.Array) -> Columns:
        data, offsets = (
            _hash_words(texts) if width == WORD_WIDTH else to_utf8_buffers(texts)
        )
        segments, starts, ends = collapse_periodic_segments(
            data, find_segments(data, offsets, length), length
        )
        segment_text_idx = np.searchsorted(offsets, segments.start, "right") - 1
        segments = segments._replace(start=segments.start - offsets[segment_text_idx])
        repeat_text_idx = np.searchsorted(offsets, starts, "right") - 1
        text_starts = offsets[repeat_text_idx]
        return {
            "end": np.diff(offsets),
            "segments": to_list_array(
                segment_text_idx, len(texts), **segments._asdict()
            ),
            "repeats": to_list_array(
                repeat_text_idx,
                len(texts),
                start=starts - text_starts,
                end=ends - text_starts,
            ),
        }

    text = text_or_empty(text_col)
    keyed_docs = docs.filter(F.octet_length(text) >= length).select(
        text_digest(text).alias("digest"),
        row_key(id_col, text_col).alias("row"),
        text.alias("text"),
    )
    full_span = F.array(F.struct(F.lit(0), F.first("end"))).cast(SPANS_TYPE)
    return (
        map_texts(
            keyed_docs,
            segment_texts,
            f"end long, segments {SEGMENTS_TYPE}, repeats {SPANS_TYPE}",
        )
        .filter(F.col("end") >= length)
        .groupBy("digest")
        .agg(
            F.min("row").alias("row"),
            F.first("segments").alias("segments"),
            F.when(F.count("*") > 1, full_span)
            .otherwise(F.first("repeats"))
            .alias("repeats"),
        )
    )


def _find_shared_buckets(segments: DataFrame) -> DataFrame:
    """Return the ``size`` of each bucket with multiple segments. The rest have no duplicates."""
    return store(
        segments.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )


def _extract_segments(candidates: DataFrame, length: int, width: int) -> DataFrame:
    """Explode each text's ``own`` array into one row per segment, adding its ``bytes``."""

    def encode_word_hashes(texts: pa.Array) -> Columns:
        hashes, offsets = _hash_words(texts)
        return {"text": to_binary_array(hashes.view(np.uint8), offsets * width)}

    def add_segment_bytes(text: Column) -> Column:
        def slice_text(segment: Column) -> Column:
            return F.substring(
                text,
                segment.start * width + 1,
                (segment["count"] + (length - 1)) * width,
            )

        return F.transform(
            "own", lambda segment: segment.withField("bytes", slice_text(segment))
        )

    if width == WORD_WIDTH:
        candidates = map_texts(candidates, encode_word_hashes, "text binary")
    return candidates.select(
        "row",
        F.inline_outer(evaluate_once(F.col("text").cast("binary"), add_segment_bytes)),
    )


def _run_sort_passes(
    segments: DataFrame, length: int, width: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield each pass's duplicate spans as ``(row, start, end)``. Once the anchor fills the window,
    a skewed bucket holds one distinct string, and each pass divides its size by ``max_bucket``.
    """
    stride = length - get_anchor_length(length) + 1
    while True:
        stride = -(-stride // ANCHOR_GROWTH_FACTOR)
        pass_output = store(_sort_pass(segments, length, width, stride, max_bucket))
        end = F.col("start") + F.col("count") + (length - 1)
        yield pass_output.filter("bucket IS NULL").select("row", "start", end)
        unresolved = pass_output.filter("bucket IS NOT NULL")
        if unresolved.isEmpty():
            return
        segments = unresolved.join(_find_shared_buckets(unresolved), "bucket")


def _sort_pass(
    segments: DataFrame, length: int, width: int, stride: int, max_bucket: int
) -> DataFrame:
    schema = arrow_schema(SORT_OUTPUT_SCHEMA)

    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_part(batches):
            for columns in _sort_parts(batch, length, width, stride):
                yield to_record_batch(columns, schema)

    salt = F.pmod(F.xxhash64("row", "start"), F.ceil(F.col("size") / max_bucket))
    salted = segments.select(
        F.xxhash64("bucket", salt).alias("part"),
        (F.col("size") > max_bucket).alias("salted"),
        *("row", "start", "count", "lead", "bytes"),
    )
    # Range partitioning balances row counts; hashing could put several full parts in one task.
    return (
        salted.repartitionByRange("part")
        .sortWithinPartitions("part")
        .mapInArrow(sort_partition, SORT_OUTPUT_SCHEMA)
    )


def _rebatch_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``part`` into small batches without splitting any part."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts, sizes = find_runs(batch["part"].to_numpy())
        for first, stop in split_by_size(sizes[:-1], SEGMENTS_PER_SORT):
            yield batch.slice(starts[first], starts[stop] - starts[first])
        pending = [batch.slice(starts[-1])]
    yield from pending


def _sort_parts(
    batch: pa.RecordBatch, length: int, width: int, stride: int
) -> Iterator[Columns]:
    """Sort each part's windows; yield the duplicates, then next-pass segments for salted parts."""
    data, offsets = to_utf8_buffers(batch["bytes"])
    counts = batch["count"].to_numpy()
    segment_idx = np.repeat(np.arange(len(batch)), counts)
    window_offsets = concat_ranges(0, counts)
    positions = offsets[segment_idx] // width + window_offsets
    anchor_offsets = batch["lead"].to_numpy()[segment_idx] - window_offsets
    groups = (
        np.cumsum(run_start_mask(batch["part"].to_numpy()))[segment_idx] * length
        + anchor_offsets
    )
    duplicates, is_group_start = find_equal_prefixes(
        data, positions * width, groups, length * width
    )

    def group_into_runs(
        windows: np.ndarray, *group_keys: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        run_starts, count = find_runs(
            positions[windows] - np.arange(len(windows)), *group_keys
        )
        first_windows = windows[run_starts]
        start = (
            batch["start"].to_numpy()[segment_idx[first_windows]]
            + window_offsets[first_windows]
        )
        return first_windows, {
            "row": batch["row"].take(segment_idx[first_windows]),
            "start": start,
            "count": count,
        }

    first_windows, duplicate_runs = group_into_runs(np.sort(duplicates))
    yield duplicate_runs | dict.fromkeys(
        ("lead", "bucket", "bytes"), pa.nulls(len(first_windows))
    )

    needs_next_pass = batch["salted"].to_numpy(zero_copy_only=False)[segment_idx]
    needs_next_pass[duplicates[~is_group_start]] = False
    if needs_next_pass.any():
        # Windows with anchor offsets in the same stride share a span, which is their new anchor.
        windows = np.flatnonzero(needs_next_pass)
        first_windows, next_segments = group_into_runs(
            windows, anchor_offsets[windows] // stride
        )
        next_anchor_offsets = anchor_offsets[first_windows] % stride
        sizes = (next_segments["count"] + length - 1) * width
        anchor_sizes = np.full(len(first_windows), (length - stride + 1) * width)
        bucket = hash_spans(
            data, (positions[first_windows] + next_anchor_offsets) * width, anchor_sizes
        )
        segment_bytes = to_binary_array(
            data[concat_ranges(positions[first_windows] * width, sizes)],
            sizes_to_offsets(sizes),
        )
        yield next_segments | {
            "lead": next_anchor_offsets,
            "bucket": bucket.view(np.int64),
            "bytes": segment_bytes,
        }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans into a sorted ``spans`` array."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans.withColumn("opening", merged_start)
        .select("row", F.max("opening").over(window_spec).alias("start"), "end")
        .groupBy("row", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Casting between binary and string preserves the bytes."""
    fragments = F.zip_with(
        F.array_prepend(spans.end, F.lit(0).cast("long")),
        F.array_append(spans.start, F.length(text).cast("long")),
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(fragments, "").cast("binary")
