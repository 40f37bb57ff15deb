"""Quality filters based on repetition within a document.

Word n-grams use a rolling hash: the hash of an n-gram extends that of its first n - 1 words.
Only a repeated n-gram can be the prefix of a longer repeated one, so candidates are pruned at
each length. All metrics are computed per document, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.llm.arrays import (
    GOLDEN_RATIO,
    run_start_mask,
    hash_spans,
    mix64,
    sizes_to_offsets,
)
from lendcart.llm.expressions import column, text_or_empty
from lendcart.llm.text import (
    Columns,
    Words,
    arrow_schema,
    chunks,
    limit_arrow_batch_size,
    is_any_of,
    to_record_batch,
)

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated windows of ``repeat_window`` words. ``max_ngram_coverage`` maps each n-gram
    length to the maximum fraction of word characters inside n-grams that occur more than once.
    ``max_line_coverage`` limits the same fraction for lines that duplicate an earlier line.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 5: 0.4, 7: 0.35, 10: 0.3}
    )
    max_line_coverage: float = 0.2
    max_symbols_per_word: float = 0.25

    def __post_init__(self) -> None:
        if min([self.repeat_window, *self.max_ngram_coverage]) < 2:
            raise ValueError("An n-gram has at least two words.")


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, count and coverage metrics, and ``base_failed`` and ``kept`` flags.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the occurrences of ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in any occurrence of a repeated window.

    A null or empty text has all-zero metrics and fails the minimum word count. Texts are never
    truncated. Rows are evaluated independently, regardless of id, and thresholds are inclusive.
    Other columns are ignored, and empty input yields no rows.
    """
    reports = docs.select(
        column(id_col).alias("id"),
        _quality_report_column(text_col, rules).alias("report"),
    )
    return limit_arrow_batch_size(reports).select(F.col("id").alias(id_col), "report.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    return limit_arrow_batch_size(docs).filter(
        _quality_report_column(text_col, rules)["kept"]
    )


def _quality_report_column(text_col: str, rules: QualityRules) -> Column:
    fields = [f"{name} long" for name in COUNT_COLUMNS]
    fields += ["base_failed boolean", "kept boolean", "line_coverage double"]
    fields += [
        f"ngram_coverage_{length} double" for length in sorted(rules.max_ngram_coverage)
    ]
    ddl = ", ".join(fields)
    schema = arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def quality_report(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})])
        reports = [
            to_record_batch(_apply_quality_rules(chunk["text"], rules), schema)
            for chunk in text_chunks
        ]
        return pa.Table.from_batches(reports, schema).to_struct_array().combine_chunks()

    return quality_report(text_or_empty(text_col))


def _apply_quality_rules(texts: pa.Array, rules: QualityRules) -> Columns:
    words = Words(texts)
    continuation_bytes = np.add.reduceat(
        words.data >> 6 == 2, words.starts, dtype=np.int32
    )
    char_offsets = sizes_to_offsets(words.sizes - continuation_bytes)
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_per_doc(
        starts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[starts], weights, len(texts)).astype(np.int64)

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum_per_doc(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    symbol_positions = np.flatnonzero(is_any_of(words.data, SYMBOLS))
    duplicate_lines = _find_duplicate_lines(words)
    report = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.offsets)),
        "n_dup_lines": sum_per_doc(duplicate_lines[0]),
        "line_coverage": compute_coverage(*duplicate_lines),
    }
    passed = report["line_coverage"] <= rules.max_line_coverage
    passed &= report["n_symbols"] <= rules.max_symbols_per_word * words.counts
    max_length = max([rules.repeat_window, *rules.max_ngram_coverage])
    for length, starts, ends in _find_repeated_ngrams(words, max_length):
        if length == rules.repeat_window:
            report["n_repeat_words"] = sum_per_doc(starts, ends - starts)
        if length in rules.max_ngram_coverage:
            coverage = report[f"ngram_coverage_{length}"] = compute_coverage(
                starts, ends
            )
            passed &= coverage <= rules.max_ngram_coverage[length]
    is_repetitive = (
        100 * report["n_repeat_words"] > rules.max_repeat_percent * words.counts
    )
    base_failed = (words.counts < rules.min_words) | is_repetitive
    return {**report, "base_failed": base_failed, "kept": passed & ~base_failed}


def _find_repeated_ngrams(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length from 2 with the disjoint word ranges covered by its repeated n-grams."""
    word_hashes = words.hashes()
    remaining = words.remaining()
    starts = np.arange(len(word_hashes))
    ngram_hashes = word_hashes ^ mix64(words.owners)
    for length in range(2, max_length + 1):
        in_bounds = remaining[starts] >= length
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_RATIO + word_hashes[starts + length - 1]
        )
        order = np.argsort(ngram_hashes)
        duplicate_indices = np.flatnonzero(~run_start_mask(ngram_hashes[order]))
        is_repeated = np.zeros(len(starts), bool)
        is_repeated[order[duplicate_indices]] = is_repeated[
            order[duplicate_indices - 1]
        ] = True
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        ends = starts + length
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        yield length, starts, ends


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line of the same text."""
    line_offsets = np.union1d(
        words.offsets, np.flatnonzero(words.data == ord("\n")) + 1
    )
    word_bounds = np.searchsorted(words.starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(word_bounds))
    starts = line_offsets[nonblank_lines]
    ends = line_offsets[nonblank_lines + 1]
    ends -= words.data[ends - 1] == ord("\n")
    keys = hash_spans(words.data, starts, ends - starts) ^ mix64(
        words.owners[word_bounds[nonblank_lines]]
    )
    duplicate_lines = np.delete(nonblank_lines, np.unique(keys, return_index=True)[1])
    return word_bounds[duplicate_lines], word_bounds[duplicate_lines + 1]
