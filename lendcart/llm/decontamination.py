"""Detect benchmark contamination in a corpus using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). The fingerprint of a window of words is its k-gram with the lowest hash. Identical windows
have the same fingerprint, so no match is missed, and adjacent windows usually share one, so there
are few fingerprints. Those found on both sides are extended to the full window and compared word
by word, which makes the result exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.llm.expressions import (
    evaluate_once,
    column,
    get_elements,
    indices,
    to_regex_char_class,
    lower_ascii,
    row_key,
    text_or_empty,
)
from lendcart.llm.frames import anti_join, bloom_prefilter
from lendcart.plans.bounded import collect_bounded
from lendcart.plans.parallel import prepare_for_skew_join, repartition_if_small
from lendcart.plans.reuse import store

SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
WORD_PATTERN = f"[^{to_regex_char_class(SEPARATORS)}]+"
WINDOW_WORDS = 10
GRAM_WORDS = 5

# A k-gram's sort key packs its position into these low bits and its hash into the high bits.
POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Winnower:
    """Selects a k-gram of ``gram`` words as the fingerprint of every ``span`` consecutive words."""

    span: int
    gram: int

    @property
    def choices(self) -> int:
        """Number of k-grams in a span."""
        return self.span - self.gram + 1

    def hash_at(self, words: Column, pos: Column) -> Column:
        """Return the hash of the k-gram starting at ``pos``."""
        return F.xxhash64(F.lit(self.span), *get_elements(words, pos, self.gram))

    def places(self, words: Column) -> Column:
        """Return the distinct positions of the spans' minimum-hash k-grams, leftmost on ties."""

        def sort_key(pos: Column) -> Column:
            return self.hash_at(words, pos).bitwiseAND(~POSITION_MASK).bitwiseOR(pos)

        def min_key(keys: Column, start: Column) -> Column:
            candidates = get_elements(keys, start, self.choices)
            return F.least(*candidates) if self.choices > 1 else candidates[0]

        grams, spans = (
            indices(F.size(words) - (size - 1)) for size in (self.gram, self.span)
        )
        minima = evaluate_once(
            F.transform(grams, sort_key),
            lambda k: F.transform(spans, lambda i: min_key(k, i)),
        )
        return F.transform(
            F.array_distinct(minima), lambda k: k.bitwiseAND(POSITION_MASK).cast("int")
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram_size: int = GRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and benchmark matches (``hit_words`` and ``item_ids``).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is ``window_size`` consecutive words of an
    item, or the whole item if it is shorter. ``hit_words`` lists the zero-based positions of the
    words covered by any matching window, and ``item_ids`` the sorted, distinct ids of those items.

    Null and empty texts have no words in either input. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``. Texts are never truncated, and duplicate rows and rows
    with a null id each get their own result. Other columns are ignored. An empty benchmark
    produces no matches, and an empty corpus produces no rows.
    """
    word_counts, matches = _find_matches(
        docs, benchmark, window_size, gram_size, id_col, text_col
    )
    positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.array_distinct(positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return word_counts.join(
        prepare_for_skew_join(matches_by_row), "row", "left"
    ).select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long"),
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram_size: int = GRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, keeping all columns."""
    _, matches = _find_matches(
        docs, benchmark, window_size, gram_size, id_col, text_col
    )
    return anti_join(docs, row_key(id_col, text_col), matches.select("row").distinct())


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    gram_size: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(row, id, n_words)`` per row and ``(row, start, length, item_id)`` per match."""
    if not 1 <= gram_size <= window_size:
        raise ValueError("A k-gram has from one word to as many as a window.")
    windows = store(_build_benchmark_windows(benchmark, window_size))
    spans = collect_bounded(windows.select("span").distinct(), "spans", window_size)
    winnowers = [
        Winnower(span, min(span, gram_size)) for (span,) in spans or [(window_size,)]
    ]
    benchmark_hashes = reduce(
        DataFrame.union, (_window_fingerprints(windows, w) for w in winnowers)
    )
    benchmark_hashes = store(benchmark_hashes.distinct())

    # A single corpus scan yields each document's candidate matches and a sentinel row (null hash).
    def build_fingerprints(words: Column) -> Column:
        fingerprints = F.concat(
            *(_text_fingerprints(words, w, window_size) for w in winnowers)
        )
        sentinel = _fingerprint_struct(
            F.lit(None).cast("long"), F.size(words), F.lit(None).cast("string")
        )
        return F.array_append(fingerprints, sentinel)

    fingerprinted = repartition_if_small(
        docs.select(*map(column, (id_col, text_col)))
    ).select(
        row_key(id_col, text_col).alias("row"),
        column(id_col).alias("id"),
        evaluate_once(_extract_words(text_col), build_fingerprints).alias("marks"),
    )
    prefiltered = store(
        bloom_prefilter(
            fingerprinted.select("row", "id", F.inline_outer("marks")),
            "hash",
            benchmark_hashes,
        )
    )
    word_counts = prefiltered.filter("hash IS NULL").select(
        "row", "id", F.col("place").alias("n_words")
    )

    context = F.split("context", " ")
    gram_offset = F.least("place", F.col("choices") - 1)
    candidates = (
        prefiltered.join(benchmark_hashes, "hash")
        .filter("place >= shift")
        .select(
            "row",
            (F.col("place") - F.col("shift")).alias("start"),
            F.concat_ws(
                " ", F.slice(context, gram_offset - F.col("shift") + 1, "length")
            ).alias("window"),
        )
    )
    return word_counts, candidates.join(windows, "window").select(
        "row", "start", "length", "item_id"
    )


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty(text_col)), F.lit(WORD_PATTERN), 0
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct windows, with the ``span`` of leading words to fingerprint.

    Spans of short items are rounded down to a power of two, because each distinct span costs a
    pass over the words.
    """

    def build_windows(words: Column) -> Column:
        starts = indices(
            F.greatest(
                F.size(words) - (window_size - 1), F.least(F.size(words), F.lit(1))
            )
        )
        return F.transform(
            starts, lambda i: F.concat_ws(" ", *get_elements(words, i, window_size))
        )

    windows = F.array_distinct(evaluate_once(_extract_words("text"), build_windows))
    length = F.size(F.split("window", " "))
    spans = [*(1 << bit for bit in range(window_size.bit_length())), window_size]
    span = F.array_max(F.filter(F.lit(spans), lambda span: span <= F.col("length")))
    item_windows = benchmark.select(
        "item_id", F.explode(windows).alias("window")
    ).distinct()
    return item_windows.withColumn("length", length).withColumn("span", span)


def _window_fingerprints(windows: DataFrame, winnower: Winnower) -> DataFrame:
    """Return the fingerprint and its word offset for each window with the winnower's span."""
    words = F.col("words")
    return (
        windows.filter(F.col("span") == winnower.span)
        .withColumn("words", F.split("window", " "))
        .withColumn("shift", F.get(winnower.places(words), 0))
        .select(
            "length", winnower.hash_at(words, F.col("shift")).alias("hash"), "shift"
        )
        .withColumn("choices", F.lit(winnower.choices))
    )


def _text_fingerprints(words: Column, winnower: Winnower, window_size: int) -> Column:
    """Return a text's fingerprints, each with context covering all windows that could select it."""

    def build_fingerprint(pos: Column) -> Column:
        context = get_elements(
            words, pos - (winnower.choices - 1), winnower.choices - 1 + window_size
        )
        return _fingerprint_struct(
            winnower.hash_at(words, pos), pos, F.concat_ws(" ", *context)
        )

    return F.transform(winnower.places(words), build_fingerprint)


def _fingerprint_struct(hash_: Column, pos: Column, context: Column) -> Column:
    return F.struct(hash_.alias("hash"), pos.alias("place"), context.alias("context"))
