"""Detect and redact credentials using known regex patterns and a randomness model.

Everything is implemented as row-wise column expressions, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import codecs
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.llm.expressions import (
    evaluate_once,
    column,
    to_regex_char_class,
    prefix_scan,
    text_or_empty,
)
from lendcart.llm.markov import RandomnessModel

SPANS_TYPE = "array<struct<start: int, rank: int, end: int, match_start: int>>"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule for one kind of secret.

    The secret is capture ``group`` of each leftmost match of ``pattern``, if it has at least
    ``min_length`` characters. The group must end where the match ends. ``cue`` is a cheaper
    prefilter regex that matches part of every such match; texts without it are not scanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    cue: str | None = None


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        cue=r"""[:=] *["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0123456789abcdef]{16,}"),
)
TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
CANDIDATE_PATTERN = SecretPattern(
    "random", f"[{to_regex_char_class(TOKEN_CHARACTERS)}]{{16,}}=*"
)
SECRET_KINDS = tuple(rule.kind for rule in (*KNOWN_PATTERNS, CANDIDATE_PATTERN))

# Minimum score for a candidate. The threshold is high because few long words are secrets.
MIN_LOG_LIKELIHOOD_RATIO = 12.0


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = MIN_LOG_LIKELIHOOD_RATIO,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's id and ``secrets``, an array of ``(kind, start, end)`` in code points.

    Every match of ``KNOWN_PATTERNS`` is reported. A long token that contains a letter and scores
    at least ``min_score`` is reported as ``random``, unless a known pattern has the same span.
    An assignment's span covers its value; ``whole_matches`` reports the same secrets but starts
    that span at the keyword. Spans may overlap and are sorted by start, then ``SECRET_KINDS`` order.

    A null or empty text has no secrets. Texts are never truncated, and rows are scanned
    independently, even with null or duplicate ids. Other columns are ignored, and empty input
    yields no rows.
    """
    spans = evaluate_once(
        text_or_empty(text_col), lambda text: _find_secret_spans(text, model, min_score)
    )
    if whole_matches:
        match_spans = F.transform(
            spans, lambda span: span.withField("start", span.match_start)
        )
        spans = F.sort_array(match_spans)
    kinds = F.lit(list(SECRET_KINDS))
    labelled_spans = F.transform(
        spans,
        lambda span: F.struct(
            F.get(kinds, span.rank).alias("kind"), span.start, span.end
        ),
    )
    return docs.select(column(id_col), labelled_spans.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = MIN_LOG_LIKELIHOOD_RATIO,
    mask: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping secrets into a single mask.

    Null texts stay null. All rows and all other columns are preserved.
    """

    def redact(text: Column) -> Column:
        return evaluate_once(
            _find_secret_spans(text, model, min_score),
            lambda spans: _mask_spans(text, spans, mask),
        )

    return docs.withColumn(text_col, evaluate_once(column(text_col), redact))


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_score: float
) -> Column:
    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.score(token) >= min_score)

    def encode_span(span: Column) -> Column:
        """Pack start and end into one long. Spark hashes numbers but compares structs pairwise."""
        return F.shiftleft(span.start.cast("long"), 32) + span.end

    def decode_random_span(encoded: Column) -> Column:
        start = F.shiftright(encoded, 32).cast("int")
        end = (encoded % (1 << 32)).cast("int")
        return _span_struct(start, CANDIDATE_PATTERN, end, match_start=start)

    def add_random_spans(known_spans: Column) -> Column:
        random_spans = _find_pattern_spans(text, CANDIDATE_PATTERN, looks_random)
        new_spans = F.array_except(
            F.transform(random_spans, encode_span),
            F.transform(known_spans, encode_span),
        )
        return F.sort_array(
            F.concat(known_spans, F.transform(new_spans, decode_random_span))
        )

    return evaluate_once(
        F.concat(*(_find_pattern_spans(text, rule) for rule in KNOWN_PATTERNS)),
        add_random_spans,
    )


def _find_pattern_spans(
    text: Column,
    rule: SecretPattern,
    predicate: Callable[[Column], Column] = lambda _: F.lit(True),
) -> Column:
    """Return the spans that match ``rule`` and satisfy ``predicate``.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them. This
    requires a second scan, but only for texts that contain a secret."""

    def get_secret_length(match: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.when(
            (F.length(secret) >= rule.min_length) & predicate(secret), F.length(secret)
        )

    def locate_spans(matches: Column, lengths: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return _span_struct(
                end - F.get(lengths, i), rule, end, end - F.length(F.get(matches, i))
            )

        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(segment_lengths, lambda acc, length: acc + length)
        spans = F.filter(
            F.transform(ends, build_span), lambda span: span.start.isNotNull()
        )
        return F.when(F.exists(lengths, F.isnotnull), spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    prefiltered_text = (
        F.when(text.rlike(rule.cue), text).otherwise("") if rule.cue else text
    )
    return evaluate_once(
        F.regexp_extract_all(prefiltered_text, F.lit(rule.pattern), 0),
        lambda matches: evaluate_once(
            F.transform(matches, get_secret_length),
            lambda lengths: locate_spans(matches, lengths),
        ),
    )


def _span_struct(
    start: Column, rule: SecretPattern, end: Column, match_start: Column
) -> Column:
    rank = F.lit(SECRET_KINDS.index(rule.kind))
    return F.struct(
        start.alias("start"),
        rank.alias("rank"),
        end.alias("end"),
        match_start.alias("match_start"),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans with ``mask``, slicing in UTF-32 for constant-time access to code points."""

    def build_masked_text(utf32: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_points = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), code_points), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(mask)),
            )

        suffix = slice_text(F.element_at(running_max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    running_max_ends = prefix_scan(spans.end, F.greatest)
    masked = evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: evaluate_once(
            running_max_ends, lambda ends: build_masked_text(utf32, ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
