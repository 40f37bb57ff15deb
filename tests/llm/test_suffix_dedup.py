"""Tests for byte-level exact substring deduplication."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendcart.llm import queries
from lendcart.llm.suffix_dedup import remove_duplicate_substrings
from lendcart.llm.suffix_sort import find_equal_prefixes
from tests.llm import brute_force
from tests.llm.corpus import replace_random_words, frame, generate_text
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, texts, min_length, **options):
    docs = list(enumerate(texts))
    result_df = remove_duplicate_substrings(frame(spark, docs), min_length, **options)
    actual_df = result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    assert_same_rows(actual_df, brute_force.remove_repeated_spans(docs, min_length))


def assert_passages_match_brute_force(spark, texts, n_words, **options):
    docs = list(enumerate(texts))
    result_df = remove_duplicate_substrings(
        frame(spark, docs), passage_words=n_words, **options
    )
    actual = [
        row.passages for row in sorted(result_df.select("doc_id", "passages").collect())
    ]
    assert actual == brute_force.repeated_passages(docs, n_words)


@given(
    st.lists(st.sampled_from([b"\x00" * 50, b"a" * 30, b"\xff", b"\x00"])),
    st.integers(1, 140),
)
def test_radix_sort_groups_identical_windows(chunks, depth):
    data = b"".join(chunks)
    offsets = defaultdict(list)
    for start, window in enumerate(brute_force.sliding_windows(data, depth)):
        offsets[window].append(start)
    starts = np.arange(len(data) - depth + 1)
    order, is_group_start = find_equal_prefixes(
        np.frombuffer(data, np.uint8), starts, 0 * starts, depth
    )
    groups = [
        sorted(group) for group in np.split(order, np.flatnonzero(is_group_start))[1:]
    ]
    assert groups == [
        offsets[window] for window in sorted(offsets) if len(offsets[window]) > 1
    ]


def test_deduplication_matches_brute_force(spark, corpus_dir):
    docs = brute_force.read_rows(corpus_dir)
    reference = zip(
        brute_force.remove_repeated_spans(docs, 400),
        brute_force.repeated_passages(docs, 50),
    )
    expected = [
        (
            i,
            n,
            n - len(deduplicated),
            spans,
            brute_force.sha256_hex(deduplicated),
            sum(b - a for a, b in passages),
        )
        for (i, n, spans, deduplicated), passages in reference
    ]
    assert_same_rows(queries.suffix_dedup(spark, corpus_dir), expected)


def test_matches_respect_byte_threshold_and_document_boundaries(spark):
    exact, short, halves = (
        random.Random(seed).randbytes(200).hex() for seed in range(3)
    )
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short[1:]}>",
        f"[{short[1:]}]",
        "-" * 400,
        "=" * 401,
    ]
    texts += [
        generate_text(1, 99) + halves[:200],
        halves[200:] + generate_text(2, 99),
        halves,
    ]
    texts += [f"é{exact[::-1]}é", f"©{exact[::-1]}è"]
    assert_matches_brute_force(spark, texts, 400)


def test_finds_all_duplicates_when_oversized_buckets_are_split(spark):
    passage = generate_text(0, 40)
    texts = [
        f"{generate_text(n // 2, 30)} {passage} {generate_text(100 + n // 3, 30)}"
        for n in range(60)
    ]
    texts += [
        replace_random_words(generate_text(500, 120), seed, 2) for seed in range(30)
    ]
    assert_matches_brute_force(spark, texts, 200, max_bucket=6)


@pytest.mark.parametrize("length", [2, 13])
def test_short_windows_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, length, max_bucket=64)


def test_passage_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"w{number}" for number in range(51))
    texts = [f"one {passage} two", f"three {passage} four", generate_text(0, 200)]
    frame(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.suffix_dedup(spark, str(tmp_path))
    actual_df = result_df.select("doc_id", "n_removed", "n_repeat_words")
    assert_same_rows(actual_df, [(0, 0, 51), (1, 0, 51), (2, 0, 0)])


def test_passages_respect_word_threshold_and_ignore_whitespace(spark):
    exact, short, halves = (generate_text(seed, 50).split() for seed in range(3))
    word_lists = [["<", *exact, ">"], ["<", *short[1:], ">"], short[1:], short[1:]]
    word_lists += [exact[::-1] + halves[:25], halves[25:] + short[::-1], halves]
    texts = [" ".join(words) for words in word_lists]
    texts += ["\n\t".join(exact), "- " * 50, "= " * 51, " " * 500, "", None]
    assert_passages_match_brute_force(spark, texts, 50)


def test_finds_all_passages_when_oversized_buckets_are_split(spark):
    passage = generate_text(0, 40)
    texts = [
        f"{generate_text(n // 2, 30)} {passage} {generate_text(100 + n // 3, 30)}"
        for n in range(60)
    ]
    texts += [
        replace_random_words(generate_text(500, 120), seed, 2) for seed in range(30)
    ]
    assert_passages_match_brute_force(spark, texts, 50, max_bucket=6)
