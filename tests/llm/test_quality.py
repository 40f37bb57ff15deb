"""Tests for rule-based document quality filtering."""

import pytest

from lendcart.llm import queries
from lendcart.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, frame, generate_text
from tests.support import assert_same_rows


def test_counts_match_brute_force(spark, corpus_dir):
    rows = queries.quality_rules(spark, corpus_dir).collect()
    docs = brute_force.read_rows(corpus_dir)
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_ngram_coverage_matches_brute_force(spark):
    def compute_coverage(text, size):
        words = brute_force.words(text)
        covered_chars = sum(
            len(words[pos]) for pos in brute_force.repeated_ngram_positions(words, size)
        )
        return covered_chars / max(sum(map(len, words)), 1)

    rules = QualityRules(max_ngram_coverage={2: 1, 5: 1, 11: 1})
    coverage_cols = [f"ngram_coverage_{size}" for size in (2, 5, 11)]
    expected = [
        (i, *(compute_coverage(text, size) for size in (2, 5, 11)))
        for i, text in DOCUMENTS
    ]
    result_df = assess_quality(frame(spark, DOCUMENTS), rules)
    assert_same_rows(result_df.select("doc_id", *coverage_cols), expected)


def test_thresholds_are_inclusive_and_extra_rules_drop_low_quality_text(spark):
    def make_numbered_words(count):
        return " ".join(f"word{number}" for number in range(count))

    ngram = "a b c d e f g h i"
    boilerplate = "Read all about this offer"
    cases = {
        make_numbered_words(20): (False, True),
        make_numbered_words(19): (True, False),
        f"{ngram} {make_numbered_words(42)} {ngram}": (False, True),
        f"{ngram} {make_numbered_words(41)} {ngram}": (True, False),
        " ".join(word for word in make_numbered_words(9).split() for _ in range(6)): (
            False,
            False,
        ),
        f"{generate_text(1, 60)}\n{boilerplate}\n{boilerplate}\nx\n{boilerplate}": (
            False,
            True,
        ),
        make_numbered_words(20)
        + "".join(f"\nSubscribe today\n{n}" for n in range(9)): (False, False),
        make_numbered_words(30).replace(" ", " | "): (False, False),
    }
    docs = frame(spark, enumerate(cases))
    rows = assess_quality(docs).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept) for row in rows] == list(cases.values())
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert {row.text for row in filtered_df.collect()} == {
        text for text, (_, passes) in cases.items() if passes
    }


def test_filter_decisions_agree_with_labels(spark, medium_dir):
    labels = dict(brute_force.read_rows(medium_dir, "labels", ("doc_id", "quality")))
    rows = queries.quality_rules(spark, medium_dir).filter("NOT base_failed").collect()
    is_correct = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_rejects_single_word_repeat_window():
    with pytest.raises(ValueError, match="two words"):
        QualityRules(repeat_window=1)
