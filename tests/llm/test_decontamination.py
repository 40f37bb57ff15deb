"""Tests for benchmark decontamination."""

import random

import pytest

from lendcart.llm import queries
from lendcart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import BENCHMARK, DOCUMENTS, frame
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def test_hits_match_brute_force(spark, corpus_dir):
    benchmark = brute_force.read_rows(corpus_dir, "benchmark", ("item_id", "text"))
    reference_rows = brute_force.contamination(
        brute_force.read_rows(corpus_dir), benchmark
    )
    expected = []
    for doc_id, n_words, hit_positions, item_ids in reference_rows:
        item_ids_hash = brute_force.sha256_hex(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                item_ids_hash,
                bool(hit_positions),
            )
        )
    assert_same_rows(queries.decontamination(spark, corpus_dir), expected)


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 1), (8, 8)])
def test_finds_all_matching_windows_with_many_hash_ties(spark, window, gram):
    rng = random.Random(window)

    def generate_rows(n_rows, min_words, max_words):
        sizes = (rng.randint(min_words, max_words) for _ in range(n_rows))
        return list(enumerate(" ".join(rng.choices("ab", k=size)) for size in sizes))

    docs = generate_rows(80, 0, 40)
    benchmark = generate_rows(12, 5, 16)
    result_df = find_contamination(
        frame(spark, docs), frame(spark, benchmark, BENCHMARK_SCHEMA), window, gram
    )
    assert_same_rows(result_df, brute_force.contamination(docs, benchmark, window))


def test_finds_passage_at_end_of_million_word_document(spark):
    passage = "one two three four five six seven eight nine ten"
    text = " ".join(map(str, range(1_000_000)))
    docs_df = frame(spark, [(1, f"{text} {passage}")])
    benchmark_df = frame(spark, [(7, passage)], BENCHMARK_SCHEMA)
    hit_positions = list(range(1_000_000, 1_000_010))
    assert_same_rows(
        find_contamination(docs_df, benchmark_df), [(1, 1_000_010, hit_positions, [7])]
    )


@pytest.mark.parametrize("benchmark", [BENCHMARK, []], ids=["items", "no items"])
def test_drop_contaminated_keeps_only_clean_rows(spark, benchmark):
    docs_df = frame(spark, DOCUMENTS)
    clean_df = drop_contaminated(docs_df, frame(spark, benchmark, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs_df.columns
    reference_rows = brute_force.contamination(DOCUMENTS, benchmark)
    expected = [
        row
        for row, (_, _, hit_positions, _) in zip(DOCUMENTS, reference_rows)
        if not hit_positions
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)
