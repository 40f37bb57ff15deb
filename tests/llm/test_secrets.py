"""Tests for secret detection and redaction. All credentials are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from lendcart.llm import queries
from lendcart.llm.markov import fit_randomness_model, generate_labelled_strings
from lendcart.llm.secrets import MIN_LOG_LIKELIHOOD_RATIO, find_secrets, redact_secrets
from lendcart.plans.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, SECRETS, frame
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(generate_labelled_strings(frame(spark, DOCUMENTS)))


def test_known_patterns_match_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, text in brute_force.read_rows(corpus_dir):
        spans = brute_force.known_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                brute_force.sha256_hex(serialized_spans),
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in queries.secret_scan(spark, corpus_dir).collect()
    ]
    assert_same_rows(actual, expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        'é😀 Password = "hunter2hunter2x"': "assign:3:30",
        "token=elevenchars secret:twelve-chars": "assign:18:37",
        "api_key: AKIAABCDEFGHIJKLMN": "assign:0:27,access:9:27",
        "0123456789abcdef apikey: 0123456789abcdef": "hex:0:16,assign:17:41,hex:25:41",
        "token: Zk9xQ2m7Vb1LpT8sWd4RyH6uJn3EaG5c": "assign:0:39",
    }
    frame(spark, enumerate(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [(spans, brute_force.sha256_hex(spans)) for spans in cases.values()]
    assert [(row.spans, row.base_sha256) for row in rows] == expected


def test_whole_matches_extends_assignment_spans_and_sorts_by_start(spark, model):
    docs = frame(spark, [(1, "token=0123456789abcdef " * 3000)])
    for whole_matches, assign_start in ((False, 6), (True, 0)):
        expected = [
            (kind, offset + start, offset + 22)
            for offset in range(0, 23 * 3000, 23)
            for kind, start in (("assign", assign_start), ("hex", 6))
        ]
        assert (
            find_secrets(docs, model, whole_matches=whole_matches).first().secrets
            == expected
        )


def test_model_flags_random_tokens_but_not_identifiers(spark, model):
    result_df = find_secrets(
        create_local_df(spark, [(1, SECRETS)], "doc_id long, text string"), model
    )
    random_tokens = [
        SECRETS[start:end]
        for kind, start, end in result_df.first().secrets
        if kind == "random"
    ]
    assert random_tokens == ["Zk9xQ2m7Vb1LpT8sWd4RyH6uJn3EaG5c"]


def test_model_classifies_unseen_strings(spark, model):
    rng = random.Random(1)
    alphabets = (string.ascii_letters + string.digits, "0123456789ABCDEF")
    rows = [
        ("".join(rng.choices(alphabet, k=32)), True) for alphabet in alphabets * 100
    ]
    non_random_strings = """AbstractSingletonProxyFactoryBean internationalization MAXIMUM_RETRY_ATTEMPTS
        compute_weekly_totals_2024 Donaudampfschifffahrt org/apache/spark/sql/functions
        how-to-bake-sourdough-bread XMLHttpRequestUpload ------------------------""".split()
    rows += [(value, False) for value in non_random_strings]
    samples = create_local_df(spark, rows, "value string, is_random boolean")
    misclassified_df = samples.filter(
        (model.score(F.col("value")) >= MIN_LOG_LIKELIHOOD_RATIO) != F.col("is_random")
    )
    assert misclassified_df.collect() == []


def test_model_without_samples_has_zero_log_ratios(spark):
    model = fit_randomness_model(
        create_local_df(spark, [(None, True)], "value string, is_random boolean")
    )
    assert set(model.log_ratios) == {0.0}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    key = "0123456789abcdef"
    cases = {
        f"\ufeffé😀 token={key}.xyz\ufeff and {key}": "\ufeffé😀 token=[SECRET]\ufeff and [SECRET]",
        f"{key} " * 5000: "[SECRET] " * 5000,
        "9f3c07e1b6d24a85c0fe71d9 " * 50_000: "[SECRET] " * 50_000,
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }
    docs = frame(spark, enumerate(cases))
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, odd_dir):
    plan = get_physical_plan(queries.secret_scan(spark, odd_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
