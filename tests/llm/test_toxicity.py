"""Tests for toxicity scoring. All toxic examples are synthetic."""

import math

import numpy as np
import pytest

from lendcart.llm import queries
from lendcart.llm.ftrl import FtrlProximal
from lendcart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.corpus import frame, generate_text
from tests.support import assert_same_rows


def test_ftrl_matches_published_update_rule():
    alpha, beta, l1, l2 = 0.5, 1.0, 0.4, 0.1
    learner = FtrlProximal(6, alpha, beta, l1, l2)
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i):
        thresholded_z = 0 if abs(z[i]) <= l1 else z[i] - math.copysign(l1, z[i])
        return -thresholded_z / ((beta + math.sqrt(n[i])) / alpha + l2)

    rng = np.random.default_rng(0)
    for _ in range(200):
        features = rng.permutation(6)[:3]
        label = float(0 in features)
        learner.learn(features, np.ones(3, np.float32), label)
        error = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - label
        for i in features:
            z[i] += error - (
                math.sqrt(n[i] + error**2) - math.sqrt(n[i])
            ) / alpha * compute_weight(i)
            n[i] += error**2
    assert learner.weights() == pytest.approx(
        list(map(compute_weight, range(6))), abs=1e-3
    )


def test_scores_every_row(spark, corpus_dir):
    rows = queries.toxicity(spark, corpus_dir).collect()
    expected = [
        (i, brute_force.held_out(i, 4)) for i, _ in brute_force.read_rows(corpus_dir)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(brute_force.read_rows(medium_dir, "labels", ("doc_id", "toxic")))
    rows = queries.toxicity(spark, medium_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.92


def test_skip_grams_capture_word_order(spark):
    def make_text(doc_id):
        phrase = "you {} muppet" if doc_id % 4 == 0 else "muppet {} you"
        return f"{generate_text(doc_id, 30)} {phrase.format(f'w{doc_id}')} {generate_text(-doc_id, 30)}"

    docs = frame(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    labels = frame(
        spark, [(n, int(n % 4 == 0)) for n in range(300)], "doc_id long, toxic int"
    )
    model = fit_toxicity(docs, labels)
    scores = score_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert all((score > 0.5) == (doc_id % 4 == 0) for doc_id, score in scores)
    assert len(model.weights) < 500
    assert (
        fit_toxicity(docs.repartition(7), labels).weights.tolist()
        == model.weights.tolist()
    )


def test_detects_unseen_word_forms_regardless_of_case_and_quotes(spark):
    texts = [
        f"{generate_text(n, 40)} {f'écervel{n}' if n % 4 == 0 else ''}"
        for n in range(200)
    ]
    labels = frame(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], "doc_id long, toxic int"
    )
    model = fit_toxicity(frame(spark, enumerate(texts)), labels)
    unseen_df = frame(
        spark,
        [(1, f"{generate_text(900, 40)} “ÉCERVELÉS”"), (0, generate_text(901, 40))],
    )
    assert all(
        (score > 0.5) == toxic
        for toxic, score in score_toxicity(unseen_df, model).collect()
    )


def test_distinct_forms_of_stem_score_higher_than_repeated_form(spark):
    def make_text(doc_id):
        suffixes = range(doc_id, doc_id + 3) if doc_id % 4 == 0 else [doc_id] * 3
        return " ".join(
            f"{generate_text(doc_id + 1000 * i, 15)} grumble{n}x"
            for i, n in enumerate(suffixes)
        )

    docs = frame(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    labels = frame(
        spark, [(n, int(n % 4 == 0)) for n in range(300)], "doc_id long, toxic int"
    )
    scores = score_toxicity(
        docs.filter("doc_id >= 304"), fit_toxicity(docs, labels)
    ).collect()
    assert all((score > 0.5) == (doc_id % 4 == 0) for doc_id, score in scores)
