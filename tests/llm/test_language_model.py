"""Tests for the GRU language model and its underlying unigram counts."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcart.llm import gru, language_model, queries
from lendcart.llm.gru import END, Network, ForwardPass, log_likelihoods, train
from lendcart.llm.language_model import fit_language_model, score_texts
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, frame
from tests.support import assert_same_rows

SMALL_NETWORK = Network(hidden=4, classes=3, members=2)


@pytest.fixture
def parameters():
    return np.random.default_rng(0).normal(
        0, 0.7, len(SMALL_NETWORK.initial(np.ones(6)))
    )


def test_backpropagation_matches_finite_differences(parameters):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, 6, (2, 5, 3))
    state = rng.normal(size=(4, 3))
    token_weights = rng.random((5, 3))

    def forward(params):
        return ForwardPass(SMALL_NETWORK.weights(params), inputs, targets, state)

    def loss(params):
        return -(forward(params).log_chances * token_weights).sum()

    gradient = np.zeros_like(parameters)
    forward(parameters).backward(token_weights, SMALL_NETWORK.weights(gradient))
    perturbations = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_factored_softmax_sums_to_one(parameters):
    inputs = np.full((1, 6), 3)
    targets = np.arange(6)[None]
    forward_pass = ForwardPass(
        SMALL_NETWORK.weights(parameters), inputs, targets, np.ones((4, 6))
    )
    assert np.exp(forward_pass.log_chances).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    parameters, monkeypatch
):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 6, size), END) for size in (0, 40, 3, 0, 170, 9, 22)
    ]

    def forward_full_text(text):
        inputs = np.roll(text, 1)[:, None]
        return ForwardPass(
            SMALL_NETWORK.weights(parameters), inputs, text[:, None], np.zeros((4, 1))
        )

    monkeypatch.setattr(gru, "SCORING_WINDOW_TOKENS", 12)
    monkeypatch.setattr(gru, "SCORING_LANE_TOKENS", 30)
    actual = log_likelihoods(SMALL_NETWORK, parameters, np.concatenate(texts))
    assert actual == pytest.approx(
        [forward_full_text(text).log_chances.sum() for text in texts]
    )


def test_training_learns_long_range_dependency():
    network = Network(hidden=8, classes=3, members=2)
    first_tokens = np.random.default_rng(3).integers(1, 3, 4000)
    block = np.concatenate(
        [[first_token, 5, 5, 5, first_token + 2, END] for first_token in first_tokens]
    )
    trained_params, n_tokens = train(
        network, network.initial(np.ones(6)), [block] * 3, 0.03
    )
    assert n_tokens == 3 * len(block)
    for first_token, last_token in product((1, 2), (3, 4)):
        text = np.array([first_token, 5, 5, 5, last_token, END])
        (likelihood,) = np.exp(log_likelihoods(network, trained_params, text))
        assert likelihood > 0.3 if last_token == first_token + 2 else likelihood < 0.05


def test_counts_and_base_scores_match_brute_force(spark, corpus_dir):
    rows = queries.lm_scoring(spark, corpus_dir).collect()
    expected = brute_force.unigram_scores(brute_force.read_rows(corpus_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(-np.inf < row.score < 0 for row in rows)


def test_words_beyond_vocabulary_limit_are_joined_to_counts(spark):
    train_df = frame(
        spark, [row for row in DOCUMENTS if not brute_force.held_out(row[0], 7)]
    )
    model = fit_language_model(train_df, rates=(), max_listed_words=20)
    assert len(model.vocabulary.words) <= 21
    expected = [(row[0], *row[2:]) for row in brute_force.unigram_scores(DOCUMENTS)]
    assert_same_rows(
        score_texts(frame(spark, DOCUMENTS), model).drop("score"), expected
    )


def test_gru_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    held_out_df = queries.lm_scoring(spark, medium_dir).filter("held_out")
    (gain_per_token,) = held_out_df.agg(
        F.expr("sum(score - base_score) / sum(n_tokens)")
    ).first()
    assert gain_per_token > 0.2


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 300)
    docs = frame(spark, DOCUMENTS[:15])
    first, second = (
        fit_language_model(docs.repartition(n), rates=[0.01]) for n in (1, 5)
    )
    assert first.parameters == pytest.approx(second.parameters, abs=1e-6)
