"""Tests for ties and boundary values, using small inputs with hand-computed results."""

import datetime as dt
from math import inf, log, nan

import pytest

from lendcart.operators import distributions, evaluation
from lendcart.operators.mining.itemsets import closed_itemsets, frequent_itemsets
from lendcart.plans.bounded import create_local_df
from tests.support import assert_same_rows

RAW_SCORES_SCHEMA = "score_id bigint, model_name string, raw_score double, outcome int"


def create_baskets_df(spark, lines):
    rows = enumerate(line.split() for line in lines)
    return create_local_df(spark, rows, "id bigint, items array<string>")


def test_best_threshold_breaks_ties_by_lowest_value(spark):
    # Thresholds 1, 2, 3 and 4 correctly classify 2, 4, 3 and 4 of the five scores.
    valid_rows = [
        (1, "m", 1.0, 0),
        (2, "m", 1.0, 0),
        (3, "m", 2.0, 1),
        (4, "m", 3.0, 0),
    ]
    valid_rows += [(5, "m", 4.0, 1), (9, "n", 7.0, 0)]
    ignored_rows = [
        (4, "m", 3.0, 0),
        (6, "m", inf, 0),
        (7, "m", nan, 1),
        (8, "m", 2.5, None),
    ]
    scores_df = create_local_df(spark, valid_rows + ignored_rows, RAW_SCORES_SCHEMA)
    expected = [("m", 2.0, 5, 3, 4, 0.8), ("n", 7.0, 1, 1, 0, 0.0)]
    assert_same_rows(evaluation.best_threshold(scores_df), expected)


def test_gains_by_decile_breaks_ties_by_score_id(spark):
    # The four scores are ranked 0 to 3, which maps them to deciles 1, 3, 6 and 8.
    rows = [(9, "m", 0.1, 0), (2, "m", 0.5, 0), (1, "m", 0.5, 1), (3, "m", 0.9, 1)]
    rows += [(4, "n", 0.2, 1)]
    expected = [
        ("m", 1, 1, 1, 0.1, 0.5, 2.0),
        ("m", 3, 1, 0, 0.5, 0.5, 0.0),
        ("m", 6, 1, 1, 0.5, 1.0, 2.0),
        ("m", 8, 1, 0, 0.9, 1.0, 0.0),
        ("n", 1, 1, 0, 0.2, None, None),
    ]
    assert_same_rows(
        evaluation.gains_by_decile(create_local_df(spark, rows, RAW_SCORES_SCHEMA)),
        expected,
    )


def test_calibration_bins_include_lower_edge_and_last_bin_includes_one(spark):
    scores = [
        (0.0, 0),
        (0.1, 1),
        (0.9, 0),
        (1.0, 1),
        (1.01, 1),
        (-0.1, 0),
        (nan, 1),
        (0.5, 2),
    ]
    rows = [(score_id, "m", *score) for score_id, score in enumerate(scores)]
    schema = "score_id bigint, model_name string, probability double, outcome int"
    expected = [
        ("m", 0, 1, 0.0, 0.0, 0.0),
        ("m", 1, 1, 0.1, 1.0, 0.81),
        ("m", 9, 2, 0.95, 0.5, 0.405),
    ]
    assert_same_rows(
        evaluation.calibration_table(create_local_df(spark, rows * 2, schema)), expected
    )


def test_model_agreement_uses_latest_prediction_and_breaks_ties_by_highest_id(spark):
    early = dt.datetime(2024, 10, 1)
    late = dt.datetime(2024, 10, 2)
    rows = [
        *[
            (1, "a", "L1", 1.0, late),
            (2, "a", "L1", 0.0, late),
            (3, "a", "L1", 1.0, early),
        ],
        *[
            (4, "a", "L2", 0.0, early),
            (5, "a", "L3", 1.0, early),
            (6, "a", "L4", 1.0, early),
        ],
        *[
            (7, "b", "L1", 0.0, early),
            (8, "b", "L2", 1.0, early),
            (9, "b", "L3", 1.0, early),
        ],
        *[
            (10, "b", "L4", 1.0, early),
            (11, "b", "L4", None, late),
            (12, "c", "L4", 1.0, early),
        ],
    ]
    schema = """score_id bigint, model_name string, loan_id string, prediction double,
                scored_at timestamp_ntz"""
    # Chance agreement is 1/2 * 1/4 + 1/2 * 3/4 for a and b, and 1 for c with either model.
    expected = [
        ("a", "b", 4, 1, 0, 0.75, 0.5),
        ("a", "c", 1, 0, 0, 1.0, None),
        ("b", "c", 1, 0, 0, 1.0, None),
    ]
    assert_same_rows(
        evaluation.model_agreement(create_local_df(spark, rows, schema)), expected
    )


def test_duplicate_decile_edges_each_increment_bin_index(spark):
    # For 10, 10, 10, 20, the first seven decile edges are 10 and the last two are 20.
    df = create_local_df(
        spark, [(10.0, 1), (10.0, 0), (10.0, 0), (20.0, 1)], "x double, outcome int"
    )
    low_woe, high_woe = log(1.5 / 2.5), log(1.5 / 0.5)
    feature_iv = (1 / 2 - 2 / 2) * low_woe + (1 / 2 - 0) * high_woe
    expected = [
        ("x", 0, 1, 2, low_woe, feature_iv),
        ("x", 7, 1, 0, high_woe, feature_iv),
    ]
    assert_same_rows(
        distributions.information_value(df, ["x"], ["x"], "outcome"), expected
    )


def test_psi_bins_include_upper_edge_and_empty_bins_use_min_proportion(spark):
    # Five edges are 10 and four are 20, so 10, 15, 20, 21 fall into bins 0, 5, 5, 9.
    base_df, new_df = (
        create_local_df(spark, zip(x), "x double") for x in ([10, 20], [10, 15, 20, 21])
    )
    psi = (0.5 - 0.25) * log(0.5 / 0.25) + (0.0001 - 0.25) * log(0.0001 / 0.25)
    result_df = distributions.population_stability(base_df, new_df, ["x"], ["x"])
    assert_same_rows(result_df, [("x", 2, 4, psi)])
    empty_sample_result_df = distributions.population_stability(
        base_df, new_df.limit(0), ["x"], ["x"]
    )
    assert_same_rows(empty_sample_result_df, [("x", 2, 0, None)])


def test_scores_tied_with_baseline_month_fall_into_same_bins(spark):
    by_month = {10: [0.2, 0.8], 11: [0.2, 0.2, 0.8, 0.8], 12: [0.2, 0.5, 0.8, 0.8]}
    scores = [
        (raw, dt.datetime(2024, month, 1))
        for month in by_month
        for raw in by_month[month]
    ]
    rows = [(score_id, "m", *score) for score_id, score in enumerate(scores)]
    schema = (
        "score_id bigint, model_name string, raw_score double, scored_at timestamp_ntz"
    )
    expected = [
        ("m", dt.date(2024, 10, 1), 2, 0.0),
        ("m", dt.date(2024, 11, 1), 4, 0.0),
        ("m", dt.date(2024, 12, 1), 4, 0.25 * log(2) + 0.25 * log(1.5)),
    ]
    assert_same_rows(
        evaluation.score_stability(create_local_df(spark, rows, schema)), expected
    )


def test_itemset_is_closed_unless_superset_has_equal_support(spark):
    # The minimum support is two of the eight baskets. Every basket containing b also contains a.
    lines = ["a b c", "a b c", "a b", "a", "c", "d", "d e", ""]
    result_df = closed_itemsets(
        frequent_itemsets(create_baskets_df(spark, lines), 0.25)
    ).drop("support")
    expected = [
        (["a"], 4, False),
        (["c"], 3, False),
        (["d"], 2, True),
        (["a", "b"], 3, False),
        (["a", "b", "c"], 2, True),
    ]
    assert_same_rows(result_df, expected)
