"""Tests for the random forest node table, Shapley explanations and classifier comparisons."""

import math
import shutil
from itertools import combinations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lendcart.loans import FEATURES
from lendcart.operators.models import classifiers
from lendcart.operators.models.forest import Forest, Node
from lendcart.operators.models.shapley import explain_forest
from lendcart.queries import modelling, preparation
from tests import brute_force
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows

# Maximum allowed drop in holdout accuracy compared with the optimal logistic regression.
TOLERANCE = 0.03


@pytest.fixture(scope="module")
def logistic_accuracy(medium_dir):
    train, test = brute_force.load_train_test(medium_dir)
    return brute_force.accuracy(brute_force.logistic_optimum(train), test)


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    loans = preparation.encode_records(spark, data_dir)
    model = classifiers.fit_random_forest(loans, FEATURES, "outcome", numTrees=4)
    return loans, model, Forest.from_model(spark, model)


def expected_output(forest, row, known_features):
    """Return the forest's expected probability given only ``known_features``.

    Splits on any other feature take the weighted average of both branches.
    """
    nodes = {(node.tree, node.node): node for node in forest.nodes}

    def evaluate_node(node):
        if node.feature is None:
            return node.probability
        children = nodes[node.tree, 2 * node.node], nodes[node.tree, 2 * node.node + 1]
        if node.feature in known_features:
            return evaluate_node(children[int(row[node.feature] > node.threshold)])
        return (
            sum(child.weight * evaluate_node(child) for child in children) / node.weight
        )

    roots = [node for node in forest.nodes if node.node == 1]
    return sum(map(evaluate_node, roots)) / len(roots)


def test_node_table_scores_match_fitted_model(fitted):
    loans, model, forest = fitted
    abs_error = F.abs(forest.probability(FEATURES) - F.col("probability"))
    assert classifiers.score(model, loans).agg(F.max(abs_error)).first()[0] < 1e-12


def test_forest_is_independent_of_default_parallelism(spark, fitted):
    loans, _, forest = fitted
    spark_conf = spark.sparkContext._jsc.sc().conf()
    try:
        for parallelism in (1, 24):
            spark_conf.set("spark.default.parallelism", str(parallelism))
            assert spark.sparkContext.defaultParallelism == parallelism
            model = classifiers.fit_random_forest(
                loans, FEATURES, "outcome", numTrees=4
            )
            assert Forest.from_model(spark, model).nodes == forest.nodes
    finally:
        spark_conf.remove("spark.default.parallelism")


def test_scoring_works_in_session_with_observed_metrics(fitted):
    loans, model, _ = fitted
    n_loans = loans.observe(Observation(), F.count("*")).count()
    assert len(classifiers.score(model, loans).collect()) == n_loans


def test_truncated_forest_has_leaves_at_max_depth(fitted):
    forest = fitted[2]
    expected = [node for node in forest.nodes if node.tree < 2 and node.node < 4]
    truncated = forest.cut(max_depth=1, n_trees=2).nodes
    assert [node.probability for node in truncated] == [
        node.probability for node in expected
    ]
    assert [node.feature is None for node in truncated] == [False, True, True] * 2


def test_contributions_match_exact_shapley_values(fitted):
    loans, _, forest = fitted
    for row in explain_forest(forest, loans, FEATURES).collect()[::100]:
        assert row.probability == pytest.approx(expected_output(forest, row, FEATURES))
        assert row.base_probability == pytest.approx(expected_output(forest, row, ()))
        for feature in FEATURES:
            shapley_value = sum(
                (
                    expected_output(forest, row, (*subset, feature))
                    - expected_output(forest, row, subset)
                )
                / (6 * math.comb(5, size))
                for size in range(6)
                for subset in combinations(set(FEATURES) - {feature}, size)
            )
            assert row[f"{feature}_contribution"] == pytest.approx(
                shapley_value, abs=1e-12
            )


def test_forest_without_splits_has_zero_contributions(spark):
    single_leaf_forest = Forest([Node(0, 1, None, None, 0.25, 8.0)])
    assert collect_sorted_rows(
        explain_forest(single_leaf_forest, spark.range(1), ["id"])
    ) == [(0, 0.25, 0.25, 0.0)]


def test_baseline_plus_contributions_equals_probability_for_every_loan(
    spark, awkward_dir
):
    explanations = modelling.forest_loan_explanations(spark, awkward_dir).toPandas()
    assert sorted(explanations.loan_id) == sorted(
        brute_force.load_loans(awkward_dir).loan_id
    )
    total = explanations.base_probability + explanations.filter(
        like="_contribution"
    ).sum(axis=1)
    assert list(total) == pytest.approx(list(explanations.probability))


def test_published_trees_can_be_evaluated_and_reloaded(
    spark, medium_dir, tmp_path, logistic_accuracy
):
    published = modelling.fit_random_forest(spark, medium_dir, str(tmp_path / "forest"))
    nodes = [Node(*row, weight=1) for row in published.collect()]
    assert {node.tree for node in nodes} == set(range(20))
    assert all(
        n.node < 64 and (n.feature is None) != (n.probability is None) for n in nodes
    )
    _, test = brute_force.load_train_test(medium_dir)
    forest = Forest(nodes)
    predictions = [
        expected_output(forest, row, FEATURES) > 0.5 for _, row in test.iterrows()
    ]
    assert (test.outcome == predictions).mean() >= logistic_accuracy - TOLERANCE
    assert_same_rows(
        Forest.load(spark, str(tmp_path / "forest")).decision_table(spark), published
    )


def test_saved_forest_scores_incoming_applications(spark, medium_dir):
    latest = brute_force.latest_submissions(medium_dir)
    scored = modelling.forest_score_applications(spark, medium_dir).toPandas()
    assert sorted(scored.submission_id) == sorted(latest.submission_id)
    labelled = scored.merge(latest.dropna(subset="outcome"))
    baseline_accuracy = brute_force.accuracy(
        brute_force.logistic_optimum(labelled), labelled
    )
    assert (
        (labelled.risk_list == "notRisky") == labelled.outcome
    ).mean() >= baseline_accuracy - TOLERANCE


def test_credit_history_has_highest_feature_importance(spark, medium_dir):
    importances = modelling.forest_feature_importance(spark, medium_dir)
    ranked = importances.orderBy("importance_rank").collect()
    values = [row.importance for row in ranked]
    assert ranked[0].feature == "credit_history"
    assert values == sorted(values, reverse=True) and sum(values) == pytest.approx(1)


def test_tuning_evaluates_only_best_model_on_holdout(
    spark, medium_dir, logistic_accuracy
):
    buckets = brute_force.load_loans(medium_dir).bucket
    results = sorted(modelling.forest_tuning(spark, medium_dir).collect())
    split_sizes = (buckets < 8000).sum(), buckets.between(8000, 8999).sum()
    assert [row[:4] for row in results] == [
        (d, n, *split_sizes) for d in (3, 5, 8) for n in (20, 50)
    ]
    best_result = max(results, key=lambda row: row.validation_accuracy)
    assert [row for row in results if row.is_best or row.holdout_accuracy] == [
        best_result
    ]
    assert (
        best_result.is_best
        and best_result.holdout_accuracy >= logistic_accuracy - TOLERANCE
    )


def test_classifier_comparison_includes_majority_class_baseline(
    spark, medium_dir, logistic_accuracy
):
    train, test = brute_force.load_train_test(medium_dir)
    results = modelling.classifier_comparison(spark, medium_dir).collect()
    assert {(row.n_train, row.n_test) for row in results} == {(len(train), len(test))}
    accuracy = {row.model_name: row.accuracy for row in results}
    assert accuracy.pop("majority") == (test.outcome == train.outcome.mode()[0]).mean()
    assert accuracy.pop("logistic") == logistic_accuracy
    assert accuracy.keys() == {"svm", "forest"}
    assert min(accuracy.values()) >= logistic_accuracy - TOLERANCE


def test_ensemble_predicts_by_majority_vote(spark, medium_dir, logistic_accuracy):
    result = modelling.ensemble_vote(spark, medium_dir).toPandas()
    positive_votes = result.logistic_vote + result.svm_vote + result.forest_vote
    assert (result.prediction == (positive_votes >= 2)).all() and (
        result.unanimous == (positive_votes % 3 == 0)
    ).all()
    assert (result.logistic_vote == result.outcome).mean() == logistic_accuracy
    assert (result.prediction == result.outcome).mean() >= logistic_accuracy - TOLERANCE


@pytest.fixture(scope="module")
def clear_cut_dir(awkward_dir, tmp_path_factory):
    """Relabel the edge-case loans as approved if and only if their credit history is positive."""
    output_dir = tmp_path_factory.mktemp("clear-cut")
    shutil.copy(f"{awkward_dir}/loan_intake.parquet", output_dir)
    relabel_sql = "SELECT * REPLACE (if(credit_history > 0, 'Y', 'y') AS loan_status) FROM bank_risk"
    connect_duckdb(awkward_dir).sql(relabel_sql).write_parquet(
        str(output_dir / "bank_risk.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "holds_in_every_row"),
    [
        (
            modelling.loan_risk_svm,
            "prediction = outcome AND prediction = double(margin > 0)",
        ),
        (
            modelling.loan_risk_forest,
            "prediction = outcome AND abs(probability - outcome) < 0.5",
        ),
        (modelling.ensemble_vote, "prediction = outcome AND unanimous"),
        (
            modelling.classifier_comparison,
            "(accuracy = 1) = (model_name <> 'majority')",
        ),
        (modelling.forest_tuning, "is_best = (max_depth = 3 AND n_trees = 20)"),
        (
            modelling.forest_feature_importance,
            "(importance > 0.9) = (feature = 'credit_history')",
        ),
        (
            modelling.fit_random_forest,
            "isnull(feature) <> isnull(probability) AND node < 64",
        ),
    ],
    ids=["svm", "forest", "ensemble", "comparison", "tuning", "importance", "trees"],
)
def test_models_fit_separable_edge_case_data(
    spark, clear_cut_dir, query, holds_in_every_row
):
    result = query(spark, clear_cut_dir)
    assert collect_sorted_rows(result.selectExpr(holds_in_every_row).distinct()) == [
        (True,)
    ]


def test_saved_forest_classifies_edge_case_submissions_by_credit_history(
    spark, clear_cut_dir
):
    latest = brute_force.latest_submissions(clear_cut_dir)
    scored = modelling.forest_score_applications(spark, clear_cut_dir)
    expected = zip(latest.submission_id, latest.credit_history.astype(int) <= 0)
    assert_same_rows(
        scored.selectExpr("submission_id", "risk_list = 'risky'"), expected
    )
