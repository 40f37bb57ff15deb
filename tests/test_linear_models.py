"""Tests for logistic regression and the SVM against gradient descent reference solutions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lendcart.operators.models import classifiers, selection
from lendcart.operators.models.converged_svm import fit_converged_svm
from lendcart.operators.models.newton import SegmentedTable, TrainingSpec
from lendcart.operators.models.scorecard import Scorecard
from lendcart.queries import modelling, preparation_sql
from lendcart.sources.id_lists import read_ids
from tests import brute_force
from tests.brute_force import FEATURES, log_loss, logistic_optimum, probabilities
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows

TOLERANCE = 1e-6


def collect_weights(df):
    return df.toPandas().set_index("term").weight


def test_published_scorecard_matches_optimum_and_can_be_reloaded(
    spark, awkward_dir, tmp_path
):
    train, _ = brute_force.load_train_test(awkward_dir)
    weights = logistic_optimum(train)
    objective = log_loss(weights, train) + brute_force.penalty(weights, train)
    published = modelling.fit_logistic(spark, awkward_dir, str(tmp_path / "model"))
    assert_same_rows(
        published,
        [(*term, len(train), objective) for term in weights.items()],
        TOLERANCE,
    )
    loaded = Scorecard.load(spark.newSession(), str(tmp_path / "model"))
    assert collect_sorted_rows(loaded.to_frame(spark)) == collect_sorted_rows(
        published.select("term", "weight")
    )


def svm_objective(weights, train):
    return brute_force.hinge_loss(weights, train) + brute_force.penalty(weights, train)


@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir", "medium_dir"])
def test_svm_converges(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    train, _ = brute_force.load_train_test(input_dir)
    published = modelling.fit_linear_svm(spark, input_dir)
    objective = svm_objective(collect_weights(published), train)
    assert published.first().objective == pytest.approx(objective)
    assert objective <= 1.001 * svm_objective(brute_force.svm_optimum(train), train)


def test_svm_converges_with_many_duplicate_rows_on_margin(spark, awkward_dir):
    loans = brute_force.load_loans(awkward_dir)[[*FEATURES, "outcome"]]
    nearest_index = np.abs(
        brute_force.margins(brute_force.svm_optimum(loans), loans)
    ).argmin()
    train = pd.concat([loans, loans.iloc[[nearest_index] * (len(loans) // 2)]])
    df = spark.createDataFrame(pa.table(train)).coalesce(1)
    weights = collect_weights(
        fit_converged_svm(df, FEATURES, "outcome").to_frame(spark)
    )
    assert abs(brute_force.margins(weights, loans)[nearest_index]) == pytest.approx(
        1, abs=0.05
    )
    min_objective = svm_objective(brute_force.svm_optimum(train), train)
    assert svm_objective(weights, train) <= 1.002 * min_objective


def test_converged_svm_handles_single_class(spark):
    df = spark.range(9, numPartitions=1).selectExpr("id AS x", "0 AS y")
    model = fit_converged_svm(df, ["x"], "y")
    assert model.intercept <= -1 and model.weights["x"] == pytest.approx(0)


@pytest.mark.parametrize(
    "fit", selection.CLASSIFIERS.values(), ids=selection.CLASSIFIERS
)
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, fit, label):
    df = spark.range(40, numPartitions=1).selectExpr("id AS x", f"{label} AS y")
    scored = classifiers.score(fit(df, ["x"], "y"), df)
    assert collect_sorted_rows(scored.select("prediction").distinct()) == [(label,)]


def test_fit_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no rows to train on"):
        classifiers.fit_logistic(
            spark.range(0).selectExpr("id AS x", "id AS y"), ["x"], "y"
        )


def test_solvers_agree_and_assign_zero_weight_to_constant_feature(spark):
    df = spark.range(90, numPartitions=2).selectExpr(
        "1e9 + id AS x", "0.1D AS c", "int(id > 40) AS y", "id % 7 AS s"
    )
    model = classifiers.fit_logistic(df.withColumn("x", df.x - 1e9), ["x", "c"], "y")
    expected = Scorecard.from_model(model)
    table = SegmentedTable(df, ["x", "c"], "y", "s")
    initial_scorecards = {
        "cold": None,
        "reversed": Scorecard({"x": -0.5, "c": 3.0}, 5e8),
        "saturated": Scorecard({"x": 0.0, "c": 0.0}, 800.0),
        "overconfident": Scorecard({"x": 0.4, "c": 0.0}, -0.4 * (1e9 + 30)),
    }
    fits = table.fit(
        {
            name: TrainingSpec(range(7), start=start)
            for name, start in initial_scorecards.items()
        }
    )
    for fit in fits.values():
        assert fit.scorecard.weights == pytest.approx(expected.weights, abs=TOLERANCE)
        assert fit.scorecard.weights["c"] == expected.weights["c"] == 0


def test_overflowing_feature_gets_zero_weight_without_failing_fit(spark):
    df = spark.range(60, numPartitions=1).selectExpr(
        "id AS x", "if(id = 7, 1e308, id) AS wild", "int(id > 30) AS y"
    )
    table = SegmentedTable(df, ["x", "wild"], "y", segment="y")
    initial_scorecard = Scorecard({"x": 0.1, "wild": 0.1}, -6.0)
    weights = table.fit_one(
        TrainingSpec([0, 1], start=initial_scorecard)
    ).scorecard.weights
    assert weights["x"] > 0 == weights["wild"]


def test_cross_validation_matches_reference(spark, awkward_dir):
    train, _ = brute_force.load_train_test(awkward_dir)
    folds = train.bucket % 5
    reg_params = 0.001, 0.01, 0.1, 1.0
    losses = {
        (reg, k): log_loss(logistic_optimum(train[folds != k], reg), train[folds == k])
        for reg in reg_params
        for k in range(5)
    }
    best_reg = min(reg_params, key=lambda reg: sum(losses[reg, k] for k in range(5)))
    expected = [
        (reg, k, int((folds == k).sum()), loss, reg == best_reg)
        for (reg, k), loss in losses.items()
    ]
    assert_same_rows(
        modelling.logistic_cross_validation(spark, awkward_dir), expected, TOLERANCE
    )


def test_empty_fold_has_null_loss(spark):
    df = spark.range(40).selectExpr(
        "id AS x", "int(id % 3 = 0) AS y", "id % 2 AS bucket"
    )
    result = selection.cross_validate_logistic(df, ["x"], "y", "bucket", 3, [0.1])
    assert collect_sorted_rows(result.where("log_loss IS NULL")) == [
        (0.1, 2, 0, None, True)
    ]


def test_fits_one_model_per_district_with_enough_rows(spark, awkward_dir, tmp_path):
    train, test = brute_force.load_train_test(awkward_dir)
    expected_losses, expected_weights = [], []
    for district, district_train in train.groupby("district"):
        if len(district_train) >= 50:
            weights, district_test = (
                logistic_optimum(district_train),
                test[test.district == district],
            )
            metrics = (
                len(district_train),
                len(district_test),
                log_loss(weights, district_train),
                log_loss(weights, district_test),
            )
            expected_losses += [(district, *metrics)]
            expected_weights += [(district, *term) for term in weights.items()]
    assert 1 < len(expected_losses) < train.district.nunique()
    path = str(tmp_path / "weights")
    assert_same_rows(
        modelling.logistic_per_district(spark, awkward_dir, path),
        expected_losses,
        TOLERANCE,
    )
    assert_same_rows(spark.read.parquet(path), expected_weights, TOLERANCE)


def test_backtest_trains_on_earlier_quarters_only(spark, awkward_dir):
    loans = brute_force.load_loans(awkward_dir)
    quarters = loans.applied_on.dt.to_period("Q")
    expected = []
    for quarter, test in loans.groupby(quarters):
        if len(train := loans[quarters < quarter]) >= 50:
            weights = logistic_optimum(train)
            metrics = (
                log_loss(weights, test),
                probabilities(weights, test).mean(),
                test.outcome.mean(),
            )
            expected += [(quarter.start_time.date(), len(train), len(test), *metrics)]
    assert len(expected) == quarters.nunique() - 2
    assert_same_rows(
        modelling.logistic_backtest(spark, awkward_dir), expected, TOLERANCE
    )


def test_imputed_model_fills_nulls_with_training_medians(spark, awkward_dir):
    query = f"""
        SELECT loan_id, gender = 'Male' AS gender, married = 'Yes' AS married,
               education = 'Graduate' AS education, applicant_income, loan_amount, credit_history,
               (loan_status = 'Y')::INT AS outcome,
               {preparation_sql.split_bucket_sql("loan_id")} < 9000 AS trains
        FROM bank_risk WHERE loan_id IS NOT NULL AND loan_status IS NOT NULL
    """
    loans = (
        connect_duckdb(awkward_dir)
        .sql(query)
        .df()
        .astype(dict.fromkeys(FEATURES, float))
    )
    loans["n_filled"] = loans[FEATURES].isna().sum(axis=1)
    loans = loans.fillna(loans[loans.trains][FEATURES].quantile(interpolation="lower"))
    loans["probability"] = probabilities(logistic_optimum(loans[loans.trains]), loans)
    expected = loans[~loans.trains][["loan_id", "outcome", "n_filled", "probability"]]
    assert expected.n_filled.any()
    scored = modelling.logistic_imputed(spark, awkward_dir)
    assert_same_rows(scored, expected.itertuples(False, None), TOLERANCE)


def test_reason_codes_rank_feature_contributions(spark, any_dir):
    train, test = brute_force.load_train_test(any_dir)
    contributions = (test[FEATURES] - train[FEATURES].mean()) * logistic_optimum(train)[
        FEATURES
    ]
    ranks = contributions.rank(axis=1, method="first")
    expected = [
        (
            loan.loan_id,
            feature,
            float(loan[feature]),
            contributions.at[index, feature],
            int(ranks.at[index, feature]),
        )
        for index, loan in test.iterrows()
        for feature in FEATURES
    ]
    assert_same_rows(modelling.risk_reason_codes(spark, any_dir), expected, TOLERANCE)


def test_new_applications_are_scored_into_risk_lists_or_quarantined(
    spark, awkward_dir, tmp_path
):
    valid_submissions = brute_force.usable_submissions(awkward_dir).dropna(
        subset="loan_id"
    )
    latest = brute_force.latest_submissions(awkward_dir)
    approval_probs = probabilities(
        logistic_optimum(brute_force.load_loans(awkward_dir)), latest
    )
    risk_labels = np.where(approval_probs > 0.5, "notRisky", "risky").tolist()
    scored = modelling.score_new_applications(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        scored,
        zip(latest.loan_id, latest.submission_id, approval_probs, risk_labels),
        TOLERANCE,
    )

    for risk_label in ("risky", "notRisky"):
        saved_ids = read_ids(spark, str(tmp_path / risk_label)).select("loan_id")
        assert_same_rows(
            saved_ids, scored.where(scored.risk_list == risk_label).select("loan_id")
        )
    submitted_ids = set(
        pd.read_parquet(f"{awkward_dir}/loan_intake.parquet").submission_id
    )
    quarantined_ids = pd.read_parquet(tmp_path / "quarantine").submission_id
    assert sorted(quarantined_ids) == sorted(
        submitted_ids - set(valid_submissions.submission_id)
    )


def test_counteroffer_is_largest_approvable_amount(spark, any_dir):
    weights = logistic_optimum(brute_force.load_loans(any_dir))
    latest = brute_force.latest_submissions(any_dir)
    expected = []
    for _, loan in latest[probabilities(weights, latest) <= 0.5].iterrows():
        candidates = pd.DataFrame(
            dict(loan, loan_amount=np.arange(1, loan.loan_amount))
        )
        approved_amounts = candidates.loan_amount[
            probabilities(weights, candidates) > 0.5
        ].astype(int)
        expected += [(loan.submission_id, max(approved_amounts, default=None))]
    assert {offer is None for _, offer in expected} == {True, False}
    offers = modelling.loan_counteroffers(spark, any_dir)
    assert_same_rows(offers.select("submission_id", "offered_amount"), expected)
