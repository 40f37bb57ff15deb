"""Queries that train, select, explain and apply the loan classifiers."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.functions.losses import hinge_loss, log_loss
from lendcart.jobs import loan_risk, releases
from lendcart.jobs.applications import (
    compute_counteroffers,
    score_applications,
    train_scorecard,
)
from lendcart.loans import FEATURES, ID, LABEL, LOAN_SPEC, prepare_loans, with_district
from lendcart.operators.distributions import fill_with_medians
from lendcart.operators.models import classifiers, selection
from lendcart.operators.models.converged_svm import fit_converged_svm
from lendcart.operators.models.forest import Forest, feature_importance
from lendcart.operators.models.scorecard import (
    Scorecard,
    build_scorecard_table,
    reason_codes,
)
from lendcart.operators.models.shapley import explain_forest
from lendcart.operators.records import encode_records
from lendcart.operators.splits import assign_splits, sides
from lendcart.plans.reuse import cached, materialize, store
from lendcart.plans.workspace import new_work_folder
from lendcart.sources.tables import in_catalog, read_table

logger = logging.getLogger(__name__)

# Training buckets at or above this value form the validation set for random forest tuning.
FIRST_VALIDATION_BUCKET = 8000


def loan_risk_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the holdout set with logistic regression.

    Outcome 0 is treated as risky. Overwrites any existing risk lists.
    """
    return _run_loan_risk(spark, data_dir, out_dir, loan_risk.LOGISTIC).scored


def loan_risk_svm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the holdout set with a linear SVM.

    Outcome 1 is treated as risky. Fails if the risk lists already exist.
    """
    return _run_loan_risk(spark, data_dir, out_dir, loan_risk.SVM).scored


def loan_risk_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the holdout set with a random forest.

    Outcome 1 is treated as risky. Fails if the risk lists already exist.
    """
    return _run_loan_risk(spark, data_dir, out_dir, loan_risk.FOREST).scored


def loan_risk_random_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run logistic regression on a row-level random split and return the train and test rows.

    Only test rows are scored and written to the risk lists.
    """
    preset = dataclasses.replace(loan_risk.LOGISTIC, split_key=None, raw_outputs=True)
    report = _run_loan_risk(spark, data_dir, out_dir, preset)
    test = report.scored.select(
        *report.train.columns,
        F.lit("test").alias("side"),
        vector_to_array(F.col("rawPrediction"))[1].alias("margin"),
        "probability",
        "prediction",
    )
    train = report.train.withColumn("side", F.lit("train"))
    return train.unionByName(test, allowMissingColumns=True)


def retrain_and_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the live and retrained models on recent loans and leave the better one live."""
    registry = releases.ModelRegistry(
        spark, out_dir or new_work_folder(spark, "registry")
    )
    loans, intake = (
        read_table(spark, data_dir, name) for name in ("bank_risk", "loan_intake")
    )
    return releases.retrain_and_release(loans, intake, registry, version=1).drop(
        "version"
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression and save its weights as a table for ``Scorecard.load``."""
    return _publish_linear_model(
        spark, data_dir, out_dir, classifiers.fit_scorecard, log_loss
    )


def fit_linear_svm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear SVM to convergence and save its weights as a table for ``Scorecard.load``."""
    return _publish_linear_model(
        spark, data_dir, out_dir, fit_converged_svm, hinge_loss
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a random forest and save its tree nodes as a table for ``Forest.load``."""
    forest = Forest.from_model(spark, _fit_forest(spark, data_dir))
    forest.save(spark, out_dir or new_work_folder(spark, "forest-nodes"))
    return forest.decision_table(spark)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their normalized Gini importance in the random forest."""
    return feature_importance(spark, _fit_forest(spark, data_dir))


def forest_loan_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each complete loan's forest probability into a baseline and Shapley values."""
    forest = Forest.from_model(spark, _fit_forest(spark, data_dir))
    return explain_forest(forest, _load_loans(spark, data_dir).drop("bucket"), FEATURES)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout accuracy of the three classifiers and a majority-class baseline.

    All models use the same train/test split.
    """
    with cached(_load_loans(spark, data_dir).drop(ID, "bucket")) as loans:
        train, test = sides(loans)
        models = selection.fit_classifiers(train, FEATURES, LABEL)
        return materialize(selection.compare_models(models, train, test, LABEL))


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three classifiers' predictions and their majority vote for each holdout loan."""
    with cached(_load_loans(spark, data_dir).drop("bucket")) as loans:
        train, test = sides(loans)
        votes = selection.predict_majority_vote(
            selection.fit_classifiers(train, FEATURES, LABEL), test
        )
        return materialize(votes.drop(*FEATURES, "side"))


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation log loss for four regularization settings.

    Uses only the training set, never the holdout set.
    """
    train, _ = sides(_load_loans(spark, data_dir))
    return selection.cross_validate_logistic(train, FEATURES, LABEL, "bucket")


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy for six forest configurations and holdout accuracy of the best."""
    with cached(_load_loans(spark, data_dir).drop(ID)) as loans:
        train_val, holdout = sides(loans)
        is_validation = train_val["bucket"] >= FIRST_VALIDATION_BUCKET
        train = train_val.filter(~is_validation)
        validation = train_val.filter(is_validation)
        return selection.tune_forest(train, validation, holdout, FEATURES, LABEL)


def score_new_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a scorecard, then score each incoming loan's latest valid submission."""
    out_dir = out_dir or new_work_folder(spark, "new-applications")
    model_path = f"{out_dir}/model"
    train_scorecard(read_table(spark, data_dir, "bank_risk")).save(spark, model_path)
    probability = Scorecard.load(spark, model_path).probability()
    return score_applications(
        read_table(spark, data_dir, "loan_intake"), probability, out_dir
    )


def forest_score_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then score each incoming loan's latest valid submission.

    Scoring uses the saved node table.
    """
    out_dir = out_dir or new_work_folder(spark, "forest-applications")
    model_path = f"{out_dir}/model"
    with cached(_load_loans(spark, data_dir).select(*FEATURES, LABEL)) as train:
        model = classifiers.fit_random_forest(train, FEATURES, LABEL)
    Forest.from_model(spark, model).save(spark, model_path)
    probability = Forest.load(spark, model_path).probability(FEATURES)
    return score_applications(
        read_table(spark, data_dir, "loan_intake"), probability, out_dir
    )


def loan_counteroffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming loan predicted risky, find the largest amount that scores as not risky."""
    scorecard = train_scorecard(read_table(spark, data_dir, "bank_risk"))
    return compute_counteroffers(read_table(spark, data_dir, "loan_intake"), scorecard)


def logistic_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout probabilities after imputing missing features with training set medians."""
    encoded = encode_records(read_table(spark, data_dir, "bank_risk"), LOAN_SPEC)
    with cached(assign_splits(encoded.dropna(subset=[ID, LABEL]), key=ID)) as loans:
        raw_train, _ = sides(loans)
        train, test = sides(fill_with_medians(loans, raw_train, FEATURES))
        scorecard = classifiers.fit_scorecard(train, FEATURES, LABEL)
    return test.select(
        ID, LABEL, "n_filled", scorecard.probability().alias("probability")
    )


def logistic_per_district(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one model per district, save the weights and return the training and holdout losses."""
    branches = read_table(spark, data_dir, "branches")
    loans = with_district(_load_loans(spark, data_dir, "branch_id"), branches)
    losses, weights = selection.logistic_per_group(loans, FEATURES, LABEL, "district")
    store(weights.coalesce(1), out_dir or new_work_folder(spark, "district-weights"))
    return losses


def logistic_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest logistic regression on each quarter, training on all earlier quarters."""
    loans = _load_loans(spark, data_dir, "applied_on")
    with_quarter = loans.selectExpr(
        "*", "trunc(applied_on, 'quarter') AS quarter_start"
    )
    return selection.backtest_logistic(with_quarter, FEATURES, LABEL, "quarter_start")


def risk_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each holdout loan's features by their contribution towards outcome 0."""
    train, test = sides(_load_loans(spark, data_dir))
    with cached(train.select(*FEATURES, LABEL)) as train:
        scorecard = classifiers.fit_scorecard(train, FEATURES, LABEL)
        return reason_codes(scorecard, test, baseline=train, id_col=ID)


def _load_loans(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return prepare_loans(read_table(spark, data_dir, "bank_risk"), *keep)


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = sides(_load_loans(spark, data_dir))
    return train.select(*FEATURES, LABEL)


def _fit_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    with cached(_load_training_rows(spark, data_dir)) as train:
        return classifiers.fit_random_forest(train, FEATURES, LABEL)


def _publish_linear_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    fit: Callable[..., Scorecard],
    loss: Callable[[Column, Column], Column],
) -> DataFrame:
    with cached(_load_training_rows(spark, data_dir)) as train:
        scorecard = fit(train, FEATURES, LABEL)
        table = build_scorecard_table(
            scorecard, train, LABEL, loss, classifiers.REG_PARAM
        )
    return store(table.coalesce(1), out_dir or new_work_folder(spark, "scorecard"))


def _run_loan_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None, preset: loan_risk.Preset
) -> loan_risk.LoanRiskReport:
    out_dir = out_dir or new_work_folder(spark, "loan-risk")
    with in_catalog(spark, data_dir, "bank_risk") as (table, database):
        report = loan_risk.run_loan_risk(spark, table, out_dir, preset, database)
    logger.info("Risk lists are in %s.\n%s", out_dir, report)
    return report
