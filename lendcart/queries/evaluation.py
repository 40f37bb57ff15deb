"""Model evaluation queries on the score log. Outcome 0 is the risky class throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcart.functions.numbers import is_finite
from lendcart.jobs.risk_lists import export_model_lists
from lendcart.operators import calibration, evaluation, reporting
from lendcart.operators.evaluation import MODEL, deduplicate_scores
from lendcart.plans.reuse import store
from lendcart.plans.workspace import new_work_folder
from lendcart.sources import id_lists
from lendcart.sources.tables import read_table

RISKY_VALUE = 0


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall accuracy across all logged scores."""
    return reporting.accuracy(_read_deduplicated_predictions(spark, data_dir))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy over scores with a known outcome and prediction."""
    return reporting.accuracy(
        _read_deduplicated_predictions(spark, data_dir), keys=[MODEL]
    )


def class_counts(
    spark: SparkSession, data_dir: str, risky_value: int = RISKY_VALUE
) -> DataFrame:
    """Count each model's Risky and Not risky scores, by true label and by prediction."""
    predictions_df = _read_deduplicated_predictions(spark, data_dir)
    return reporting.class_counts(
        predictions_df, risky_value, ["outcome", "prediction"], [MODEL]
    )


def ids_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan ID of each score whose true outcome is risky, excluding null IDs."""
    scores_with_id_df = _read_score_log(spark, data_dir).filter("loan_id IS NOT NULL")
    return reporting.ids_by_class(
        deduplicate_scores(scores_with_id_df, "loan_id", "outcome"), RISKY_VALUE
    )


def write_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the result of ``ids_by_class`` to CSV and read it back."""
    out_dir = out_dir or new_work_folder(spark, "risky-ids")
    id_lists.write_ids(ids_by_class(spark, data_dir), out_dir, single_file=False)
    return id_lists.read_ids(spark, out_dir).select("loan_id")


def export_ids_by_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each model's predicted risk lists to CSV and return their contents."""
    out_dir = out_dir or new_work_folder(spark, "model-lists")
    return export_model_lists(_read_score_log(spark, data_dir), out_dir, RISKY_VALUE)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and F1 for both classes."""
    return evaluation.confusion_metrics(_read_score_log(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and Kolmogorov-Smirnov statistic."""
    return evaluation.ranking_quality(_read_score_log(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw score threshold that maximizes each model's accuracy."""
    return evaluation.best_threshold(_read_score_log(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed outcomes in ten bins."""
    return evaluation.calibration_table(_read_score_log(spark, data_dir))


def recalibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save calibration curves, then map finite raw scores to calibrated probabilities."""
    score_log_df = _read_score_log(spark, data_dir)
    finite_df = score_log_df.filter(is_finite(score_log_df["raw_score"]))
    scores_df = store(deduplicate_scores(finite_df, "loan_id", "raw_score", "outcome"))
    curves_df = store(
        calibration.fit_calibration_curves(scores_df),
        out_dir or new_work_folder(spark, "curves"),
    )
    return calibration.calibrate(scores_df.drop("outcome"), curves_df)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative share of risky loans by decile, lowest scores first."""
    return evaluation.gains_by_decile(_read_score_log(spark, data_dir))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly population stability index (PSI) against its first month."""
    return evaluation.score_stability(_read_score_log(spark, data_dir))


def group_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's positive and error rates by gender, marital status and education."""
    return evaluation.group_fairness(
        _read_score_log(spark, data_dir), ["gender", "married", "education"]
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pair of models predicts the same class for a loan."""
    return evaluation.model_agreement(_read_score_log(spark, data_dir))


def riskiest_loans_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 loans whose latest scores are lowest for each branch and model."""
    return evaluation.lowest_scored_per_branch(_read_score_log(spark, data_dir))


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_loans")


def _read_deduplicated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_scores(_read_score_log(spark, data_dir), "outcome", "prediction")
