"""Model evaluation metrics computed from a score log.

The log has a row per scoring event: ``score_id``, ``model_name``, ``loan_id``, the true
``outcome``, ``raw_score``, ``probability``, ``prediction`` and ``scored_at``. Rows may be delivered
more than once. There are few models, so nothing here sorts or collects a model's scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcart.functions.dates import month_start
from lendcart.functions.numbers import is_finite
from lendcart.functions.stability import stability_term
from lendcart.operators.ordering import (
    latest_per_key,
    top_per_group,
    with_running_totals,
)
from lendcart.operators.reporting import has_label_and_prediction
from lendcart.plans.reuse import store

MODEL = "model_name"

# A later score of a loan replaces an earlier one; the id breaks ties within a second.
SCORE_ORDER = ("scored_at", "score_id")


def deduplicate_scores(log: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate rows, shuffling only the score id, the model and the given columns."""
    return log.select("score_id", MODEL, *columns).distinct()


def confusion_metrics(log: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per model and class."""
    scores = deduplicate_scores(
        log.filter(has_label_and_prediction()), "outcome", "prediction"
    )
    matrix = scores.groupBy(MODEL).agg(*_confusion_count_exprs())
    return matrix.selectExpr(
        MODEL,
        "stack(2, 1, tp, fp, fn, tn, 0, tn, fn, fp, tp) AS (label, tp, fp, fn, tn)",
    ).selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, tp + fn) AS recall_rate",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def group_fairness(log: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute each group's accuracy, positive rate, TPR, FPR and disparate impact ratio.

    The ratio is relative to the highest positive rate for the same model and attribute.
    """
    scores = deduplicate_scores(
        log.filter(has_label_and_prediction()), "outcome", "prediction", *attributes
    )
    unpivoted = scores.unpivot(
        [MODEL, "outcome", "prediction"], list(attributes), "attribute", "group_value"
    )
    keys = [MODEL, "attribute", "group_value"]
    matrix = (
        unpivoted.filter("group_value IS NOT NULL")
        .groupBy(*keys)
        .agg(*_confusion_count_exprs())
    )
    rates = matrix.withColumn("n_scores", F.expr("tp + fp + fn + tn")).selectExpr(
        *keys,
        "n_scores",
        "(tp + tn) / n_scores AS accuracy",
        "(tp + fp) / n_scores AS positive_rate",
        "try_divide(tp, tp + fn) AS true_positive_rate",
        "try_divide(fp, fp + tn) AS false_positive_rate",
    )
    max_positive_rate = F.max("positive_rate").over(
        Window.partitionBy(MODEL, "attribute")
    )
    return rates.withColumn(
        "impact_ratio", F.try_divide("positive_rate", max_positive_rate)
    )


def calibration_table(log: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute mean predicted probability, observed rate and Brier score per equal-width band."""
    valid = log.filter("outcome IN (0, 1) AND probability BETWEEN 0 AND 1")
    band = F.least(F.floor(F.col("probability") * n_bands), F.lit(n_bands - 1)).cast(
        "int"
    )
    return (
        deduplicate_scores(valid, "outcome", "probability")
        .groupBy(MODEL, band.alias("band"))
        .agg(
            F.count("*").alias("n_scores"),
            F.avg("probability").alias("mean_probability"),
            F.avg("outcome").alias("positive_rate"),
            F.expr("avg(pow(probability - outcome, 2)) AS brier"),
        )
    )


def score_curve(log: DataFrame) -> DataFrame:
    """Count ``positive`` and ``negative`` outcomes per model and distinct raw score, with running
    totals over the lower scores. Each row determines the confusion matrix at that threshold.
    """
    counts = (
        _get_rankable_scores(log)
        .groupBy(MODEL, "raw_score")
        .agg(F.sum("outcome").alias("positive"), F.expr("sum(1 - outcome) AS negative"))
    )
    return with_running_totals(counts, [MODEL], ["raw_score"], ["positive", "negative"])


def ranking_quality(log: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting half, and the Kolmogorov-Smirnov statistic."""
    roc_steps = score_curve(log).selectExpr(
        MODEL,
        "positive",
        "negative",
        "positive * try_divide(negative_before + negative / 2, negative_total) AS wins",
        """try_divide(positive_before + positive, positive_total)
           - try_divide(negative_before + negative, negative_total) AS gap""",
    )
    return roc_steps.groupBy(MODEL).agg(
        F.sum("positive").alias("n_positive"),
        F.sum("negative").alias("n_negative"),
        F.expr("try_divide(sum(wins), sum(positive)) AS auc"),
        F.max(F.abs("gap")).alias("ks"),
    )


def best_threshold(log: DataFrame) -> DataFrame:
    """Find each model's lowest accuracy-maximizing threshold; scores at or above it predict 1."""
    thresholds = score_curve(log).selectExpr(
        MODEL,
        "positive_before + negative_total - negative_before AS n_wrong",
        "raw_score AS threshold",
        "positive_total + negative_total AS n_scores",
        "positive_before + negative_before AS n_below",
    )
    best = F.min(F.struct("n_wrong", "threshold", "n_scores", "n_below")).alias("best")
    return (
        thresholds.groupBy(MODEL)
        .agg(best)
        .select(MODEL, "best.*")
        .selectExpr(
            MODEL,
            "threshold",
            "n_scores",
            "n_scores - n_below AS n_predicted_positive",
            "n_scores - n_wrong AS n_correct",
            "(n_scores - n_wrong) / n_scores AS accuracy",
        )
    )


def gains_by_decile(log: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift for outcome 0 per model and decile, lowest scores first."""
    scores = _get_rankable_scores(log).withColumn("n", F.lit(1))
    ranked = with_running_totals(scores, [MODEL], ["raw_score", "score_id"], ["n"])
    deciles = ranked.groupBy(
        MODEL, F.expr("int(1 + 10 * n_before DIV n_total) AS decile")
    ).agg(
        F.count("*").alias("n_scores"),
        F.expr("count_if(outcome = 0) AS n_risky"),
        F.max("raw_score").alias("max_score"),
    )
    model_window = Window.partitionBy(MODEL)
    total_risky = F.sum("n_risky").over(model_window)
    cumulative_risky = F.sum("n_risky").over(model_window.orderBy("decile"))
    overall_rate = total_risky / F.sum("n_scores").over(model_window)
    return deciles.withColumns(
        {
            "captured_share": F.try_divide(cumulative_risky, total_risky),
            "lift": F.try_divide(F.expr("n_risky / n_scores"), overall_rate),
        }
    )


def score_stability(log: DataFrame) -> DataFrame:
    """Compute the monthly PSI of raw scores against the deciles of the model's first month.

    This needs no outcomes, so it detects drift long before accuracy can be measured.
    """
    finite = log.filter(is_finite(F.col("raw_score"))).select(
        "*", month_start("scored_at")
    )
    first_months = store(
        finite.groupBy(MODEL).agg(F.min("month_start").alias("first_month"))
    )
    counts = (
        deduplicate_scores(finite, "raw_score", "month_start")
        .groupBy(MODEL, "raw_score", "month_start")
        .agg(F.count("*").alias("n"))
        .join(first_months, MODEL)
        .selectExpr("*", "datediff(first_month, month_start) AS earliness")
        .selectExpr("*", "if(earliness = 0, n, 0) AS base")
    )
    # The first month sorts last among ties, so ``base_before`` counts only strictly lower scores.
    cumulative = with_running_totals(
        counts, [MODEL], ["raw_score", "earliness"], ["base"]
    )
    binned = cumulative.withColumn(
        "bin", F.expr("least(10 * base_before DIV base_total, 9)")
    )
    monthly = binned.groupBy(MODEL, "month_start").agg(
        F.sum("n").alias("n_scores"),
        F.array(
            *(F.expr(f"sum(if(bin = {k}, n, 0)) / sum(n)") for k in range(10))
        ).alias("shares"),
    )
    baseline = F.first("shares").over(Window.partitionBy(MODEL).orderBy("month_start"))
    psi = F.aggregate(
        F.zip_with("shares", "first", stability_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        monthly.withColumn("first", baseline)
        .withColumn("psi", psi)
        .drop("shares", "first")
    )


def model_agreement(log: DataFrame) -> DataFrame:
    """Compute pairwise agreement and Cohen's kappa on the models' latest predictions per loan.

    Loans are first counted by their pattern of predictions, at most one per model, so models are
    paired once per pattern rather than once per loan.
    """
    valid = log.filter("loan_id IS NOT NULL AND prediction IN (0, 1)")
    prediction = F.struct(
        F.col(MODEL).alias("model"), (F.col("prediction") == 0).alias("risky")
    )
    patterns = (
        latest_per_key(valid, [MODEL, "loan_id"], SCORE_ORDER)
        .groupBy("loan_id")
        .agg(F.sort_array(F.collect_list(prediction)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("n"))
    )
    pairs = patterns.selectExpr("*", "posexplode(verdicts) AS (i, a)").selectExpr(
        "n", "a", "explode(slice(verdicts, i + 2, size(verdicts))) AS b"
    )
    counts = pairs.groupBy(
        F.expr("a.model AS model_a"), F.expr("b.model AS model_b")
    ).agg(
        F.sum("n").alias("n_loans"),
        F.expr("sum(if(a.risky AND NOT b.risky, n, 0)) AS n_only_a_risky"),
        F.expr("sum(if(b.risky AND NOT a.risky, n, 0)) AS n_only_b_risky"),
        F.expr("sum(if(a.risky = b.risky, n, 0)) / sum(n) AS agreement"),
        F.expr("sum(if(a.risky, n, 0)) / sum(n) AS share_a"),
        F.expr("sum(if(b.risky, n, 0)) / sum(n) AS share_b"),
    )
    expected_agreement = F.expr("share_a * share_b + (1 - share_a) * (1 - share_b)")
    kappa = F.try_divide(
        F.col("agreement") - expected_agreement, 1 - expected_agreement
    )
    return counts.withColumn("kappa", kappa).drop("share_a", "share_b")


def lowest_scored_per_branch(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` loans with the lowest latest raw score per model and branch."""
    valid = log.filter("loan_id IS NOT NULL AND branch_id IS NOT NULL")
    latest = latest_per_key(
        valid.filter(is_finite(F.col("raw_score"))), [MODEL, "loan_id"], SCORE_ORDER
    )
    lowest = top_per_group(
        latest, [MODEL, "branch_id"], ["raw_score", "score_id"], k, "risk_rank"
    )
    return lowest.select(
        MODEL, "branch_id", "risk_rank", "loan_id", "score_id", "raw_score"
    )


def _get_rankable_scores(log: DataFrame) -> DataFrame:
    valid = log.filter(F.col("outcome").isin(0, 1) & is_finite(F.col("raw_score")))
    return deduplicate_scores(valid, "outcome", "raw_score")


def _confusion_count_exprs() -> list[Column]:
    return [
        F.expr("count_if(outcome = 1 AND prediction = 1) AS tp"),
        F.expr("count_if(outcome = 0 AND prediction = 1) AS fp"),
        F.expr("count_if(outcome = 1 AND prediction = 0) AS fn"),
        F.expr("count_if(outcome = 0 AND prediction = 0) AS tn"),
    ]
