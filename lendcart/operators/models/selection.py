"""Compare, tune and validate classifiers on held-out data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.functions.losses import log_loss, sigmoid
from lendcart.functions.names import quoted
from lendcart.operators.models import classifiers
from lendcart.operators.models.forest import Forest
from lendcart.operators.models.newton import SegmentedTable, TrainingSpec, weighted_sum
from lendcart.operators.models.scorecard import INTERCEPT
from lendcart.plans.bounded import create_local_df
from lendcart.plans.parallel import run_concurrently
from lendcart.plans.reuse import cached, materialize

MIN_TRAINING_ROWS = 50

CLASSIFIERS = {
    "logistic": classifiers.fit_logistic,
    "svm": classifiers.fit_linear_svm,
    "forest": classifiers.fit_random_forest,
}


def fit_classifiers(
    train: DataFrame, features: Sequence[str], label: str
) -> dict[str, PipelineModel]:
    """Fit the three classifiers concurrently. Callers should cache ``train`` first."""
    fit_tasks = [partial(fit, train, features, label) for fit in CLASSIFIERS.values()]
    return dict(zip(CLASSIFIERS, run_concurrently(train.sparkSession, fit_tasks)))


def predict_majority_vote(
    models: Mapping[str, PipelineModel], df: DataFrame
) -> DataFrame:
    """Add a ``<name>_vote`` per model, the majority ``prediction`` and a ``unanimous`` flag."""
    for name, model in models.items():
        vote = F.col("prediction").cast("int").alias(f"{name}_vote")
        df = classifiers.score(model, df).select(*df.columns, vote)
    n_positive = sum(F.col(f"{name}_vote") for name in models)
    majority = (2 * n_positive > len(models)).cast("double")
    return df.withColumns(
        {"prediction": majority, "unanimous": n_positive.isin(0, len(models))}
    )


def compare_models(
    models: Mapping[str, PipelineModel], train: DataFrame, test: DataFrame, label: str
) -> DataFrame:
    """Return the test accuracy of each model and of a majority-class baseline from ``train``."""
    n_train, n_positive = train.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    predictions = {name: F.col(f"{name}_vote") for name in models}
    predictions["majority"] = F.lit(int(2 * n_positive >= n_train))
    totals = predict_majority_vote(models, test).agg(
        F.count("*").alias("n_test"),
        *(
            F.count_if(pred == F.col(label)).alias(name)
            for name, pred in predictions.items()
        ),
    )
    return totals.unpivot("n_test", None, "model_name", "n_correct").select(
        "model_name",
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        "n_correct",
        F.try_divide("n_correct", "n_test").alias("accuracy"),
    )


def tune_forest(
    train: DataFrame,
    validation: DataFrame,
    holdout: DataFrame,
    features: tuple[str, ...],
    label: str,
    depths: Sequence[int] = (3, 5, 8),
    tree_counts: Sequence[int] = (20, 50),
) -> DataFrame:
    """Grid-search depth and tree count by validation accuracy; ties go to the smaller forest.

    Only the largest forest is fitted; the other candidates are derived by truncating it. Only
    the best candidate is evaluated on the holdout set.
    """
    spark = train.sparkSession
    model = classifiers.fit_random_forest(
        train, features, label, maxDepth=max(depths), numTrees=max(tree_counts)
    )
    full_forest = Forest.from_model(spark, model)
    grid = [
        (depth, n_trees) for depth in sorted(depths) for n_trees in sorted(tree_counts)
    ]

    def accuracy_expr(params: tuple[int, int]) -> Column:
        predicted = full_forest.cut(*params).probability(features) > 0.5
        return F.avg((predicted.cast("int") == F.col(label)).cast("double"))

    n_validation, *accuracies = validation.agg(
        F.count("*"), *map(accuracy_expr, grid)
    ).first()
    validation_scores = dict(zip(grid, accuracies))
    best = max(grid, key=lambda params: validation_scores[params] or 0)
    holdout_scores = {best: holdout.agg(accuracy_expr(best)).first()[0]}
    n_train = train.count()
    return create_local_df(
        spark,
        (
            (
                *params,
                n_train,
                n_validation,
                score,
                params == best,
                holdout_scores.get(params),
            )
            for params, score in validation_scores.items()
        ),
        "max_depth int, n_trees int, n_train bigint, n_validation bigint, "
        "validation_accuracy double, is_best boolean, holdout_accuracy double",
    )


def cross_validate_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    bucket: str,
    n_folds: int = 5,
    reg_params: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
) -> DataFrame:
    """Run k-fold cross-validation and return the log loss per regularization strength and fold.

    A row's fold is its ``bucket`` modulo ``n_folds``. ``is_best`` marks the strength with the
    lowest mean loss; ties go to the stronger regularization.
    """
    grid = [(reg_param, fold) for reg_param in reg_params for fold in range(n_folds)]
    with cached(
        df.select(*features, label, F.pmod(bucket, n_folds).alias("fold"))
    ) as folds_df:
        table = SegmentedTable(folds_df, features, label, "fold")
        train_folds = {
            fold: sorted(table.segments.keys() - {fold}) for fold in table.segments
        }
        fits = table.fit(
            {
                (reg, k): TrainingSpec(train_folds[k], reg)
                for reg, k in grid
                if train_folds.get(k)
            }
        )
        models = create_local_df(
            df.sparkSession,
            ((*key, fit.scorecard.vector(features)) for key, fit in fits.items()),
            "reg_param double, fold int, weights array<double>",
        )
        held_out = folds_df.join(F.broadcast(models), "fold").groupBy(
            "reg_param", "fold"
        )
        loss_rows = held_out.agg(
            F.avg(log_loss(weighted_sum(features), F.col(label)))
        ).collect()

    losses = {(reg, fold): loss for reg, fold, loss in loss_rows}
    total_loss = {
        reg: sum(losses.get((reg, k), 0.0) for k in range(n_folds))
        for reg in reg_params
    }
    best = min(reg_params, key=lambda reg: (total_loss[reg], -reg))
    fold_sizes = {fold: moments.n_rows for fold, moments in table.segments.items()}
    return create_local_df(
        df.sparkSession,
        (
            (reg, k, fold_sizes.get(k, 0), losses.get((reg, k)), reg == best)
            for reg, k in grid
        ),
        "reg_param double, fold int, n_rows bigint, log_loss double, is_best boolean",
    )


def backtest_logistic(
    df: DataFrame, features: Sequence[str], label: str, period: str
) -> DataFrame:
    """Run an expanding-window backtest, scoring each period with a model fit on all earlier ones.

    Periods without enough training data are skipped.
    """
    with cached(df.select(*features, label, period)) as cached_df:
        table = SegmentedTable(cached_df, features, label, period)
        periods = sorted(table.segments)
        models = _fit_eligible_segments(
            table, {p: periods[:i] for i, p in enumerate(periods) if i}
        )
        margin = weighted_sum(features)
        by_period = cached_df.join(F.broadcast(models), period).groupBy(
            period, "n_train"
        )
        return materialize(
            by_period.agg(
                F.count("*").alias("n_test"),
                F.avg(log_loss(margin, F.col(label))).alias("log_loss"),
                F.avg(sigmoid(margin)).alias("mean_probability"),
                F.avg(label).alias("positive_rate"),
            )
        )


def logistic_per_group(
    df: DataFrame, features: Sequence[str], label: str, group: str
) -> tuple[DataFrame, DataFrame]:
    """Fit one model per group on its ``train`` split and return the losses and weights."""
    with cached(df.select(*features, label, group, "side")) as cached_df:
        is_train = F.col("side") == "train"
        table = SegmentedTable(cached_df.filter(is_train), features, label, group)
        models = _fit_eligible_segments(table, {key: [key] for key in table.segments})
        loss = log_loss(weighted_sum(features), F.col(label))
        by_group = cached_df.join(F.broadcast(models), group).groupBy(group, "n_train")
        losses = materialize(
            by_group.agg(
                F.count_if(~is_train).alias("n_test"),
                F.avg(F.when(is_train, loss)).alias("train_loss"),
                F.avg(F.when(~is_train, loss)).alias("test_loss"),
            )
        )
    weights_by_term = F.map_from_arrays(F.lit([INTERCEPT, *features]), "weights")
    return losses, models.select(
        group, F.explode(weights_by_term).alias("term", "weight")
    )


def _fit_eligible_segments(
    table: SegmentedTable, sources: Mapping[object, list]
) -> DataFrame:
    """Fit weights for each segment whose training data has enough rows and both classes.

    ``sources`` maps each segment to the segments it is trained on. The result is safe to
    broadcast because the segment count was checked when the segments were collected.
    """
    moments = {key: table.moments(segments) for key, segments in sources.items()}
    fits = table.fit(
        {
            key: TrainingSpec(sources[key])
            for key, stats in moments.items()
            if stats.n_rows >= MIN_TRAINING_ROWS and stats.has_both_classes
        }
    )
    return create_local_df(
        table.rows.sparkSession,
        (
            (k, moments[k].n_rows, fit.scorecard.vector(table.features))
            for k, fit in fits.items()
        ),
        f"{quoted(table.segment)} {table.segment_type}, n_train bigint, weights array<double>",
    )
