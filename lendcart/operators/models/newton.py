"""Fit many linear models in a few shared passes over one table.

Cross-validation, backtests and regional models all train on different unions of a table's
*segments* (folds, quarters, districts). Fitting them sequentially scans the table a dozen times
per model, and fitting each in a single task fails on large segments. Here, in every pass, each task
computes partial gradient and Hessian sums for all models trained on its rows, and a standard
aggregation combines them. Newton's method needs about six such passes regardless of the number of
models, and a pass shuffles only a few dozen values per model and task.

The objective matches ``classifiers.fit_logistic``, optionally with a smoothed hinge loss instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.functions.names import quoted
from lendcart.operators.models.classifiers import REG_PARAM
from lendcart.operators.models.scorecard import Scorecard
from lendcart.plans.bounded import collect_bounded

MAX_PASSES = 100

# Convergence is quadratic, so stop after a step whose predicted improvement is below this value.
CONVERGENCE_TOLERANCE = 1e-9

# Where the loss is nearly linear, keep the step finite and clip it to this many smoothing widths.
MIN_CURVATURE = 1e-12
MAX_STEP_SIZE = 10


@dataclass(frozen=True)
class Moments:
    """Row counts, feature means and sums of squared deviations for a set of training rows."""

    n_rows: int
    n_positive: int
    means: np.ndarray
    squares: np.ndarray

    @np.errstate(over="ignore", invalid="ignore")
    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        return Moments(
            n_rows,
            self.n_positive + other.n_positive,
            self.means + delta * (other.n_rows / n_rows),
            self.squares
            + other.squares
            + delta**2 * (self.n_rows * other.n_rows / n_rows),
        )

    @property
    def std_devs(self) -> np.ndarray:
        """Sample standard deviations. An overflow yields 0, which excludes the feature."""
        return np.sqrt(np.nan_to_num(self.squares, posinf=0) / max(self.n_rows - 1, 1))

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_rows


@dataclass(frozen=True)
class TrainingSpec:
    """The training segments, hyperparameters and optional warm start for one model.

    If ``hinge_width`` is set, the log loss is shifted by 1 and scaled to that width, which gives a
    smoothed hinge loss.
    """

    segments: Sequence[Hashable]
    reg_param: float = REG_PARAM
    start: Scorecard | None = None
    hinge_width: float | None = None


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its regularized objective value."""

    scorecard: Scorecard
    objective: float


def weighted_sum(features: Sequence[str], weights_col: str = "weights") -> Column:
    """Compute each row's margin from a ``Scorecard.vector`` stored in an array column."""
    terms = (
        f"{weights_col}[{i}] * {quoted(name)}" for i, name in enumerate(features, 1)
    )
    return F.expr(" + ".join([f"{weights_col}[0]", *terms]))


class SegmentedTable:
    """Labelled training data with a non-null segment column. Cache ``df``: every pass reads it."""

    def __init__(
        self, df: DataFrame, features: Sequence[str], label: str, segment: str
    ):
        self.rows = df
        self.features = features
        self.label = label
        self.segment = segment
        self.segment_type = df.schema[segment].dataType.simpleString()
        self.segments = self._profile()

    def moments(self, segments: Sequence[Hashable]) -> Moments:
        """Return the combined moments of one or more segments."""
        return reduce(Moments.merge, (self.segments[segment] for segment in segments))

    def fit(self, specs: Mapping[Hashable, TrainingSpec]) -> dict[Hashable, FitResult]:
        """Fit all the models, skipping converged ones in later passes."""
        solvers = {
            key: _NewtonSearch(spec, self.moments(spec.segments), self.features)
            for key, spec in specs.items()
        }
        for _ in range(MAX_PASSES):
            active = [solver for solver in solvers.values() if not solver.converged]
            if not active:
                return {key: solver.result() for key, solver in solvers.items()}
            for solver, sums in zip(active, self._derivatives(active), strict=True):
                solver.advance(sums)
        raise ArithmeticError(f"The fit did not converge in {MAX_PASSES} passes.")

    def fit_one(self, spec: TrainingSpec) -> FitResult:
        """Fit a single model."""
        return self.fit({"only": spec})["only"]

    def _profile(self) -> dict[Hashable, Moments]:
        quoted_cols = [quoted(name) for name in self.features]
        # A constant feature's mean must be exact, or merging segments adds spurious variance.
        means = ", ".join(
            f"if(var_pop({x}) = 0, min({x}), avg({x}))" for x in quoted_cols
        )
        variances = ", ".join(f"var_pop({x})" for x in quoted_cols)
        summary = self.rows.groupBy(self.segment).agg(
            F.count("*"),
            F.sum(self.label),
            F.expr(f"array({means})"),
            F.expr(f"array({variances})"),
        )
        return {
            segment: Moments(
                n_rows, n_positive, np.array(mean), n_rows * np.array(variance)
            )
            for segment, n_rows, n_positive, mean, variance in collect_bounded(
                summary, "segments"
            )
        }

    def _derivatives(self, solvers: Sequence[_NewtonSearch]) -> np.ndarray:
        """Aggregate ``_NewtonSearch.derivatives`` in one pass, returning one row per model."""
        models_by_segment = defaultdict(list)
        for model_id, solver in enumerate(solvers):
            for segment in solver.segments:
                models_by_segment[segment].append(model_id)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for batch in batches:
                segments = batch.column(0).dictionary_encode()
                values = np.array(batch.columns[1:], dtype=float)
                for index, segment in enumerate(segments.dictionary.to_pylist()):
                    subset = values[:, segments.indices.to_numpy() == index]
                    for model_id in models_by_segment[segment]:
                        totals[model_id] += solvers[model_id].derivatives(
                            subset[1:], subset[0]
                        )
            for model_id, sums in totals.items():
                slots = model_id * len(sums) + np.arange(len(sums))
                yield pa.record_batch({"slot": slots, "value": sums})

        input_df = self.rows.select(
            self.segment, F.col(self.label).alias("_label"), *self.features
        )
        partial_sums = input_df.mapInArrow(sum_partition, "slot bigint, value double")
        totals = sorted(partial_sums.groupBy("slot").sum("value").collect())
        return np.array([value for _, value in totals]).reshape(len(solvers), -1)


class _NewtonSearch:
    """Solver state for one model. Weights apply to standardized features, intercept first."""

    def __init__(self, spec: TrainingSpec, moments: Moments, features: Sequence[str]):
        self.segments = spec.segments
        self.features = features
        self.n_rows = moments.n_rows
        std_devs = moments.std_devs
        self.center = np.where(std_devs > 0, moments.means, 0)
        self.scale = np.divide(
            1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0
        )
        self.ridge = np.r_[0.0, np.full(len(features), spec.reg_param)]
        self.shift, self.width = (1, spec.hinge_width) if spec.hinge_width else (0, 1)
        class_counts = np.maximum(
            [moments.n_rows - moments.n_positive, moments.n_positive], 1e-12
        )
        log_priors = np.log(class_counts / moments.n_rows)
        self.weights = np.r_[log_priors[1] - log_priors[0], np.zeros(len(features))]
        self.fallback = None
        if spec.start and moments.has_both_classes:
            if not spec.hinge_width:
                self.fallback = (
                    self.weights,
                    -log_priors @ class_counts / moments.n_rows,
                )
            intercept, *weights = spec.start.vector(features)
            self.weights = np.r_[intercept + self.center @ weights, std_devs * weights]
        self.step = np.zeros_like(self.weights)
        self.objective = math.inf
        self.converged = False

    def derivatives(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a batch's summed loss, gradient and Hessian as one flat array.

        ``features`` has shape ``(n_features, n_rows)``.
        """
        design = np.ones((len(self.weights), len(labels)))
        design[1:] = (features - self.center[:, None]) * self.scale[:, None]
        signs = 1 - 2 * labels
        error_logits = (self.shift + signs * (self.weights @ design)) / self.width
        loss = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
        p_error = np.exp(error_logits - loss)
        hessian = (design * (p_error * (1 - p_error))) @ design.T / self.width
        return np.concatenate(
            [[loss.sum() * self.width], design @ (signs * p_error), hessian.ravel()]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half if the last step increased the objective."""
        n_weights = len(self.weights)
        loss, gradient, hessian = np.split(sums / self.n_rows, [1, 1 + n_weights])
        objective = loss.item() + self.ridge @ self.weights**2 / 2
        if objective > self.objective:
            self.step /= 2
            self.weights = self.weights - self.step
            return
        if self.fallback:
            # A warm start worse than the intercept-only model may have a near-zero Hessian.
            (base_weights, base_objective), self.fallback = self.fallback, None
            if not objective < base_objective:
                self.weights = base_weights
                return
        gradient += self.ridge * self.weights
        hessian = hessian.reshape(n_weights, n_weights) + np.diag(
            self.ridge + MIN_CURVATURE
        )
        self.step = -np.linalg.solve(hessian, gradient)
        predicted_decrease = -gradient @ self.step / 2
        self.step /= max(np.abs(self.step).max() / (MAX_STEP_SIZE * self.width), 1)
        self.weights = self.weights + self.step
        self.converged = predicted_decrease < CONVERGENCE_TOLERANCE
        self.objective = objective - predicted_decrease if self.converged else objective

    def result(self) -> FitResult:
        weights = self.weights[1:] * self.scale
        unscaled = np.r_[self.weights[0] - self.center @ weights, weights]
        return FitResult(
            Scorecard.from_vector(self.features, unscaled), float(self.objective)
        )
