"""Fit calibration curves on labeled scores and use them to convert raw scores to probabilities.

A model's curve is the isotonic regression of outcome on raw score: the non-decreasing
least-squares fit. It is linear between training scores and constant outside their range. Curves are
a plain table of linear segments, so they can be saved and applied in any later session.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.functions.numbers import is_finite
from lendcart.operators.evaluation import MODEL
from lendcart.plans.bounded import collect_bounded, create_local_df, map_slices
from lendcart.plans.parallel import run_concurrently
from lendcart.plans.reuse import store

CALIBRATED = "calibrated_probability"

# A segment covers raw scores in the half-open interval ``[low, high)``.
CURVE_SCHEMA = f"{MODEL} string, low double, high double, at_low double, at_high double"

# Maximum segments sent to every task at once. Any more require extra passes over the scores.
MAX_BROADCAST_SEGMENTS = 500_000


def fit_calibration_curves(scores: DataFrame) -> DataFrame:
    """Fit one curve per model on the rows with a finite ``raw_score`` and ``outcome`` 0 or 1.

    Tied scores are pre-aggregated, and Spark pools adjacent violators in each range partition in
    parallel. Only the pools are merged in one task. Their rates are distinct fractions, so ``n``
    scores yield at most about ``n ** (2 / 3)`` pools, and typically about ``n ** (1 / 3)``.
    """
    labeled = scores.filter(F.col("outcome").isin(0, 1) & is_finite(F.col("raw_score")))
    by_score = labeled.groupBy(MODEL, "raw_score")
    rates = store(by_score.agg(F.avg("outcome").alias("rate"), F.count("*").alias("n")))
    models = collect_bounded(rates.select(MODEL).distinct(), "models")
    curves = run_concurrently(
        scores.sparkSession,
        [partial(_fit_isotonic_curve, rates, name) for (name,) in models],
    )
    segments = (segment for curve in curves for segment in curve)
    return create_local_df(scores.sparkSession, segments, CURVE_SCHEMA).coalesce(1)


def calibrate(scores: DataFrame, curves: DataFrame) -> DataFrame:
    """Add each score's ``calibrated_probability``, without a shuffle.

    It is null if the raw score is not finite or its model has no curve.
    """
    models = [
        name for (name,) in collect_bounded(curves.select(MODEL).distinct(), "models")
    ]
    can_calibrate = F.coalesce(
        F.col(MODEL).isin(models) & is_finite(F.col("raw_score")), F.lit(False)
    )
    uncalibrated = scores.filter(~can_calibrate).withColumn(
        CALIBRATED, F.lit(None).cast("double")
    )

    def apply_segments(_: int, segments: pa.Table) -> DataFrame:
        interpolate = partial(_interpolate_probabilities, segments.sort_by("low"))
        return scores.filter(can_calibrate).mapInArrow(interpolate, uncalibrated.schema)

    return reduce(
        DataFrame.union,
        map_slices(curves, MAX_BROADCAST_SEGMENTS, apply_segments),
        uncalibrated,
    )


def _fit_isotonic_curve(rates: DataFrame, model: str) -> list[tuple]:
    regression = IsotonicRegression(
        featuresCol="raw_score", labelCol="rate", weightCol="n"
    )
    fitted = regression.fit(rates.filter(F.col(MODEL) == model))
    knots, values = (
        fitted.boundaries.toArray().tolist(),
        fitted.predictions.toArray().tolist(),
    )
    knots, values = [-math.inf, *knots, math.inf], [values[0], *values, values[-1]]
    return [(model, *segment) for segment in zip(knots, knots[1:], values, values[1:])]


def _interpolate_probabilities(
    segments: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the scores covered by the sorted ``segments``, with interpolated probabilities."""
    curves = {
        model: np.array(
            segments.filter(pc.equal(segments[MODEL], model)).drop(MODEL).columns
        )
        for model in segments[MODEL].unique()
    }
    for batch in batches:
        for model in curves.keys() & set(batch[MODEL].unique()):
            rows = batch.filter(pc.equal(batch[MODEL], model))
            scores = rows["raw_score"].to_numpy()
            curve = curves[model]
            low, high, at_low, at_high = curve[
                :, np.searchsorted(curve[0], scores, "right") - 1
            ]
            probability = at_low + (at_high - at_low) * _interpolation_fraction(
                low, scores, high
            )
            in_segment = (low <= scores) & (scores < high)
            yield rows.append_column(CALIBRATED, pa.array(probability)).filter(
                in_segment
            )


def _interpolation_fraction(
    low: np.ndarray, value: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the relative position of ``value`` between ``low`` and ``high``.

    Operands are halved where the width would overflow. Unbounded segments are constant, so any
    fraction gives the same probability there.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        scale = np.where(np.isinf(high - low), 0.5, 1.0)
        return np.nan_to_num(
            (scale * value - scale * low) / (scale * high - scale * low)
        )
