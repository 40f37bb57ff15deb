"""Tests for the calibration curves that map raw scores to probabilities."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from lendcart.operators import calibration
from lendcart.plans.bounded import create_local_df
from lendcart.queries import evaluation
from lendcart.sources.tables import table_path
from tests.support import assert_same_rows

SCHEMA = "model_name string, raw_score double, outcome int"


def isotonic(labelled: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic regression fit, using the max-min formula."""
    outcomes_by_score = labelled.groupby("raw_score").outcome
    sums, counts = (
        np.r_[0, totals.cumsum()]
        for totals in (outcomes_by_score.sum(), outcomes_by_score.count())
    )
    values = np.zeros(len(outcomes_by_score))
    for start in range(len(outcomes_by_score)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        values[start:] = np.maximum(
            values[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return outcomes_by_score.sum().index.to_numpy(), values


@pytest.mark.parametrize("max_segments", [100, 4])
def test_curve_pools_adjacent_violators_and_interpolates_linearly(
    spark, monkeypatch, max_segments
):
    monkeypatch.setattr(calibration, "MAX_BROADCAST_SEGMENTS", max_segments)
    train_rows = [
        ("m", 1.0, 0),
        ("m", 2.0, 1),
        *[("m", 3.0, 0)] * 3,
        ("m", 5.0, 1),
        ("m", 9.0, None),
    ]
    train_rows += [
        ("wide", -1e308, 0),
        ("wide", 1e308, 1),
        ("one", 0.0, 1),
        ("none", 1.0, 2),
    ]
    expected = [
        *[("m", -7.0, 0.0), ("m", 1.5, 0.125), ("m", 2.0, 0.25), ("m", 2.5, 0.25)],
        *[("m", 4.0, 0.625), ("m", 5.0, 1.0), ("m", 9.0, 1.0)],
        *[("wide", 0.0, 0.5), ("one", -1.0, 1.0)],
        *[("m", inf, None), ("m", nan, None), ("m", None, None), ("none", 1.0, None)],
    ]
    curves = calibration.fit_calibration_curves(
        create_local_df(spark, train_rows, SCHEMA)
    )
    scores = create_local_df(
        spark, [(*row[:2], None) for row in expected], SCHEMA
    ).drop("outcome")
    assert_same_rows(calibration.calibrate(scores, curves), expected)


def test_recalibration_matches_reference_and_saves_reusable_curves(
    spark, any_dir, tmp_path
):
    score_log = pd.read_parquet(table_path(any_dir, "scored_loans")).drop_duplicates(
        "score_id"
    )
    expected = []
    for _, model_scores in score_log[np.isfinite(score_log.raw_score)].groupby(
        "model_name"
    ):
        labelled = model_scores[model_scores.outcome.isin([0, 1])]
        values = (
            np.interp(model_scores.raw_score, *isotonic(labelled))
            if len(labelled)
            else [None] * len(model_scores)
        )
        expected += zip(model_scores.score_id, values)
    result = evaluation.recalibrate_scores(spark, any_dir, str(tmp_path / "curves"))
    assert result.columns[:-1] == ["score_id", "model_name", "loan_id", "raw_score"]
    assert_same_rows(result.select("score_id", calibration.CALIBRATED), expected)
    saved_curves = spark.read.parquet(str(tmp_path / "curves"))
    assert_same_rows(
        calibration.calibrate(result.drop(calibration.CALIBRATED), saved_curves), result
    )


def test_calibration_handles_empty_input(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert calibration.calibrate(
        empty_df, calibration.fit_calibration_curves(empty_df)
    ).isEmpty()
