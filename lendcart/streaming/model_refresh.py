"""Keep a logistic regression model near its optimum as labeled applications arrive.

Refitting on the full history after every batch gets increasingly expensive, and one gradient step
per batch gives no optimality guarantee. Instead, this job tracks two running totals, each updated
from the current batch alone:

* the objective value of the published weights on all rows so far, and
* a lower bound on the optimal objective value: a single model cannot fit several batches better
  than a separate model for each batch does.

While the objective is within ``tolerance`` of the bound, the weights are provably near-optimal and
are retained. The history is only read for a refit when data drift pushes the gap beyond that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.functions.losses import log_loss
from lendcart.loans import FEATURES, LABEL, LOAN_SPEC
from lendcart.operators.models.classifiers import REG_PARAM
from lendcart.operators.models.newton import Moments, SegmentedTable, TrainingSpec
from lendcart.operators.models.scorecard import INTERCEPT, SCORECARD_SCHEMA, Scorecard
from lendcart.operators.records import select_valid_records, check_records
from lendcart.plans.bounded import collect_bounded, create_local_df
from lendcart.sources import schemas
from lendcart.sources.versioned import CompactedLog, VersionLog
from lendcart.streaming.base import StreamJob
from lendcart.streaming.deliveries import first_deliveries

MODEL_SCHEMA = f"""
    {SCORECARD_SCHEMA}, mean double, squares double, n_train bigint, n_positive bigint,
    total_loss double, total_floor double
"""


@dataclass(frozen=True)
class _Model:
    """Model weights with the moments, total loss and objective lower bound of the rows covered."""

    scorecard: Scorecard
    moments: Moments
    total_loss: float
    total_floor: float

    def is_within(self, tolerance: float) -> bool:
        objective = self.total_loss + self.moments.n_rows * _penalty(
            self.scorecard, self.moments
        )
        return objective <= (1 + tolerance) * self.total_floor


class ModelRefresh(StreamJob):
    """Save a model readable by ``Scorecard.load`` after each batch that contains training rows.
    Its objective over all valid, labeled submissions is within ``tolerance`` of the minimum.
    """

    feed_schema = schemas.LOAN_INTAKE

    def __init__(self, spark: SparkSession, folder: str, tolerance: float = 0.005):
        super().__init__(spark, folder)
        self._tolerance = tolerance
        self._rows = CompactedLog(spark, f"{folder}/training", LOAN_SPEC.schema)
        self._models = VersionLog(spark, f"{folder}/models", MODEL_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        checked_df = check_records(
            stream_df, LOAN_SPEC, required=(*LOAN_SPEC.features, LOAN_SPEC.label)
        )
        return first_deliveries(
            select_valid_records(checked_df, "submission_id"), "submission_id"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        train_df = self._rows.commit(batch_id, batch_df)
        previous = self._load(before=batch_id)
        model = _fit(train_df, start=previous)
        if model is None:
            return
        if previous:
            (loss,) = train_df.agg(
                F.sum(log_loss(previous.scorecard.margin(), F.col(LABEL)))
            ).first()
            model = _Model(
                previous.scorecard,
                previous.moments.merge(model.moments),
                previous.total_loss + loss,
                previous.total_floor + model.total_floor,
            )
            if not model.is_within(self._tolerance):
                model = _fit(self._rows.read(before=batch_id + 1), start=previous)
        self._save(batch_id, model)

    def result(self) -> DataFrame:
        return self._models.read_latest().select("term", "weight", "n_train")

    def model_path(self) -> str:
        """Return the path of the latest saved model."""
        return self._models.path_of(self._models.latest_version())

    def _save(self, batch_id: int, model: _Model) -> None:
        moments = model.moments
        terms = zip(
            (INTERCEPT, *FEATURES),
            model.scorecard.vector(FEATURES),
            (None, *moments.means),
            (None, *moments.squares),
        )
        totals = moments.n_rows, moments.n_positive, model.total_loss, model.total_floor
        model_df = create_local_df(
            self.spark, (term + totals for term in terms), MODEL_SCHEMA
        )
        self._models.commit(batch_id, model_df.coalesce(1))

    def _load(self, before: float = math.inf) -> _Model | None:
        terms = {
            row.term: row
            for row in collect_bounded(self._models.read_latest(before), "weights")
        }
        if not terms:
            return None
        intercept_row = terms[INTERCEPT]
        feature_rows = [terms[name] for name in FEATURES]
        means, squares = np.array([(row.mean, row.squares) for row in feature_rows]).T
        return _Model(
            Scorecard(
                {row.term: row.weight for row in feature_rows}, intercept_row.weight
            ),
            Moments(intercept_row.n_train, intercept_row.n_positive, means, squares),
            intercept_row.total_loss,
            intercept_row.total_floor,
        )


def _fit(train_df: DataFrame, start: _Model | None) -> _Model | None:
    """Fit the optimal model for ``train_df`` alone, or return ``None`` if it is empty."""
    table = SegmentedTable(train_df, FEATURES, LABEL, segment=LABEL)
    classes = list(table.segments)
    if not classes:
        return None
    fit = table.fit_one(TrainingSpec(classes, start=start and start.scorecard))
    moments = table.moments(classes)
    total_loss = moments.n_rows * (fit.objective - _penalty(fit.scorecard, moments))
    # Use n - 1, the sample variance's denominator, so that per-batch lower bounds are additive.
    return _Model(
        fit.scorecard, moments, total_loss, (moments.n_rows - 1) * fit.objective
    )


def _penalty(scorecard: Scorecard, moments: Moments) -> float:
    standardized = moments.std_devs * scorecard.vector(FEATURES)[1:]
    return REG_PARAM / 2 * float(standardized @ standardized)
