"""A linear SVM that is guaranteed to be within a tolerance of its optimum.

Spark's ``LinearSVC`` follows the gradient of the hinge loss and can stall where the loss is not
differentiable. When many duplicate rows lie on the margin, it stops a few percent short of the
optimum, regardless of the iteration limit. This module minimizes a smoothed hinge loss exactly and
reduces the smoothing width until the duality gap shows that the true objective is within tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.functions.losses import sigmoid
from lendcart.operators.models.classifiers import REG_PARAM
from lendcart.operators.models.newton import SegmentedTable, TrainingSpec
from lendcart.operators.models.scorecard import Scorecard

INITIAL_HINGE_WIDTH = 0.5
WIDTH_SHRINK_FACTOR = 4


def fit_converged_svm(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    reg_param: float = REG_PARAM,
    tolerance: float = 0.002,
) -> Scorecard:
    """Fit a linear SVM to within a relative ``tolerance`` of the minimum regularized hinge loss.

    The objective matches ``classifiers.fit_linear_svm``. Cache ``train``, as every pass reads it.
    """
    table = SegmentedTable(train, features, label, segment=label)
    if not table.segments:
        raise ValueError("There are no rows to train on.")
    scorecard, width = None, INITIAL_HINGE_WIDTH
    while True:
        result = table.fit_one(
            TrainingSpec(list(table.segments), reg_param, scorecard, hinge_width=width)
        )
        scorecard = result.scorecard
        # The derivatives of the smoothed loss are feasible dual variables, which give the gap.
        distance = F.abs(1 + (1 - 2 * F.col(label)) * scorecard.margin())
        (duality_gap,) = train.agg(F.avg(distance * sigmoid(-distance / width))).first()
        if duality_gap <= tolerance * result.objective:
            return scorecard
        width /= WIDTH_SHRINK_FACTOR
