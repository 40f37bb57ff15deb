"""Link and loss functions for linear classifiers with labels 0 and 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute log loss (natural log) in a form that avoids overflow for extreme margins."""
    neg_signed_margin = (1 - 2 * label) * margin
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )


def hinge_loss(margin: Column, label: Column) -> Column:
    """Compute hinge loss, ``max(0, 1 - y * margin)``, where ``y`` is the label as -1 or 1."""
    return F.greatest(1 + (1 - 2 * label) * margin, F.lit(0.0))
