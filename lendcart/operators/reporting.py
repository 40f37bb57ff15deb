"""Reports and metrics for the scored output of a classification job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the two ID lists, and the category labels used in class counts.
RISKY_LIST, NOT_RISKY_LIST = "risky", "notRisky"
RISKY, NOT_RISKY = "Risky", "Not risky"


def risk_list(value: Column, risky_value: int) -> Column:
    """Map a class value to its risk list name, or to null if the value is not 0 or 1."""
    return F.when(value == risky_value, RISKY_LIST).when(
        value == 1 - risky_value, NOT_RISKY_LIST
    )


def ids_by_class(
    df: DataFrame, value: int | str, by: str = "outcome", id_col: str = "loan_id"
) -> DataFrame:
    """Return the IDs in one class, without sorting or deduplicating."""
    return df.filter(F.col(by) == value).select(id_col)


def class_counts(
    df: DataFrame,
    risky_value: int,
    by: str | Sequence[str] = "outcome",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count risky and non-risky rows per group for each ``by`` column, including zero counts.

    Lenders differ on which label means risky, so ``risky_value`` has no default.
    """
    if risky_value not in (0, 1):
        raise ValueError(f"risky_value must be 0 or 1, not {risky_value!r}.")
    counts = [
        F.struct(
            F.lit(class_col).alias("basis"),
            F.lit(category).alias("category"),
            F.count_if(F.col(class_col) == value).alias("n"),
        )
        for class_col in ([by] if isinstance(by, str) else by)
        for category, value in ((RISKY, risky_value), (NOT_RISKY, 1 - risky_value))
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*counts).alias("counts"))
        .select(*keys, F.inline("counts"))
    )


def has_label_and_prediction(
    label: str = "outcome", prediction: str = "prediction"
) -> Column:
    """Return whether the label and the prediction are both valid classes (0 or 1)."""
    return F.col(label).isin(0, 1) & F.col(prediction).isin(0, 1)


def accuracy(
    scored_df: DataFrame,
    label: str = "outcome",
    prediction: str = "prediction",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return accuracy over rows with a valid label and prediction, along with the row counts.

    Accuracy is null if there are no such rows.
    """
    is_valid = has_label_and_prediction(label, prediction)
    counts = scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_scores"),
        F.count_if(is_valid).alias("n_judged"),
        F.count_if(is_valid & (F.col(label) == F.col(prediction))).alias("n_correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_judged"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` for deterministic output."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
