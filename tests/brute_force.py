"""Brute-force reference implementations of the library's operators, in plain Python and NumPy."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd

from lendcart.queries import preparation_sql
from tests.support import connect_duckdb

FEATURES = [
    "gender",
    "married",
    "education",
    "applicant_income",
    "loan_amount",
    "credit_history",
]


def itemset_counts(baskets, max_size=99) -> Counter:
    """Count all non-empty itemsets of up to ``max_size`` items across the baskets."""
    return Counter(
        subset
        for basket in baskets
        for size in range(1, min(len(set(basket)), max_size) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )


def frequent(baskets, min_support, min_count=1, max_size=99) -> dict:
    threshold = max(min_support * len(baskets), min_count)
    return {
        s: n for s, n in itemset_counts(baskets, max_size).items() if n >= threshold
    }


def rules(baskets, min_support, min_confidence) -> dict:
    """Return association rule confidences, keyed by ``(antecedent, consequent)``."""
    counts = frequent(baskets, min_support)
    confidences = {
        (antecedent, consequent): n / counts[antecedent]
        for itemset, n in counts.items()
        for consequent in itemset
        if (antecedent := tuple(item for item in itemset if item != consequent))
    }
    return {
        rule: value for rule, value in confidences.items() if value >= min_confidence
    }


def load_loans(data_dir: str) -> pd.DataFrame:
    """Load complete, encoded loans with their split bucket and district using DuckDB."""
    query = f"""
        SELECT l.*, {preparation_sql.split_bucket_sql("loan_id")} AS bucket,
               coalesce(district, 'unknown') AS district
        FROM ({preparation_sql.LOANS}) l LEFT JOIN branches USING (branch_id)
    """
    return connect_duckdb(data_dir).sql(query).df()


def load_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    loans_df = load_loans(data_dir)
    return loans_df[loans_df.bucket < 9000], loans_df[loans_df.bucket >= 9000]


def usable_submissions(data_dir: str) -> pd.DataFrame:
    query = (
        f"SELECT * FROM ({preparation_sql.SUBMISSIONS}) WHERE has_features AND is_valid"
    )
    return connect_duckdb(data_dir).sql(query).df()


def latest_submissions(data_dir: str) -> pd.DataFrame:
    submissions_df = usable_submissions(data_dir).dropna(subset="loan_id")
    return (
        submissions_df.sort_values(["submitted_at", "submission_id"])
        .groupby("loan_id")
        .tail(1)
    )


def margins(weights: pd.Series, rows: pd.DataFrame) -> np.ndarray:
    return (
        rows[FEATURES].to_numpy(float) @ weights[FEATURES].to_numpy()
        + weights["intercept"]
    )


def probabilities(weights: pd.Series, rows: pd.DataFrame) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins(weights, rows)))


def log_loss(weights: pd.Series, rows: pd.DataFrame) -> float:
    return np.logaddexp(0, -_signs(rows) * margins(weights, rows)).mean()


def hinge_loss(weights: pd.Series, rows: pd.DataFrame) -> float:
    return np.maximum(0, 1 - _signs(rows) * margins(weights, rows)).mean()


def penalty(weights: pd.Series, rows: pd.DataFrame) -> float:
    return 0.005 * ((weights[FEATURES] * rows[FEATURES].astype(float).std()) ** 2).sum()


def accuracy(weights: pd.Series, rows: pd.DataFrame) -> float:
    return ((margins(weights, rows) > 0) == rows.outcome).mean()


def logistic_optimum(rows: pd.DataFrame, reg_param: float = 0.01) -> pd.Series:
    lr = 1 / (1 + reg_param)
    return _gradient_descent(
        rows, reg_param, lambda m: np.exp(-np.logaddexp(0, m)), lambda _: lr
    )


def svm_optimum(rows: pd.DataFrame) -> pd.Series:
    return _gradient_descent(
        rows, 0.01, lambda m: m < 1, lambda step: 0.5 * 0.997**step
    )


def _signs(rows: pd.DataFrame) -> np.ndarray:
    return 2 * rows.outcome.to_numpy(float) - 1


def _gradient_descent(rows, reg_param, neg_loss_derivative, lr_schedule) -> pd.Series:
    """Run gradient descent on standardized features and return weights on the original scale."""
    features = rows[FEATURES].to_numpy(float)
    std_devs = features.std(axis=0, ddof=1)
    std_devs[std_devs == 0] = np.inf
    design_matrix = np.c_[
        (features - features.mean(axis=0)) / std_devs, np.ones(len(rows))
    ]
    signed_matrix = design_matrix * _signs(rows)[:, None]
    weights = np.zeros(7)
    for step in range(3000):
        gradient = -(
            neg_loss_derivative(signed_matrix @ weights) @ signed_matrix
        ) / len(rows)
        weights -= lr_schedule(step) * (gradient + reg_param * np.r_[weights[:6], 0])
    coefficients = weights[:6] / std_devs
    intercept = weights[6] - coefficients @ features.mean(axis=0)
    return pd.Series([*coefficients, intercept], [*FEATURES, "intercept"])
