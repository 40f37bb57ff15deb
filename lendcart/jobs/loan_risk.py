"""Train a classifier on a catalog table of loans, score the holdout and write the risk lists."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.jobs.risk_lists import fail_if_lists_exist, write_risk_lists
from lendcart.loans import FEATURES, ID, LABEL, encode_loans
from lendcart.operators.models import classifiers
from lendcart.operators.records import drop_incomplete
from lendcart.operators.reporting import accuracy, class_counts, preview, risk_list
from lendcart.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_WEIGHTS,
    assign_splits,
    sides,
)
from lendcart.plans.parallel import run_concurrently
from lendcart.plans.reuse import cached, materialize
from lendcart.sources.tables import scan_table


@dataclass(frozen=True)
class Preset:
    """A classifier and its job settings. Override fields with ``dataclasses.replace``.

    ``list_by`` is the column used for the risk lists and class counts. It defaults to the true
    ``outcome``, so they describe the holdout set; use ``prediction`` for the model's output.
    Loans are split by the hash of ``split_key``, or randomly per row if it is ``None``.
    With ``raw_outputs`` the scored rows keep their feature vectors and raw predictions.
    """

    fit: Callable[..., PipelineModel]
    risky_value: int
    overwrite: bool
    list_by: str = LABEL
    single_file: bool = True
    shows_input: bool = False
    split_key: str | None = ID
    split_weights: tuple[float, float] = DEFAULT_WEIGHTS
    split_seed: int = DEFAULT_SEED
    raw_outputs: bool = False


LOGISTIC = Preset(classifiers.fit_logistic, risky_value=0, overwrite=True)
SVM = Preset(classifiers.fit_linear_svm, risky_value=1, overwrite=False)
FOREST = Preset(
    classifiers.fit_random_forest, risky_value=1, overwrite=False, shows_input=True
)

PRESETS = {"logistic": LOGISTIC, "svm": SVM, "forest": FOREST}


@dataclass(frozen=True)
class LoanRiskReport:
    """Results of a loan-risk run. ``str()`` renders a human-readable report."""

    model: PipelineModel
    train: DataFrame
    scored: DataFrame
    accuracy: float | None
    counts: Mapping[str, int]
    previews: Mapping[str, pd.DataFrame]

    def __str__(self) -> str:
        tables = [
            f"{title}:\n{preview_pdf.to_string(index=False, max_colwidth=24)}\n"
            for title, preview_pdf in self.previews.items()
        ]
        metrics = {
            "Accuracy": "null" if self.accuracy is None else self.accuracy,
            **self.counts,
        }
        return "\n".join(
            [*tables, *(f"{name} = {value}" for name, value in metrics.items())]
        )


def run_loan_risk(
    spark: SparkSession,
    table: str,
    out_dir: str,
    preset: Preset = LOGISTIC,
    database: str | None = "default",
) -> LoanRiskReport:
    """Run ``assess_loans`` on a catalog table."""
    return assess_loans(scan_table(spark, table, database), out_dir, preset)


def assess_loans(
    raw_df: DataFrame, out_dir: str, preset: Preset = LOGISTIC
) -> LoanRiskReport:
    """Clean, encode and split the loans, train, then evaluate the holdout and write its risk lists.

    The table is read once; training and scoring use its cached, encoded columns. The scored
    holdout is checkpointed to keep the lists, metrics and returned rows consistent.
    """
    spark = raw_df.sparkSession
    if not preset.overwrite:
        fail_if_lists_exist(spark, [out_dir])
    split_args = preset.split_weights, preset.split_seed, preset.split_key
    with cached(
        assign_splits(encode_loans(raw_df), *split_args).drop("bucket")
    ) as loans_df:
        train_df, test_df = (split_df.drop("side") for split_df in sides(loans_df))
        model = preset.fit(train_df, FEATURES, LABEL)
        predictions_df = classifiers.score(model, test_df, preset.raw_outputs)
        risk_list_col = risk_list(F.col(preset.list_by), preset.risky_value)
        scored_df = materialize(predictions_df.withColumn("risk_list", risk_list_col))

    preview_sources = (
        {"Cleaned rows": drop_incomplete(raw_df)} if preset.shows_input else {}
    )
    preview_sources["Scored rows"] = scored_df
    _, accuracy_row, counts, *preview_pdfs = run_concurrently(
        spark,
        [
            partial(
                write_risk_lists,
                scored_df,
                out_dir,
                preset.overwrite,
                preset.single_file,
            ),
            accuracy(scored_df).first,
            class_counts(scored_df, preset.risky_value, preset.list_by)
            .drop("basis")
            .collect,
            *(preview(df).toPandas for df in preview_sources.values()),
        ],
    )
    previews = dict(zip(preview_sources, preview_pdfs))
    return LoanRiskReport(
        model, train_df, scored_df, accuracy_row.accuracy, dict(counts), previews
    )
