"""Encode and score submitted applications, whose fields are raw user-entered strings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.jobs.risk_lists import write_risk_lists
from lendcart.loans import (
    FEATURES,
    ID,
    LABEL,
    LOAN_SPEC,
    SUBMISSION_ORDER,
    encode_loans,
)
from lendcart.operators.models.classifiers import fit_scorecard
from lendcart.operators.models.scorecard import Scorecard
from lendcart.operators.ordering import latest_per_key
from lendcart.operators.records import (
    select_valid_records,
    check_records,
    select_rejected_rows,
)
from lendcart.operators.reporting import risk_list
from lendcart.plans.parallel import run_concurrently
from lendcart.plans.reuse import cached, materialize, store


def encode_applications(intake_df: DataFrame, out_dir: str) -> DataFrame:
    """Write complete, valid submissions to ``records`` and the rest to ``quarantine``.

    Returns one row per submission with its ``status``, plus its typed fields if that is ``ok``.
    """
    validated_df = check_records(intake_df, LOAN_SPEC)
    valid_df, quarantined_df = run_concurrently(
        intake_df.sparkSession,
        [
            partial(
                store,
                select_valid_records(validated_df, "submission_id").distinct(),
                f"{out_dir}/records",
            ),
            partial(
                store,
                select_rejected_rows(validated_df).distinct(),
                f"{out_dir}/quarantine",
            ),
        ],
    )
    return quarantined_df.select("submission_id", "status", ID).unionByName(
        valid_df.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def train_scorecard(decided_df: DataFrame) -> Scorecard:
    """Train the production logistic regression model on all complete rows of a loan table."""
    with cached(encode_loans(decided_df).drop(ID)) as loans_df:
        return fit_scorecard(loans_df, FEATURES, LABEL)


def score_applications(
    intake_df: DataFrame, probability: Column, out_dir: str
) -> DataFrame:
    """Score each loan's latest valid submission with a model's ``probability`` of outcome 1.

    Writes the predicted ``risky`` and ``notRisky`` lists. Submissions with a missing id, a missing
    feature or an invalid number are written to ``quarantine``.
    """
    validated_df = _validate_for_scoring(intake_df)
    probabilities_df = _get_latest_valid_submissions(validated_df).select(
        ID, "submission_id", probability.alias("probability")
    )
    risk_list_col = risk_list((F.col("probability") > 0.5).cast("int"), risky_value=0)
    scored_df, _ = run_concurrently(
        intake_df.sparkSession,
        [
            partial(
                materialize, probabilities_df.withColumn("risk_list", risk_list_col)
            ),
            partial(
                store,
                select_rejected_rows(validated_df).distinct(),
                f"{out_dir}/quarantine",
            ),
        ],
    )
    write_risk_lists(scored_df, out_dir, single_file=False)
    return scored_df


def compute_counteroffers(intake_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """For each loan predicted risky, compute the largest integer amount that scores as not risky.

    ``offered_amount`` is null if no positive amount below the requested amount qualifies.
    """
    risky_df = _get_latest_valid_submissions(_validate_for_scoring(intake_df)).filter(
        scorecard.probability() <= 0.5
    )
    cost_per_unit = F.lit(-scorecard.weights["loan_amount"])
    break_even = F.col("loan_amount") + F.try_divide(scorecard.margin(), cost_per_unit)
    offer = F.when((cost_per_unit > 0) & (break_even > 1), F.ceil(break_even) - 1)
    return risky_df.select(
        ID,
        "submission_id",
        scorecard.probability().alias("probability"),
        F.col("loan_amount").alias("requested_amount"),
        offer.alias("offered_amount"),
    )


def _validate_for_scoring(intake_df: DataFrame) -> DataFrame:
    return check_records(
        intake_df, LOAN_SPEC, required=(LOAN_SPEC.id, *LOAN_SPEC.features)
    )


def _get_latest_valid_submissions(validated_df: DataFrame) -> DataFrame:
    return latest_per_key(
        select_valid_records(validated_df, *SUBMISSION_ORDER), [ID], SUBMISSION_ORDER
    )
