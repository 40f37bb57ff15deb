"""Profile feature distributions and risk by segment for complete loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcart.loans import (
    AMOUNT_FEATURES,
    CATEGORY_FEATURES,
    FEATURES,
    LABEL,
    LOAN_SPEC,
    encode_loans,
    with_district,
)
from lendcart.operators import distributions, portfolio
from lendcart.operators.records import select_valid_records, check_records
from lendcart.sources.tables import read_table


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation, range and exact median by outcome."""
    return distributions.summarize(_load_loans(spark, data_dir), FEATURES, by=[LABEL])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the features and the outcome."""
    binary = [field.name for field in LOAN_SPEC.fields if field.match is not None]
    return distributions.correlations(
        _load_loans(spark, data_dir), [*FEATURES, LABEL], binary
    )


def risk_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of risky loan counts, rates and amounts over the four categorical features."""
    return portfolio.risk_cube(_load_loans(spark, data_dir), CATEGORY_FEATURES)


def district_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's monthly and rolling three-month risk rates by application date."""
    loans = _load_loans(spark, data_dir, "branch_id", "applied_on")
    loans_with_district = with_district(loans, read_table(spark, data_dir, "branches"))
    return portfolio.risk_trend(loans_with_district, "district", "applied_on")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) per bin and information value (IV) per feature."""
    loans = _load_loans(spark, data_dir)
    return distributions.information_value(loans, FEATURES, AMOUNT_FEATURES, LABEL)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI).

    Valid submissions are compared against the historical loans as the baseline.
    """
    intake = read_table(spark, data_dir, "loan_intake")
    valid = select_valid_records(
        check_records(intake, LOAN_SPEC, LOAN_SPEC.features), "submission_id"
    )
    submissions = valid.select("submission_id", *FEATURES).distinct()
    return distributions.population_stability(
        _load_loans(spark, data_dir), submissions, FEATURES, AMOUNT_FEATURES
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 32 equal-frequency bins for income and loan amount."""
    return distributions.approx_bin_edges(_load_loans(spark, data_dir), AMOUNT_FEATURES)


def _load_loans(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return encode_loans(read_table(spark, data_dir, "bank_risk"), *keep)
