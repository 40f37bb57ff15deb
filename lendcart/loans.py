"""The loan table schema and the transformations shared by all loan jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.records import (
    Field,
    RecordSpec,
    drop_incomplete,
    encode_records,
)
from lendcart.operators.splits import assign_splits

# Column positions in the loan table and the string values that are encoded as 1.
LOAN_SPEC = RecordSpec(
    id=Field("loan_id", 0, "string"),
    features=(
        Field("gender", 1, match="Male"),
        Field("married", 2, match="Yes"),
        Field("education", 4, match="Graduate"),
        Field("applicant_income", 6, "double"),
        Field("loan_amount", 8, "double"),
        Field("credit_history", 10, "int"),
    ),
    label=Field("outcome", 12, match="Y"),
)

ID = LOAN_SPEC.id.name
FEATURES = LOAN_SPEC.feature_names
LABEL = LOAN_SPEC.label.name
AMOUNT_FEATURES = tuple(f.name for f in LOAN_SPEC.features if f.dtype == "double")
CATEGORY_FEATURES = tuple(name for name in FEATURES if name not in AMOUNT_FEATURES)

# Later submissions of a loan replace earlier ones; the id breaks ties within a second.
SUBMISSION_ORDER = ("submitted_at", "submission_id")


def encode_loans(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop incomplete loan rows and encode the rest as typed records, followed by ``extra_cols``."""
    return encode_records(drop_incomplete(raw), LOAN_SPEC, extra_cols)


def prepare_loans(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode loans and add ``bucket`` and ``side`` for the standard 90/10 split by loan id."""
    return assign_splits(encode_loans(raw, *extra_cols), key=ID)


def with_district(loans: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the district of each row's branch, defaulting to ``unknown``."""
    joined = loans.join(branches.select("branch_id", "district"), "branch_id", "left")
    return joined.withColumn("district", F.coalesce("district", F.lit("unknown")))
