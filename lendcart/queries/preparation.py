"""Clean, encode, split and audit the loan tables."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.functions import encoding, numbers
from lendcart.jobs.applications import encode_applications
from lendcart.jobs.training_table import TrainingTable
from lendcart.loans import FEATURES, ID, LABEL, LOAN_SPEC, encode_loans, prepare_loans
from lendcart.operators import quality, records, reporting
from lendcart.operators.models import classifiers
from lendcart.operators.splits import assign_splits
from lendcart.plans.workspace import new_work_folder
from lendcart.sources import tables
from lendcart.sources.tables import read_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw loan table from the catalog by database and table name."""
    with tables.in_catalog(spark, data_dir, "bank_risk") as (table, database):
        return tables.scan_table(spark, table, database)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loans with a null or NaN in any catalog table column, including unused columns."""
    return records.drop_incomplete(scan_table(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 encoded loans, sorted by all columns for a deterministic result."""
    loans = encode_records(spark, data_dir)
    return reporting.preview(loans, order_by=loans.columns)


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw model columns by position and rename them to their field names."""
    positions = {field.name: field.position for field in LOAN_SPEC.fields}
    return records.select_positions(read_table(spark, data_dir, "bank_risk"), positions)


def encode_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each loan's categorical features and label as 0 or 1, mapping nulls to 0."""
    categorical = [field for field in LOAN_SPEC.fields if field.match is not None]
    codes = [
        encoding.encode_indicator(F.col(f.name), f.match).alias(f.name)
        for f in categorical
    ]
    return select_positions(spark, data_dir).select(ID, *codes)


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each loan's numeric features from their string form, failing on invalid numbers."""
    numeric = [field for field in LOAN_SPEC.fields if field.is_number]
    values = [
        numbers.cast_strict(F.col(f.name), f.dtype, f.name).alias(f.name)
        for f in numeric
    ]
    return select_positions(spark, data_dir).select(ID, *values)


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete loans as the typed records used by all classifiers."""
    return encode_loans(read_table(spark, data_dir, "bank_risk"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete loan's feature vector and expand it into one column per feature."""
    vectors = classifiers.assemble_features(encode_records(spark, data_dir), FEATURES)
    arrays = vectors.select(ID, vector_to_array(F.col("features")).alias("slots"))
    return arrays.select(
        ID, *(F.col("slots")[i].alias(name) for i, name in enumerate(FEATURES))
    )


def encode_text_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each submission's status, plus its typed record if it is complete and valid."""
    intake = read_table(spark, data_dir, "loan_intake")
    return encode_applications(
        intake, out_dir or new_work_folder(spark, "applications")
    )


def validate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed numeric strings in the intake table that would fail strict encoding."""
    return quality.validate_numbers(
        read_table(spark, data_dir, "loan_intake"), LOAN_SPEC
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete loans to a deterministic 90/10 train/test split keyed on loan ID."""
    return prepare_loans(read_table(spark, data_dir, "bank_risk")).select(
        ID, "bucket", "side"
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete loans to a row-level random 90/10 train/test split."""
    return assign_splits(encode_records(spark, data_dir).select(ID, LABEL))


def training_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert labeled intake applications into the stored training table and return the result."""
    table = TrainingTable(spark, out_dir or new_work_folder(spark, "training-table"))
    table.initialize(read_table(spark, data_dir, "bank_risk"))
    table.merge(read_table(spark, data_dir, "loan_intake"))
    return table.read()


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the loans that would be dropped because of missing values."""
    return quality.missing_value_profile(read_table(spark, data_dir, "bank_risk"))


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw category and label values of complete loans with their encodings."""
    complete = records.drop_incomplete(read_table(spark, data_dir, "bank_risk"))
    return quality.category_audit(complete, LOAN_SPEC.fields)


def repeated_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan IDs that would repeat within a risk list or appear on both lists."""
    complete = records.drop_incomplete(read_table(spark, data_dir, "bank_risk"))
    return quality.find_duplicate_ids(complete, LOAN_SPEC)
