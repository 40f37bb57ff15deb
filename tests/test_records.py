"""Tests for cleaning, encoding, validating and splitting loan records."""

import math

import pytest
from pyspark.errors import PySparkException

from lendcart.loans import LOAN_SPEC, encode_loans
from lendcart.operators.quality import InvalidNumberError, validate_numbers
from lendcart.operators.records import (
    select_valid_records,
    check_records,
    drop_incomplete,
    select_rejected_rows,
)
from lendcart.operators.splits import split_train_test
from lendcart.plans.bounded import create_local_df
from lendcart.queries import preparation
from tests.support import collect_sorted_rows

# A synthetic loan applicant.
BASE_RECORD = {
    "id": "LP1",
    "gender": "Male",
    "married": "Yes",
    "unused_3": "x",
    "education": "Graduate",
    "unused_5": "x",
    "income": "5000",
    "unused_7": 0.0,
    "amount": "120",
    "unused_9": "x",
    "history": "1",
    "unused_11": "x",
    "decision": "Y",
    "submission_id": 1,
}
SPARK_TYPES = {str: "string", float: "double", int: "bigint"}


def table(spark, *overrides):
    schema = ", ".join(
        f"{name} {SPARK_TYPES[type(value)]}" for name, value in BASE_RECORD.items()
    )
    return create_local_df(
        spark, [(BASE_RECORD | override).values() for override in overrides], schema
    )


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({}, (1, 1, 1, 5000.0, 120.0, 1, 1)),
        (
            {"gender": "Female", "history": "0", "decision": "N"},
            (0, 1, 1, 5000.0, 120.0, 0, 0),
        ),
        ({"education": "Not Graduate"}, (1, 1, 0, 5000.0, 120.0, 1, 1)),
        (
            {"gender": "male", "married": "", "decision": "y"},
            (0, 0, 1, 5000.0, 120.0, 1, 0),
        ),
        ({"income": "1e3", "history": " -7 "}, (1, 1, 1, 1000.0, 120.0, -7, 1)),
        ({"unused_3": "NaN", "unused_7": math.inf}, (1, 1, 1, 5000.0, 120.0, 1, 1)),
    ],
)
def test_encoding(spark, change, expected):
    assert collect_sorted_rows(encode_loans(table(spark, change))) == [
        ("LP1", *expected)
    ]


def test_missing_value_in_unused_column_drops_row(spark):
    df = table(spark, {"unused_3": None}, {"unused_7": math.nan})
    assert encode_loans(df).count() == 0
    assert drop_incomplete(df, subset=["income"]).count() == 2


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"amount": ""}, "loan_amount is not"),
        ({"history": "1.0"}, "credit_history is not"),
    ],
)
def test_encoding_raises_on_invalid_number(spark, change, message):
    with pytest.raises(PySparkException, match=message):
        encode_loans(table(spark, change)).collect()


def test_columns_are_selected_by_position_not_name(spark):
    df = table(spark, {"married": "No"})
    renamed_df = df.toDF("a.b", "married", "gender", *(f"`{i} " for i in range(11)))
    assert collect_sorted_rows(encode_loans(renamed_df)) == collect_sorted_rows(
        encode_loans(df)
    )


def test_encoding_raises_on_too_few_columns(spark):
    with pytest.raises(ValueError, match="too few"):
        encode_loans(spark.range(1))


def test_check_records_flags_invalid_rows_without_raising(spark):
    df = table(
        spark,
        {"id": "fine"},
        {"id": "undecided", "decision": None},
        {"id": "garbled", "income": "5k"},
        {"id": "both", "income": "5k", "gender": None},
    )
    checked_df = check_records(df, LOAN_SPEC, required=LOAN_SPEC.features)
    outcomes_df = select_valid_records(checked_df).select("loan_id", "outcome")
    assert collect_sorted_rows(outcomes_df) == [("fine", 1), ("undecided", None)]
    assert collect_sorted_rows(
        select_rejected_rows(checked_df).select("id", "income", "status")
    ) == [
        ("both", "5k", "incomplete"),
        ("garbled", "5k", "bad_number"),
    ]
    assert select_valid_records(check_records(df, LOAN_SPEC)).count() == 1


def test_strict_validation_error_reports_column_and_value(spark):
    assert validate_numbers(table(spark, {}), LOAN_SPEC, strict=True).isEmpty()
    with pytest.raises(
        InvalidNumberError, match="loan_amount is '4,200' in submission 2"
    ):
        validate_numbers(
            table(spark, {}, {"amount": "4,200", "submission_id": 2}), LOAN_SPEC, True
        )


def test_keyed_split_is_independent_of_partitioning(spark):
    train_df, test_df = split_train_test(spark.range(2000), key="id")
    _, repartitioned_test_df = split_train_test(
        spark.range(2000).repartition(5), key="id"
    )
    assert collect_sorted_rows(test_df) == collect_sorted_rows(repartitioned_test_df)
    assert collect_sorted_rows(train_df.union(test_df)) == collect_sorted_rows(
        spark.range(2000)
    )


def test_random_splits_are_disjoint_complete_and_stable_across_reads(spark):
    train_df, test_df = split_train_test(
        spark.range(2000).repartition(5), weights=(3, 1)
    )
    assert collect_sorted_rows(test_df) == collect_sorted_rows(test_df)
    assert collect_sorted_rows(train_df.union(test_df)) == collect_sorted_rows(
        spark.range(2000)
    )
    assert 400 < test_df.count() < 600


def test_random_split_holds_out_ten_percent_of_each_class(spark, any_dir):
    split_df = preparation.split_random(spark, any_dir)
    loans_df = preparation.encode_records(spark, any_dir)
    assert collect_sorted_rows(split_df.drop("side")) == collect_sorted_rows(
        loans_df.select("loan_id", "outcome")
    )
    for _, group in split_df.toPandas().groupby("outcome"):
        assert abs((group.side == "test").sum() - len(group) / 10) < 1.5 * math.sqrt(
            len(group)
        )
