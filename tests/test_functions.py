"""Edge-case tests for column expressions. The malformed strings are synthetic test data."""

import hashlib
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendcart.functions.encoding import encode_indicator, hash_bucket
from lendcart.functions.items import (
    distinct_items,
    format_itemset_line,
    format_rule_line,
    split_line,
)
from lendcart.functions.losses import hinge_loss, log_loss, sigmoid
from lendcart.functions.numbers import cast_strict, parse_number
from lendcart.plans.bounded import create_local_df


def apply(spark, column_fn, values, dtype="string"):
    """Apply a column function to ``values`` and return a dict mapping each input to its output."""
    df = create_local_df(spark, [(value,) for value in values], f"x {dtype}")
    return dict(df.select("x", column_fn(F.col("x"))).collect())


def test_parse_double_accepts_only_finite_decimal_literals(spark):
    valid = {
        "1e3": 1000.0,
        "+4200": 4200.0,
        " 007 ": 7.0,
        "5.": 5.0,
        "-.5": -0.5,
        "1350E-1": 135.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "5d",
        "NaN",
        "inf",
        "1e999",
        "4,200",
        "４２",
        "\t5",
        "5\n",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(spark, lambda x: parse_number(x, "double"), expected) == expected


def test_parse_int_accepts_only_32_bit_integer_literals(spark):
    valid = {"+1": 1, " 01 ": 1, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    expected = valid | dict.fromkeys(["1.0", "1.", "1e0", "2147483648", "", "true"])
    assert apply(spark, lambda x: parse_number(x, "int"), expected) == expected


def test_long_malformed_number_is_rejected_without_backtracking(spark):
    text = "1" * 500_000 + "x"
    assert apply(spark, lambda x: parse_number(x, "double"), [text]) == {text: None}


def test_strict_cast_preserves_nulls_and_reports_invalid_value(spark):
    assert apply(spark, lambda x: cast_strict(x, "int"), ["4", None]) == {
        "4": 4,
        None: None,
    }
    with pytest.raises(PySparkException, match="history is not a valid int: '1.7'"):
        apply(spark, lambda x: cast_strict(x, "int", "history"), [1.7], "double")


def test_indicator_requires_exact_match(spark):
    expected = {"Male": 1} | dict.fromkeys(["male", "Male ", "Ｍale", "", None], 0)
    assert apply(spark, lambda x: encode_indicator(x, "Male"), expected) == expected


def test_hash_bucket_is_reproducible_outside_spark(spark):
    keys = ["", "L1", " L1", "L-Ø"]
    digests = {key: hashlib.md5(f"42:{key}".encode()).hexdigest() for key in keys}
    expected = {key: int(digest[:8], 16) % 10_000 for key, digest in digests.items()}
    assert apply(spark, lambda x: hash_bucket(x, 42), keys) == expected


def test_split_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a b  ": ["a", "b"],
        " a b": ["", "a", "b"],
        "a   b": ["a", "", "", "b"],
        "a a": ["a", "a"],
        "": [""],
        "  ": [],
        "a\tb\N{NBSP}c\t": ["a\tb\N{NBSP}c\t"],
    }
    assert apply(spark, split_line, expected) == expected


def test_distinct_items_drops_empty_tokens_and_duplicates(spark):
    expected = {" b  a b ": ["b", "a"], "": [], " ": []}
    assert apply(spark, distinct_items, expected) == expected


def test_report_lines_list_items_in_code_point_order(spark):
    lines_df = spark.range(1).select(
        format_itemset_line(F.lit(["🍵", "ｔ", "a", "Z"]), F.lit(4)),
        format_rule_line(F.lit(["b", "a"]), F.lit("c"), F.lit(2 / 3), "tab"),
        format_rule_line(F.lit(["b", "a"]), F.lit("c"), F.lit(1.0), "arrow"),
    )
    assert lines_df.first() == (
        "[Z, a, ｔ, 🍵]\t4",
        "[a, b]\t[c]\t0.67",
        "[a, b] => [c] \t 1.00 ",
    )
    with pytest.raises(ValueError, match="Unknown rule style"):
        format_rule_line("a", "b", "c", "fancy")


def test_rule_confidence_rounds_half_up(spark):
    expected = {n / 200: f"{(n + 1) / 200:.2f}" for n in range(1, 200, 2)}
    lines = apply(
        spark,
        lambda x: format_rule_line(F.lit(["a"]), F.lit("b"), x, "tab"),
        expected,
        "double",
    )
    assert {value: line.split("\t")[2] for value, line in lines.items()} == expected


def test_losses_are_numerically_stable_at_extreme_margins(spark):
    margins = [-1000.0, 0.0, 1000.0, math.inf]
    assert list(apply(spark, sigmoid, margins, "double").values()) == [0, 0.5, 1, 1]
    log_losses = apply(spark, lambda x: log_loss(x, F.lit(1)), margins, "double")
    assert list(log_losses.values()) == pytest.approx([1000, math.log(2), 0, 0])
    hinge_losses = apply(spark, lambda x: hinge_loss(x, F.lit(1)), margins, "double")
    assert list(hinge_losses.values()) == [1001, 1, 0, 0]
