"""Data quality checks that expose the silent effects of cleaning and encoding."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.functions.encoding import encode_indicator
from lendcart.operators.records import (
    Field,
    RecordSpec,
    drop_incomplete,
    invalid_numbers,
)


class InvalidNumberError(ValueError):
    """Raised when a numeric field contains a value that cannot be parsed."""


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Count missing values and empty strings per column in a single scan.

    ``n_sole_cause`` counts the rows in which only that column is missing.
    """
    is_missing, is_empty = [], []
    for position, (_, dtype) in enumerate(df.dtypes):
        col = f"_{position}"
        is_float = dtype in ("float", "double")
        is_missing.append(
            f"({col} IS NULL OR isnan({col}))" if is_float else f"{col} IS NULL"
        )
        is_empty.append(f"{col} = ''" if dtype == "string" else "false")
    renamed = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    counted = renamed.withColumn(
        "gaps", F.expr(" + ".join(f"int({expr})" for expr in is_missing))
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.expr(f"count_if({is_missing[position]}) AS n_missing"),
            F.expr(f"count_if({is_missing[position]} AND gaps = 1) AS n_sole_cause"),
            F.expr(f"count_if({is_empty[position]}) AS n_empty"),
        )
        for position, name in enumerate(df.columns)
    ]
    totals = counted.agg(
        F.array(*column_stats).alias("columns"),
        F.count("*").alias("n_rows"),
        F.expr("count_if(gaps > 0) AS n_dropped"),
    )
    return totals.select(F.inline("columns"), "n_rows", "n_dropped")


def category_audit(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each distinct raw value of the indicator fields with its row count and encoding.

    A ``near_miss`` is encoded as 0 but differs from the match string only in leading or trailing
    spaces or ASCII case.
    """
    matches = {df.columns[f.position]: f.match for f in fields if f.match is not None}
    value_counts = (
        df.unpivot([], list(matches), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
    )
    lookup = F.map_from_arrays(F.lit(list(matches)), F.lit(list(matches.values())))
    value = F.col("raw_value")
    match = lookup[F.col("column_name")]
    is_normalized_match = _ascii_lower(F.trim(value)) == _ascii_lower(match)
    return value_counts.withColumns(
        {
            "code": (value == match).cast("int"),
            "near_miss": is_normalized_match & (value != match),
        }
    )


def find_duplicate_ids(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Return duplicate IDs with their row count, distinct row count and a label conflict flag.

    Both steps are aggregations, so a heavily repeated placeholder ID does not cause skew.
    """
    id_col = df.columns[spec.id.position]
    label_col = df.columns[spec.label.position]
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    n_positive = F.col("copies") * encode_indicator(F.col(label_col), spec.label.match)
    id_counts = distinct_rows.groupBy(F.col(id_col).alias(spec.id.name)).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.sum(n_positive).alias("n_positive"),
    )
    has_label_conflict = F.expr("n_positive NOT IN (0, n_rows)")
    return id_counts.filter("n_rows > 1").withColumn(
        "on_both_lists", has_label_conflict
    )


def validate_numbers(
    submissions: DataFrame, spec: RecordSpec, strict: bool = False
) -> DataFrame:
    """Return the values in complete submissions that would fail strict encoding, with counts.

    With ``strict``, raise ``InvalidNumberError`` for the earliest invalid value instead.
    """
    invalid_df = invalid_numbers(
        drop_incomplete(submissions), spec, "submission_id"
    ).distinct()
    report = invalid_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n_submissions"),
        F.min("submission_id").alias("first_submission_id"),
    )
    if strict and (
        first := report.orderBy("first_submission_id", "column_name").first()
    ):
        raise InvalidNumberError(
            f"{first.column_name} is {first.raw_value!r} in submission {first.first_submission_id}."
        )
    return report


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
