"""Clean raw rows and encode them as typed records for the classifiers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.functions.encoding import encode_indicator
from lendcart.functions.names import quoted
from lendcart.functions.numbers import cast_strict, parse_number

# Source types that can always be cast to each target type, so string validation can be skipped.
SAFE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint"},
}


@dataclass(frozen=True)
class Field:
    """An output column, read from the input by position.

    If ``match`` is set, the output is an indicator: 1 for an exact match and 0 otherwise. If not,
    the input is cast to ``dtype``, which is ``string``, ``double`` or ``int``.
    """

    name: str
    position: int
    dtype: str = "int"
    match: str | None = None

    @property
    def is_number(self) -> bool:
        return self.match is None and self.dtype != "string"


@dataclass(frozen=True)
class RecordSpec:
    """The ID, feature and label fields of a classification table."""

    id: Field
    features: tuple[Field, ...]
    label: Field

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.id, *self.features, self.label)

    @property
    def feature_names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.features)

    @property
    def schema(self) -> str:
        return ", ".join(f"{quoted(field.name)} {field.dtype}" for field in self.fields)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or numeric NaN in any ``subset`` column (all columns by default)."""
    required_cols = df.columns if subset is None else subset
    return df.na.drop(how="any", subset=[quoted(name) for name in required_cols])


def select_positions(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select columns by position and rename them, ignoring their original names."""
    renamed = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    if max(positions.values()) >= len(df.columns):
        raise ValueError(
            f"The table has {len(df.columns)} columns, too few for {positions}."
        )
    return renamed.select(*(f"_{position}" for position in positions.values())).toDF(
        *positions
    )


def encode_records(
    df: DataFrame, spec: RecordSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode every row according to ``spec``, passing ``keep_cols`` through unchanged.

    Nulls are preserved. An unparseable number fails the job.
    """
    positions = {field.name: field.position for field in spec.fields}
    raw_df = select_positions(
        df, positions | {name: df.columns.index(name) for name in keep_cols}
    )
    dtypes = dict(raw_df.dtypes)
    encoded = [
        _encode(raw_df[f.name], dtypes[f.name], f, strict=True) for f in spec.fields
    ]
    return raw_df.select(*encoded, *keep_cols)


def check_records(
    df: DataFrame, spec: RecordSpec, required: Sequence[Field] | None = None
) -> DataFrame:
    """Validate rows without raising: add a ``status`` and, if ``ok``, an encoded ``record`` struct.

    The status is ``incomplete`` if a required field (by default any column) is null, or else
    ``bad_number`` if a numeric field cannot be parsed.
    """
    positions = (
        range(len(df.columns)) if required is None else [f.position for f in required]
    )
    encoded = {
        f: _encode(df[f.position], df.dtypes[f.position][1], f, False)
        for f in spec.fields
    }
    status = (
        F.when(_any_null(df[position] for position in positions), "incomplete")
        .when(_any_null(encoded[f] for f in spec.fields if f.is_number), "bad_number")
        .otherwise("ok")
    )
    record = F.when(F.col("status") == "ok", F.struct(*encoded.values()))
    return df.withColumn("status", status).withColumn("record", record)


def select_valid_records(checked_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the encoded fields of the rows that passed ``check_records``."""
    return checked_df.filter(F.col("status") == "ok").select(*keep_cols, "record.*")


def select_rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed ``check_records``, with their raw values and status."""
    return checked_df.filter(F.col("status") != "ok").drop("record")


def invalid_numbers(df: DataFrame, spec: RecordSpec, id_col: str) -> DataFrame:
    """Return ``(id_col, column_name, raw_value)`` for each number that fails strict encoding."""
    invalid_values = [
        F.when(parse_number(df[f.position], f.dtype).isNull(), df[f.position])
        .cast("string")
        .alias(f.name)
        for f in spec.fields
        if f.is_number
    ]
    long_df = df.select(id_col, *invalid_values).unpivot(
        id_col, None, "column_name", "raw_value"
    )
    return long_df.filter(F.col("raw_value").isNotNull())


def _encode(value: Column, source_type: str, field: Field, strict: bool) -> Column:
    if field.match is not None:
        encoded = F.when(value.isNotNull(), encode_indicator(value, field.match))
    elif not field.is_number or source_type in SAFE_SOURCE_TYPES[field.dtype]:
        encoded = value.cast(field.dtype)
    elif strict:
        encoded = cast_strict(value, field.dtype, field.name)
    else:
        encoded = parse_number(value, field.dtype)
    return encoded.alias(field.name)


def _any_null(columns: Iterable[Column]) -> Column:
    return reduce(operator.or_, (column.isNull() for column in columns), F.lit(False))
