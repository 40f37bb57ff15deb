"""Strict parsing of user-entered numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: ASCII digits with an optional sign and surrounding spaces; doubles may also have
# a decimal point and an exponent. Spark's built-in cast is more lenient, e.g. it accepts "5d".
NUMBER_PATTERNS = {
    "double": r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
    "int": r"\A *+[+-]?[0-9]++ *+\z",
}


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def parse_number(value: Column, dtype: str) -> Column:
    """Parse a value's string form as a finite ``double`` or 32-bit ``int``, or null if invalid."""
    text = value.cast("string")
    number = text.try_cast(dtype)
    is_valid = text.rlike(NUMBER_PATTERNS[dtype])
    return F.when(
        is_valid & is_finite(number) if dtype == "double" else is_valid, number
    )


def cast_strict(value: Column, dtype: str, name: str = "value") -> Column:
    """Like ``parse_number``, but fail the job on invalid input, reporting the column and value.

    Parsing the string form means that 1.7 is rejected as an ``int`` instead of truncated to 1.
    """
    message = F.format_string(
        "%s is not a valid %s: '%s'", F.lit(name), F.lit(dtype), value
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(parse_number(value, dtype), F.raise_error(message)),
    )
