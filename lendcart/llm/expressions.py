"""Column expressions shared by the operators that run without Python UDFs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendcart.functions.names import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def valid_utf8_or_empty(name: str) -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(name))


def row_key(id_col: str, text_col: str) -> Column:
    """Return a 16-byte digest of a row's id and text, deterministic across scans and retries."""
    id_json = F.to_json(F.array(column(id_col).cast("string")))
    return text_digest(F.concat(id_json, text_or_empty(text_col)))


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_regex_char_class(characters: str) -> str:
    """Escape each character for a regex class. Java matches these far faster than ranges."""
    return "".join(f"\\x{ord(character):02X}" for character in characters)


def get_elements(values: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` elements from index ``start``, with null for out-of-bounds indices.

    Inside a lambda ``slice`` copies the whole array, which is quadratic over a long text.
    """
    return [
        F.get(values, start + offset if offset else start) for offset in range(count)
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, in ``n log n`` steps for any length."""
    n_passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    strides = F.transform(indices(n_passes), lambda power: F.pow(2, power).cast("int"))

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return F.aggregate(strides, values, scan_step)
