"""Codes that depend on one value only, so they are the same on every run and cluster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BUCKETS = 10_000


def encode_indicator(value: Column, match: str) -> Column:
    """1 where the value's text is exactly ``match``; 0 for anything else, null included."""
    return value.cast("string").eqNullSafe(match).cast("int")


def hash_bucket(key: Column, seed: int) -> Column:
    """A number from 0 to 9999 taken from the MD5 of ``seed:key``, which any tool can repeat."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % N_BUCKETS).cast(
        "int"
    )
