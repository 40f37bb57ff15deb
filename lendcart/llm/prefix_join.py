"""Sort-merge range join between keys and their matching prefixes.

In byte order, keys sharing a prefix form an interval, and any two such intervals are either nested
or disjoint. Keys and interval endpoints are sorted together and processed with a sweep line: a
start pushes its prefix onto a stack, an end pops it, and a key reads the stack. Neither side is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcart.llm.expressions import evaluate_once
from lendcart.llm.frames import bounded_sample

PUSH, READ, POP = 1, 0, -1

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
MAX_KEY_SENTINEL = b"\xff"
SAMPLES_PER_RANGE = 20
MAX_RANGES = 10_000
BOUNDARY_BYTES = 128


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join ``(key, point)`` with ``(key, value)`` into ``(point, stack)``, one row per point.

    ``stack`` holds the values of all prefixes of the point's key, shortest first. Keys must be
    non-null strings, and unique within ``prefixes``. Both inputs are read twice.

    The sweep runs over equal-sized ranges, one per shuffle partition. A hot key is salted across
    several ranges, and each interval is replicated to every range it overlaps.
    """
    points = points.select(F.col("key").cast("binary"), "point")
    prefixes = prefixes.select(F.col("key").cast("binary"), "value")
    key = F.col("key")
    end_key = F.concat("key", F.lit(MAX_KEY_SENTINEL))
    partition_key = _range_partition_key(
        key, F.unhex(F.lpad(F.hex(F.xxhash64("point")), 16, "0"))
    )
    lower_bound = _range_partition_key(key, F.lit(b""))
    upper_bound = _range_partition_key(end_key, F.lit(9 * MAX_KEY_SENTINEL))
    boundaries = _sample_range_boundaries(
        points.select(partition_key).union(prefixes.select(lower_bound))
    )

    overlapping_ranges = F.sequence(
        _find_range_index(lower_bound, boundaries),
        _find_range_index(upper_bound, boundaries),
    )
    endpoint_events = prefixes.withColumn(
        "range", F.explode(overlapping_ranges)
    ).select(
        "range",
        "value",
        F.stack(F.lit(2), key, F.lit(PUSH), end_key, F.lit(POP)).alias("key", "step"),
    )
    read_events = points.withColumns(
        {"range": _find_range_index(partition_key, boundaries), "step": F.lit(READ)}
    )

    window = Window.partitionBy("range").orderBy("key", F.desc("step"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = F.sum("step").over(window).cast("int")
    max_height = (
        endpoint_events.select(height.alias("height")).agg(F.max("height")).first()[0]
        or 1
    )

    def get_stack_value(level: int) -> Column:
        is_push_at_level = (F.col("step") == PUSH) & (F.col("height") == level)
        return F.last(F.when(is_push_at_level, F.col("value")), ignorenulls=True).over(
            window
        )

    stack = F.slice(
        F.array(*map(get_stack_value, range(1, max_height + 1))), 1, F.col("height")
    )
    events = read_events.unionByName(
        endpoint_events, allowMissingColumns=True
    ).withColumn("height", height)
    return (
        events.withColumn("stack", stack)
        .filter(F.col("step") == READ)
        .select("point", "stack")
    )


def _range_partition_key(key: Column, salt: Column) -> Column:
    """Build a bounded-length binary key, non-decreasing in ``key``, used only to assign ranges."""
    return F.concat(F.rpad(key, BOUNDARY_BYTES, F.lit(b"\x00")), salt)


def _sample_range_boundaries(partition_keys: DataFrame) -> list[bytes]:
    n_ranges = min(
        int(partition_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGES,
    )
    sample = bounded_sample(
        partition_keys.toDF("position"), n_ranges * SAMPLES_PER_RANGE, "position"
    )
    sorted_keys = sorted(bytes(key) for (key,) in sample.collect())
    return sorted_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _find_range_index(partition_key: Column, boundaries: list[bytes]) -> Column:
    """Count the boundaries at or below ``partition_key`` using binary search."""
    literals = ", ".join(f"X'{boundary.hex()}'" for boundary in boundaries)
    boundary_array = F.expr(f"CAST(array({literals}) AS array<binary>)")
    strides = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def binary_search(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return index + F.when(
                F.get(boundary_array, index + stride - 1) <= value, stride
            ).otherwise(0)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    return evaluate_once(partition_key, binary_search)
