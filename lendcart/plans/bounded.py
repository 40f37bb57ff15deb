"""Transfer small tables between Spark and the driver, with row limits on collection."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendcart.plans.reuse import store

MAX_COLLECT_ROWS = 100_000

# Rows are assigned to slices randomly, so target this fraction of the limit to allow for variance.
SLICE_FILL_FACTOR = 0.8


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Return all rows as an Arrow table, or ``None`` if there are more than ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def map_slices(
    df: DataFrame, max_rows: int, func: Callable[[int, pa.Table], DataFrame]
) -> list[DataFrame]:
    """Collect ``df`` in one or more slices and call ``func(index, table)`` on each.

    Each slice has at most ``max_rows`` rows. Every result except the last is written to storage
    before the next slice is collected, so the driver holds one slice at a time regardless of the
    size of ``df``.
    """
    pending, results = [df], []
    while pending:
        slice_df = pending.pop()
        if (table := collect_if_small(slice_df, max_rows)) is not None:
            result = func(len(results), table)
            results.append(store(result) if pending else result)
        else:
            slice_df = store(slice_df.withColumn("_draw", F.rand()))
            n_slices = math.ceil(slice_df.count() / max_rows / SLICE_FILL_FACTOR)
            slice_id = F.floor(F.col("_draw") * n_slices)
            pending += [
                slice_df.where(slice_id == i).drop("_draw") for i in range(n_slices)
            ]
    return results


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small control table, such as a job's months or models.

    Raises ``ValueError`` instead of truncating if there are more than ``max_rows`` rows.
    """
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
