"""Ranks, running totals and top-k rows for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcart.plans.reuse import materialize


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """For each amount column, add ``<amount>_before`` (the sum over the group's preceding rows)
    and ``<amount>_total`` (the sum over the whole group).

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly regardless of group boundaries. Running sums are computed within each partition and
    offset by the subtotals of the preceding partitions. Keys must be non-null, and ``order_by``
    must be unique within each group.
    """
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    ranged_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_range")
    offsets = (
        ranged_df.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *keys,
            "_range",
            *(
                _sum_before(name, offset_window).alias(f"{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + _sum_before(name, window)
        for name in amounts
    }
    return (
        ranged_df.join(offsets, [*keys, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values."""
    newest_first = [F.desc(name) for name in order_by]
    return top_per_group(df, keys, newest_first, 1, "_age").drop("_age")


def _sum_before(col_name: str, window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col_name).over(running_window) - F.col(col_name)
