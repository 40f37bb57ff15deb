"""Frequent itemsets and the views built directly on them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.functions.dates import month_start
from lendcart.functions.items import format_itemset_line, format_itemset
from lendcart.operators.mining.counting import count_itemsets
from lendcart.operators.mining.tally import build_complete_tally
from lendcart.plans.bounded import collect_bounded
from lendcart.plans.reuse import materialize

# Number of standard deviations covered by the error bound on an estimated support.
ESTIMATE_MARGIN = 6.0


def min_support_count(min_support: float, n_baskets: int) -> int:
    """Return the minimum basket count for an itemset to be frequent.

    Subject to floating-point rounding: 0.07 * 100 is slightly above 7, so it rounds up to 8.
    """
    if not 0 <= min_support <= 1:
        raise ValueError(f"Support must be from 0 to 1, not {min_support}.")
    return max(math.ceil(min_support * n_baskets), 1)


def frequent_itemsets(
    baskets: DataFrame, min_support: float = 0.5, max_size: float = math.inf
) -> DataFrame:
    """Return every non-empty itemset that meets ``min_support``, as ``items, freq, support``.

    The result is exact and computed eagerly. Empty baskets count toward the total and null
    baskets do not; an item counts once per basket and must not be null. The baskets are usually
    scanned three times, so materialize them first if they are expensive to compute.
    """
    baskets = baskets.select("items").filter("items IS NOT NULL")
    n_baskets = baskets.count()
    min_count = min_support_count(min_support, n_baskets)
    return build_complete_tally(baskets, n_baskets, min_count, max_size).frequent(
        min_count
    )


def estimate_itemsets(
    baskets: DataFrame, min_support: float, relative_error: float = 0.1, seed: int = 7
) -> DataFrame:
    """Return ``items`` and ``support`` of the frequent itemsets in a uniform sample of baskets.

    The sample size depends on the error bound, not the table size: it is large enough to estimate
    supports near the threshold within ``relative_error`` with very high probability.
    """
    if not (0 < relative_error < 1 and min_support > 0):
        raise ValueError("The relative error and the support must lie between 0 and 1.")
    sample_size = (ESTIMATE_MARGIN / relative_error) ** 2 / (
        min_support * (1 - relative_error)
    )
    fraction = sample_size / max(baskets.count(), sample_size)
    sample = materialize(baskets.select("items").filter(F.rand(seed) < fraction))
    return frequent_itemsets(sample, min_support).select("items", "support")


def leave_one_out_splits(itemsets: DataFrame) -> DataFrame:
    """Return every split of an itemset into one ``item`` and a non-empty ``rest``."""
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "item", F.explode("items")
    )
    return exploded.withColumn("rest", F.array_remove("items", F.col("item")))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the closed frequent itemsets: those with no superset of equal count.

    ``is_maximal`` flags those with no frequent superset. Support is anti-monotone, so only
    supersets with one more item need to be checked.
    """
    supersets = leave_one_out_splits(itemsets).groupBy(F.col("rest").alias("items"))
    joined = itemsets.join(
        supersets.agg(F.max("freq").alias("superset_freq")), "items", "left"
    )
    closed = joined.filter("superset_freq IS NULL OR superset_freq < freq")
    return closed.select(
        *itemsets.columns, F.isnull("superset_freq").alias("is_maximal")
    )


def monthly_support(baskets: DataFrame, time_col: str, min_support: float) -> DataFrame:
    """Compute each frequent itemset's support in every month with baskets, and its ``growth``
    over the previous calendar month. Baskets with a null timestamp are excluded."""
    dated_baskets = baskets.filter(F.col(time_col).isNotNull()).select(
        "items", month_start(time_col)
    )
    month_counts = dict(
        collect_bounded(dated_baskets.groupBy("month_start").count(), "months")
    )
    n_baskets = sum(month_counts.values())
    min_count = min_support_count(min_support, n_baskets)
    frequent = build_complete_tally(dated_baskets, n_baskets, min_count).frequent(
        min_count
    )
    monthly_freqs = (
        count_itemsets(dated_baskets, frequent, by="month_start")
        .groupBy("items")
        .agg(F.expr("map_from_entries(collect_list((month_start, freq))) AS by_month"))
    )
    month_counts_map = F.map_from_arrays(
        F.lit(list(month_counts)).cast("array<date>"),
        F.lit(list(month_counts.values())).cast("array<bigint>"),
    )
    itemset_months = monthly_freqs.withColumn("sizes", month_counts_map).selectExpr(
        "*", "explode(sizes) AS (month_start, n_baskets)"
    )
    freq = F.expr("coalesce(by_month[month_start], 0)")
    support = freq / F.col("n_baskets")
    prev_support = F.expr(
        "by_month[add_months(month_start, -1)] / sizes[add_months(month_start, -1)]"
    )
    return itemset_months.select(
        "items",
        "month_start",
        "n_baskets",
        freq.alias("freq"),
        support.alias("support"),
        (support / prev_support).alias("growth"),
    )


def with_itemset_text(itemsets: DataFrame) -> DataFrame:
    """Add each itemset's space-separated text as ``itemset`` and its size as ``n_items``."""
    return itemsets.withColumns(
        {"itemset": format_itemset("items"), "n_items": F.size("items")}
    )


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Add the report ``line`` of each itemset."""
    return itemsets.withColumn("line", format_itemset_line("items", "freq"))
