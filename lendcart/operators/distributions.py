"""Exact order statistics of numeric features: medians, deciles, ranks and what is built on them.

Everything starts from how often each value occurs. That table is small for a feature with few
values, and ``with_running_totals`` spreads it over the cluster for a feature with many.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcart.functions.names import quoted
from lendcart.functions.stability import stability_term
from lendcart.operators.ordering import with_running_totals
from lendcart.plans.bounded import collect_bounded, create_local_df
from lendcart.plans.reuse import store


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), **amounts: Column
) -> DataFrame:
    """Aggregate the rows per ``feature``, ``by`` group and non-null ``value``, with running totals.

    Each keyword names an aggregate over the other columns and ``value``; the default is ``n``,
    the number of rows. An amount ``a`` comes with ``a_before`` (at lower values) and ``a_total``.
    """
    amounts = amounts or {"n": F.count("*")}
    others = [name for name in df.columns if name not in features]
    doubles = df.withColumns({name: F.col(name).cast("double") for name in features})
    counts = (
        doubles.unpivot(others, list(features), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature", *by, "value")
        .agg(*(amount.alias(name) for name, amount in amounts.items()))
    )
    return with_running_totals(counts, ["feature", *by], ["value"], list(amounts))


def summarize(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count, mean, sample standard deviation, range and exact median of each feature."""
    counts = value_counts(df, features, by, n=F.count("*"), mass=F.sum("value"))
    lower = _value_at("(n_total + 1) DIV 2")
    upper = _value_at("n_total DIV 2 + 1")
    squares = F.expr("sum(n * pow(value - mass_total / n_total, 2))")
    return counts.groupBy("feature", *by).agg(
        F.sum("n").alias("n_rows"),
        F.expr("sum(mass) / sum(n) AS mean"),
        F.sqrt(F.try_divide(squares, F.sum("n") - 1)).alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (lower / 2 + upper / 2).alias("median"),
    )


def fill_with_medians(
    df: DataFrame, known: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace nulls with the feature's lower median in ``known`` (0 if it has no values there),
    and add ``n_filled``. Pass only training rows as ``known``, so that nothing leaks.
    """
    medians = _lower_medians(value_counts(known, features), features)
    n_filled = sum(F.col(name).isNull().cast("int") for name in features)
    return df.withColumn("n_filled", n_filled).fillna(medians)


def with_centered_ranks(
    df: DataFrame, counts: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_rank``, a value's mean rank less that of all rows, from ``value_counts``.

    Each feature's ranks are stored apart. One with few values, which would be hot keys in a
    shuffle, is thus broadcast on its own size, however many values the others have.
    """
    for name in features:
        own = counts.filter(F.col("feature") == name)
        ranks = own.selectExpr("value", "n_before + (n - n_total) / 2").toDF(
            name, f"{name}_rank"
        )
        df = df.join(store(ranks.hint("rebalance")), name)
    return df


def correlations(
    df: DataFrame, columns: Sequence[str], binary: Sequence[str] = ()
) -> DataFrame:
    """Pearson and Spearman correlation of each two columns; null where one is constant.

    Ranks are exact, tied values sharing their mean rank. A ``binary`` column is not ranked, as
    its ranks are a linear function of its values. The columns must not hold nulls.
    """
    ranked = [name for name in columns if name not in binary]
    counts = store(value_counts(df, ranked))
    medians = _lower_medians(counts, columns)
    # Values and ranks are centered, so that plain sums of products lose no precision.
    centered = with_centered_ranks(df, counts, ranked).withColumns(
        {name: F.col(name) - medians[name] for name in columns}
    )
    ranks = [name if name in binary else f"{name}_rank" for name in columns]
    sums = centered.agg(_product_sums(columns), _product_sums(ranks)).first()
    pearson, spearman = map(_correlation_matrix, sums)
    pairs = combinations(enumerate(columns), 2)
    return create_local_df(
        df.sparkSession,
        ((a, b, pearson[i][j], spearman[i][j]) for (i, a), (j, b) in pairs),
        "column_a string, column_b string, pearson double, spearman double",
    )


def binned_counts(
    df: DataFrame, features: Sequence[str], continuous: Sequence[str], **counted: Column
) -> DataFrame:
    """The ``value_counts`` per ``bin``, each with its ``_total``.

    A bin is the value itself or, for a ``continuous`` feature, the number of decile edges
    strictly below it. The deciles are those of the first count. Edge k lies below a value
    exactly if at least k tenths of the rows do, so the edges themselves are never needed.
    """
    base = next(iter(counted))
    decile = F.expr(f"least(10 * {base}_before DIV greatest({base}_total, 1), 9)")
    bin_number = F.when(F.col("feature").isin(*continuous), decile).otherwise(
        F.col("value")
    )
    totals = [f"{name}_total" for name in counted]
    return (
        value_counts(df, features, **counted)
        .groupBy("feature", bin_number.cast("int").alias("bin"), *totals)
        .agg(*(F.sum(name).alias(name) for name in counted))
    )


def information_value(
    df: DataFrame, features: Sequence[str], continuous: Sequence[str], label: str
) -> DataFrame:
    """Each bin's weight of evidence, with half a row added to both classes, and each feature's
    information value. Both are null if the table lacks a class."""
    bins = binned_counts(
        df,
        features,
        continuous,
        n=F.count("*"),
        n_positive=F.count_if(F.col(label) == 1),
        n_negative=F.count_if(F.col(label) == 0),
    )
    woe = F.expr("""ln(try_divide(n_positive + 0.5D, n_positive_total)
              / try_divide(n_negative + 0.5D, n_negative_total))""")
    positive, negative = (
        F.try_divide(n, f"{n}_total") for n in ("n_positive", "n_negative")
    )
    return bins.select(
        "feature",
        "bin",
        "n_positive",
        "n_negative",
        woe.alias("woe"),
        F.sum((positive - negative) * woe)
        .over(Window.partitionBy("feature"))
        .alias("feature_iv"),
    )


def population_stability(
    base: DataFrame, new: DataFrame, features: Sequence[str], continuous: Sequence[str]
) -> DataFrame:
    """Each feature's stability index on bins taken from ``base``; null if a side is empty."""
    both = base.select(*features, F.lit(False).alias("is_new")).unionByName(
        new.select(*features, F.lit(True).alias("is_new"))
    )
    n_base = F.expr("count_if(NOT is_new)")
    n_new = F.count_if("is_new")
    bins = binned_counts(both, features, continuous, n_base=n_base, n_new=n_new)
    shares = [F.try_divide(side, f"{side}_total") for side in ("n_base", "n_new")]
    totals = bins.groupBy("feature").agg(
        F.sum("n_base").alias("n_base"),
        F.sum("n_new").alias("n_new"),
        F.sum(stability_term(*shares)).alias("psi"),
    )
    return totals.withColumn("psi", F.expr("if(n_base > 0 AND n_new > 0, psi, NULL)"))


def approx_bin_edges(
    df: DataFrame, features: Sequence[str], n_bins: int = 32, rank_error: float = 0.0001
) -> DataFrame:
    """Edges of about equally full bins, from one mergeable quantile sketch per feature."""
    shares = [k / n_bins for k in range(1, n_bins)]
    accuracy = int(1 / rank_error)
    sketches = [
        F.percentile_approx(F.col(name).cast("double"), shares, accuracy).alias(name)
        for name in features
    ]
    edges = (
        df.agg(F.count("*").alias("n_rows"), *sketches)
        .unpivot("n_rows", None, "feature", "edges")
        .select("feature", F.posexplode("edges"), "n_rows")
    )
    return edges.selectExpr("feature", "pos + 1 AS k", "col AS edge", "n_rows")


def _value_at(position: str) -> Column:
    """Aggregate ``value_counts`` to the value at a 1-based position in ascending order."""
    return F.expr(f"max(if(n_before < {position}, value, NULL))")


def _lower_medians(counts: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """From ungrouped ``value_counts``, with 0 for a feature that has no values there."""
    middle = counts.groupBy("feature").agg(_value_at("(n_total + 1) DIV 2"))
    return dict.fromkeys(features, 0.0) | dict(collect_bounded(middle, "features"))


def _product_sums(columns: Iterable[str]) -> Column:
    """Aggregate to the matrix of summed products of the constant 1 and the columns, row by row."""
    terms = ["1D", *map(quoted, columns)]
    # Spelled alike, the two halves of the matrix are computed once.
    sums = (f"sum({min(x, y)} * {max(x, y)})" for x in terms for y in terms)
    return F.expr(f"array({', '.join(sums)})")


def _correlation_matrix(
    product_sums: Sequence[float | None],
) -> list[list[float | None]]:
    sums = np.array(product_sums, dtype=float).reshape(
        math.isqrt(len(product_sums)), -1
    )
    means = sums / sums[0, 0]
    covariances = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    spreads = np.ma.masked_equal(np.sqrt(np.nan_to_num(covariances.diagonal())), 0)
    return (covariances / np.ma.outer(spreads, spreads)).tolist()
