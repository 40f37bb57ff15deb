"""Mine class association rules that predict a binary label from a few columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.mining.itemsets import min_support_count
from lendcart.plans.bounded import collect_bounded
from lendcart.plans.reuse import materialize

# Placeholder for a column's infrequent values. Conditions always contain "=", so it cannot collide.
RARE = "rare"


def mine_class_rules(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Mine rules from ``column=value`` conditions, at most one per column, to a 0/1 label.

    A row satisfies exactly one condition per non-null column, so a cube counts every combination
    of conditions. Identical rows are pre-aggregated and infrequent values collapsed into ``RARE``,
    which keeps the cube's input small even for high-cardinality columns.
    """
    conditions = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")).alias(name)
        for name in columns
    ]
    sum_exprs = F.sum("n").alias("n"), F.sum("n_positive").alias("n_positive")
    counts = materialize(
        df.groupBy(*conditions).agg(
            F.count("*").alias("n"), F.sum(label_col).alias("n_positive")
        )
    )
    n_rows, n_positive = (total or 0 for total in counts.agg(*sum_exprs).first())
    min_count = min_support_count(min_support, n_rows)

    exploded = counts.select(F.explode(F.array(*columns)).alias("condition"), "n")
    frequent = (
        exploded.groupBy("condition").agg(sum_exprs[0]).filter(F.col("n") >= min_count)
    )
    frequent_conditions = [
        row.condition for row in collect_bounded(frequent, "frequent conditions")
    ]
    collapse_exprs = {
        name: F.when(F.col(name).isin(frequent_conditions), F.col(name)).otherwise(RARE)
        for name in columns
    }
    collapsed = counts.withColumns(collapse_exprs).groupBy(*columns).agg(*sum_exprs)

    antecedents = (
        collapsed.cube(*columns)
        .agg(*sum_exprs)
        .withColumn("met", F.array_compact(F.array(*columns)))
    )
    rules = antecedents.filter(
        (F.size("met") > 0) & ~F.array_contains("met", RARE)
    ).selectExpr(
        "met", "n", "stack(2, 1, n_positive, 0, n - n_positive) AS (class, freq)"
    )
    confidence = F.expr("freq / n")
    n_class = F.when(F.col("class") == 1, n_positive).otherwise(n_rows - n_positive)
    return rules.filter(
        (F.col("freq") >= min_count) & (confidence >= min_confidence)
    ).select(
        F.array_join("met", ", ").alias("antecedent"),
        F.col("class").alias(label_col),
        F.size("met").alias("n_conditions"),
        "freq",
        confidence.alias("confidence"),
        (confidence / (n_class / max(n_rows, 1))).alias("lift"),
    )
