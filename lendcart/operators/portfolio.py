"""Risk aggregations over a portfolio of encoded loans. A loan is risky if its outcome is 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendcart.functions.dates import month_start


def risk_cube(loans: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a cube of risky loan counts, rates and amounts; ``all`` marks a rolled-up dimension.

    Loans are pre-aggregated at the finest grain, so the cube expands only those aggregates into
    each grouping set rather than every loan.
    """
    aggregated_df = loans.groupBy(*dimensions).agg(
        F.count("*").alias("n_loans"),
        F.expr("count_if(outcome = 0) AS n_risky"),
        F.expr("sum(if(outcome = 0, bigint(loan_amount), 0)) AS risky_amount"),
    )
    cube_df = aggregated_df.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("n_loans", "n_risky", "risky_amount"))
    )
    return cube_df.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("all")).alias(name)
            for name in dimensions
        ),
        "n_loans",
        "n_risky",
        F.expr("n_risky / n_loans AS risky_rate"),
        "risky_amount",
    )


def risk_trend(loans: DataFrame, group: str, date: str) -> DataFrame:
    """Return each group's risky rate per calendar month and over a trailing three-month window."""
    monthly_df = loans.groupBy(group, month_start(date)).agg(
        F.count("*").alias("n_loans"), F.expr("count_if(outcome = 0) AS n_risky")
    )
    month_index = F.expr("12 * year(month_start) + month(month_start)")
    window_3m = Window.partitionBy(group).orderBy(month_index).rangeBetween(-2, 0)
    return monthly_df.withColumns(
        {
            "risky_rate": F.expr("n_risky / n_loans"),
            "rate_3m": F.sum("n_risky").over(window_3m)
            / F.sum("n_loans").over(window_3m),
        }
    )
