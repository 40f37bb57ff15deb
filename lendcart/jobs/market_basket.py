"""Mine frequent itemsets and association rules from basket files and format a text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcart.operators.mining.baskets import require_distinct_items, split_baskets
from lendcart.operators.mining.itemsets import format_itemsets, frequent_itemsets
from lendcart.operators.mining.rules import derive_rules, format_rules
from lendcart.sources.text import scan_lines


def basket_report(
    lines_df: DataFrame,
    min_support: float = 0.5,
    min_confidence: float = 0.5,
    style: str = "tab",
    strict: bool = False,
    col: str = "value",
) -> DataFrame:
    """Return itemsets then rules, with columns ``kind``, ``line``, ``freq`` and ``confidence``.

    Duplicate items within a line are counted once, or fail the job if ``strict`` is set.
    """
    baskets_df = split_baskets(lines_df, col)
    if strict:
        baskets_df = require_distinct_items(baskets_df)
    itemsets = frequent_itemsets(baskets_df, min_support)
    itemset_lines_df = format_itemsets(itemsets).selectExpr(
        "'itemset' AS kind", "line", "freq"
    )
    rule_lines_df = format_rules(
        derive_rules(itemsets, min_confidence), style
    ).selectExpr("'rule' AS kind", "line", "freq", "confidence")
    return itemset_lines_df.unionByName(
        rule_lines_df, allowMissingColumns=True
    ).orderBy("kind", "line")


def run_market_basket(
    spark: SparkSession,
    path: str,
    min_support: float = 0.5,
    min_confidence: float = 0.5,
    style: str = "tab",
    strict: bool = False,
) -> DataFrame:
    """Run ``basket_report`` on text files with one basket per line, including blank lines."""
    return basket_report(
        scan_lines(spark, path), min_support, min_confidence, style, strict
    )
