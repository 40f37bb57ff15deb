"""Market basket analysis queries.

The report and the basic itemset and rule queries parse lines without cleaning, so an extra space
produces the item ``''``. The downstream analyses ignore empty tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.functions.dates import month_start
from lendcart.functions.encoding import encode_indicator
from lendcart.functions.items import format_itemset
from lendcart.jobs.basket_files import export_receipts, validate_basket_lines
from lendcart.jobs.itemset_tracking import MonthlyItemsets
from lendcart.jobs.market_basket import basket_report
from lendcart.loans import LABEL, LOAN_SPEC
from lendcart.operators.mining import (
    affinity,
    baskets,
    hierarchy,
    itemsets,
    rules,
    suggestions,
    top,
)
from lendcart.operators.mining.class_rules import mine_class_rules
from lendcart.operators.mining.itemsets import with_itemset_text
from lendcart.operators.mining.per_group import itemsets_per_group
from lendcart.operators.mining.sequences import frequent_sequences
from lendcart.operators.records import drop_incomplete
from lendcart.operators.splits import split_train_test
from lendcart.plans.parallel import repartition_if_small
from lendcart.plans.reuse import materialize
from lendcart.plans.workspace import new_work_folder
from lendcart.sources.tables import read_table

APPLICANT_ATTRIBUTES = (
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    "credit_history",
    "property_area",
)


def market_basket_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tab-separated basket report at 50% support and 50% confidence."""
    return basket_report(_read_basket_lines(spark, data_dir), col="line")


def market_basket_arrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basket report at 50% support and 50% confidence, with arrow-style rules."""
    return basket_report(_read_basket_lines(spark, data_dir), style="arrow", col="line")


def market_basket_confident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tab-separated basket report at 50% support and 80% confidence."""
    return basket_report(
        _read_basket_lines(spark, data_dir), min_confidence=0.8, col="line"
    )


def split_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into items and their positions, using the report's tokenization."""
    exploded_items = F.posexplode("items").alias("item_position", "item")
    return _read_raw_baskets(spark, data_dir).select("line_id", exploded_items)


def validate_baskets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return lines with duplicate items, which are invalid for strict mining."""
    out_dir = out_dir or new_work_folder(spark, "screened-baskets")
    return validate_basket_lines(_read_basket_lines(spark, data_dir), out_dir)


def scans_to_basket_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one basket line per receipt, net of voids, to text files and return the lines."""
    scans_df = read_table(spark, data_dir, "basket_scans")
    return export_receipts(scans_df, out_dir or new_work_folder(spark, "receipts"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets with at least 1% support."""
    itemsets_df = itemsets.frequent_itemsets(_read_raw_baskets(spark, data_dir), 0.01)
    return with_itemset_text(itemsets_df).select("itemset", "n_items", "freq")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules at 1% support and 50% confidence, including support and lift."""
    rules_df = rules.association_rules(_read_raw_baskets(spark, data_dir), 0.01, 0.5)
    return rules_df.withColumn("antecedent", format_itemset("antecedent"))


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine productive rules at 1% support and 50% confidence.

    A rule is productive if its confidence exceeds that of every more general rule by at least 0.05.
    """
    itemsets_df = itemsets.frequent_itemsets(_read_clean_baskets(spark, data_dir), 0.01)
    rules_df = rules.productive_rules(
        itemsets_df, min_confidence=0.5, min_improvement=0.05
    )
    return rules_df.withColumn("antecedent", format_itemset("antecedent"))


def format_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each itemset with at least 5% support as a report line."""
    itemsets_df = itemsets.frequent_itemsets(_read_raw_baskets(spark, data_dir), 0.05)
    return itemsets.format_itemsets(itemsets_df).select("line")


def format_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each rule at 5% support and 45% confidence in both tab and arrow styles."""
    rules_df = rules.association_rules(_read_raw_baskets(spark, data_dir), 0.05, 0.45)
    tab_lines_df = rules.format_rules(rules_df, "tab").withColumnRenamed(
        "line", "tab_line"
    )
    return rules.format_rules(tab_lines_df, "arrow").selectExpr(
        "tab_line", "line AS arrow_line"
    )


def order_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules between product types ordered together, at 5% support and 45% confidence."""
    line_items_df = read_table(spark, data_dir, "lineitem")
    parts_df = read_table(spark, data_dir, "part")
    joined_df = line_items_df.join(parts_df, F.col("l_partkey") == F.col("p_partkey"))
    baskets_df = baskets.group_into_baskets(
        joined_df, "l_orderkey", "p_type", assortment=parts_df
    )
    rules_df = rules.association_rules(
        materialize(baskets_df.select("items")), 0.05, 0.45
    )
    return rules_df.withColumn("antecedent", format_itemset("antecedent", ", ")).drop(
        "support"
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed itemsets at 1% support and flag the maximal ones."""
    closed_df = itemsets.closed_itemsets(
        itemsets.frequent_itemsets(_read_clean_baskets(spark, data_dir), 0.01)
    )
    return with_itemset_text(closed_df).select(
        "itemset", "n_items", "freq", "is_maximal"
    )


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent itemsets of each size from 2 to 4."""
    return top.top_itemsets(
        _read_clean_baskets(spark, data_dir), sizes=(2, 3, 4), k=100
    )


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top five co-purchased items by lift, with at least five shared baskets."""
    return affinity.top_items_by_lift(
        _read_repartitioned_baskets(spark, data_dir), "line_id"
    )


def item_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items with strong co-purchase affinity into bundle candidates."""
    return affinity.affinity_groups(
        _read_repartitioned_baskets(spark, data_dir), "line_id"
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three new items per basket using rules at 2% support and 50% confidence."""
    baskets_df = _read_clean_baskets(spark, data_dir)
    return suggestions.suggest_items(
        baskets_df, rules.association_rules(baskets_df, 0.02, 0.5), "line_id"
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out hit rates on holdout baskets for rules and a best-seller baseline."""
    train_df, holdout_df = split_train_test(
        _read_clean_baskets(spark, data_dir), key="line_id"
    )
    return suggestions.hit_rates(
        itemsets.frequent_itemsets(train_df, 0.02), holdout_df, "line_id", 0.5
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on 90% of the baskets and measure their confidence on the 10% holdout."""
    train_df, holdout_df = split_train_test(
        _read_clean_baskets(spark, data_dir), key="line_id"
    )
    evaluated_df = rules.check_rules(train_df, holdout_df, 0.02, 0.5)
    return evaluated_df.withColumn("antecedent", format_itemset("antecedent"))


def itemsets_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets per store, requiring 5% support and at least 20 baskets."""
    itemsets_df = itemsets_per_group(
        _read_clean_baskets(spark, data_dir), "store_id", "line_id", 0.05, min_count=20
    )
    columns = "store_id", "itemset", "n_items", "freq", "n_baskets", "support"
    return with_itemset_text(itemsets_df).select(*columns)


def itemset_monthly_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly support and growth for itemsets with at least 2% overall support."""
    monthly_df = itemsets.monthly_support(
        _read_clean_baskets(spark, data_dir), "sold_at", 0.02
    )
    return monthly_df.withColumn("items", format_itemset("items")).withColumnRenamed(
        "items", "itemset"
    )


def itemsets_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new months into a stored table and return its log of new, kept and dropped itemsets."""
    table = MonthlyItemsets(
        spark, out_dir or new_work_folder(spark, "monthly-itemsets")
    )
    table.merge_new_months(
        _read_clean_baskets(spark, data_dir).select("items", month_start("sold_at"))
    )
    return table.change_log()


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequences of up to four items bought across visits by at least 10% of loyalty cards."""
    sequences_df = frequent_sequences(
        _read_clean_baskets(spark, data_dir), "card_id", "sold_at", 0.1, max_items=4
    )
    return sequences_df.select(
        F.array_join(
            F.transform("pattern", lambda items: format_itemset(items)), "  "
        ).alias("text"),
        F.size("pattern").alias("n_visits"),
        F.size(F.flatten("pattern")).alias("n_items"),
        "freq",
        "support",
    ).withColumnRenamed("text", "pattern")


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise rules across the product hierarchy at 2% support and 50% confidence.

    The hierarchy covers products, shelves, aisles and departments.
    """
    hierarchy_df = read_table(spark, data_dir, "product_tree")
    rules_df = hierarchy.category_rules(
        _read_repartitioned_baskets(spark, data_dir), "line_id", hierarchy_df, 0.02, 0.5
    )
    return rules_df.drop("support")


def loan_outcome_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from applicant attributes to loan outcome at 1% support and 50% confidence."""
    loans_df = drop_incomplete(read_table(spark, data_dir, "bank_risk"))
    outcome = encode_indicator(
        loans_df[LOAN_SPEC.label.position], LOAN_SPEC.label.match
    )
    return mine_class_rules(
        loans_df.withColumn(LABEL, outcome), APPLICANT_ATTRIBUTES, LABEL, 0.01, 0.5
    )


def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, relative_error: float = 0.1
) -> DataFrame:
    """Estimate frequent itemsets at about 2% support from a sample sized by ``relative_error``."""
    itemsets_df = itemsets.estimate_itemsets(
        _read_clean_baskets(spark, data_dir), 0.02, relative_error
    )
    return with_itemset_text(itemsets_df).select("itemset", "n_items", "support")


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's basket count and approximate distinct count of loyalty cards."""
    reach_df = affinity.item_reach(
        _read_repartitioned_baskets(spark, data_dir), "card_id"
    )
    return reach_df.withColumnRenamed("n_shoppers", "n_cards")


def approx_similar_items(
    spark: SparkSession, data_dir: str, miss_rate: float = 0.001
) -> DataFrame:
    """Find item pairs that share at least half of their baskets, with no minimum support."""
    baskets_df = _read_repartitioned_baskets(spark, data_dir)
    return affinity.find_similar_items(baskets_df, "line_id", miss_rate=miss_rate)


def _read_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def _read_raw_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.split_baskets(_read_basket_lines(spark, data_dir), "line")


def _read_clean_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.clean_baskets(_read_basket_lines(spark, data_dir), "line")


def _read_repartitioned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clean baskets, repartitioning small inputs so high fan-out queries use all cores."""
    return baskets.clean_baskets(
        repartition_if_small(_read_basket_lines(spark, data_dir)), "line"
    )
