"""Check every query expressible in SQL against its reference SQL run in DuckDB."""

import pytest

from lendcart.queries import (
    baskets,
    baskets_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    preparation.scan_table: preparation_sql.ALL_LOANS,
    preparation.drop_incomplete: preparation_sql.COMPLETE_LOANS,
    preparation.preview: preparation_sql.FIRST_RECORDS,
    preparation.select_positions: preparation_sql.MODEL_COLUMNS,
    preparation.encode_indicator: preparation_sql.INDICATORS,
    preparation.cast_strict: preparation_sql.TYPED_NUMBERS,
    preparation.encode_records: preparation_sql.ENCODED_RECORDS,
    preparation.assemble_features: preparation_sql.FEATURE_VECTORS,
    preparation.encode_text_records: preparation_sql.ENCODED_SUBMISSIONS,
    preparation.validate_numbers: preparation_sql.INVALID_NUMBERS,
    preparation.split_train_test: preparation_sql.KEYED_SPLIT,
    preparation.training_table_upsert: preparation_sql.MERGED_TRAINING_TABLE,
    preparation.missing_value_profile: preparation_sql.MISSING_VALUES,
    preparation.category_audit: preparation_sql.CATEGORY_SPELLINGS,
    preparation.repeated_loan_ids: preparation_sql.DUPLICATE_IDS,
    profiling.feature_summary: profiling_sql.FEATURE_SUMMARY,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS,
    profiling.risk_rate_cube: profiling_sql.RISK_CUBE,
    profiling.district_risk_trend: profiling_sql.DISTRICT_TREND,
    profiling.information_value: profiling_sql.INFORMATION_VALUE,
    profiling.feature_drift: profiling_sql.POPULATION_STABILITY,
    evaluation.accuracy: evaluation_sql.OVERALL_ACCURACY,
    evaluation.accuracy_by_model: evaluation_sql.ACCURACY_BY_MODEL,
    evaluation.class_counts: evaluation_sql.CLASS_COUNTS,
    evaluation.ids_by_class: evaluation_sql.RISKY_IDS,
    evaluation.write_ids: evaluation_sql.RISKY_IDS,
    evaluation.export_ids_by_class: evaluation_sql.PREDICTED_LISTS,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.calibration_table: evaluation_sql.CALIBRATION,
    evaluation.gains_by_decile: evaluation_sql.GAINS_BY_DECILE,
    evaluation.score_stability: evaluation_sql.SCORE_STABILITY,
    evaluation.group_fairness: evaluation_sql.GROUP_FAIRNESS,
    evaluation.model_agreement: evaluation_sql.MODEL_AGREEMENT,
    evaluation.riskiest_loans_per_branch: evaluation_sql.LOWEST_SCORED_PER_BRANCH,
    baskets.market_basket_tab: baskets_sql.TAB_REPORT,
    baskets.market_basket_arrow: baskets_sql.ARROW_REPORT,
    baskets.market_basket_confident: baskets_sql.CONFIDENT_REPORT,
    baskets.split_baskets: baskets_sql.LINE_ITEMS,
    baskets.validate_baskets: baskets_sql.LINES_WITH_DUPLICATES,
    baskets.scans_to_basket_file: baskets_sql.RECEIPT_LINES,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.association_rules: baskets_sql.ASSOCIATION_RULES,
    baskets.productive_rules: baskets_sql.PRODUCTIVE_RULES,
    baskets.format_itemsets: baskets_sql.ITEMSET_LINES,
    baskets.format_rules: baskets_sql.RULE_LINES,
    baskets.order_basket_rules: baskets_sql.PRODUCT_TYPE_RULES,
    baskets.closed_itemsets: baskets_sql.CLOSED_ITEMSETS,
    baskets.top_itemsets: baskets_sql.TOP_ITEMSETS,
    baskets.item_pair_lift: baskets_sql.TOP_PARTNERS,
    baskets.item_affinity_groups: baskets_sql.AFFINITY_GROUPS,
    baskets.rule_recommendations: baskets_sql.RECOMMENDATIONS,
    baskets.recommendation_hit_rate: baskets_sql.SUGGESTION_HIT_RATES,
    baskets.rule_holdout_check: baskets_sql.RULES_ON_HOLDOUT,
    baskets.itemsets_per_store: baskets_sql.STORE_ITEMSETS,
    baskets.itemset_monthly_support: baskets_sql.MONTHLY_SUPPORT,
    baskets.itemsets_incremental: baskets_sql.ITEMSET_CHANGES,
    baskets.category_rules: baskets_sql.CATEGORY_RULES,
    baskets.loan_outcome_rules: baskets_sql.OUTCOME_RULES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
