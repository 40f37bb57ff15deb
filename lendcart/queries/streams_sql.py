"""Expected results of the streaming jobs, as DuckDB batch queries over the full tables."""

from lendcart.queries.baskets_sql import CLEAN_BASKETS, RECEIPT_ITEMS, pair_rules
from lendcart.queries.evaluation_sql import HAS_LABEL_AND_PREDICTION, IS_LATEST, SCORES
from lendcart.queries.preparation_sql import SUBMISSIONS

DAILY_INTAKE_QUALITY = f"""
    SELECT submitted_at::DATE AS submitted_on, count(*) AS n_submissions,
           count(*) FILTER (NOT has_features) AS n_incomplete,
           count(*) FILTER (has_features AND NOT is_valid) AS n_bad_number,
           count(*) FILTER (has_features AND is_valid) AS n_usable
    FROM ({SUBMISSIONS}) GROUP BY ALL
"""

CURRENT_RISK = f"""
    SELECT model_name, loan_id, score_id, if(prediction = 0, 'risky', 'notRisky') AS risk_list,
           count(*) OVER loan AS n_scores, count(DISTINCT prediction) OVER loan = 2 AS changed
    FROM {SCORES} WHERE loan_id IS NOT NULL AND prediction IN (0, 1)
    WINDOW loan AS (PARTITION BY model_name, loan_id) QUALIFY {IS_LATEST}
"""

DAILY_ACCURACY = f"""
    SELECT model_name, scored_at::DATE AS scored_on, count(*) AS n_scores,
           count(*) FILTER (prediction = 0) AS n_risky,
           count(*) FILTER (prediction = 1) AS n_not_risky,
           count(*) FILTER ({HAS_LABEL_AND_PREDICTION}) AS n_judged,
           avg((outcome = prediction)::DOUBLE) FILTER ({HAS_LABEL_AND_PREDICTION}) AS accuracy
    FROM {SCORES} GROUP BY ALL
"""

WEEKLY_FREQUENT_ITEMS = f"""
    WITH windowed AS (
        SELECT *, count(*) OVER (PARTITION BY window_start) AS n_baskets
        FROM (
            SELECT sold_at::DATE - unnest(range(7))::INT AS window_start, items
            FROM ({CLEAN_BASKETS}) WHERE sold_at IS NOT NULL
        )
    )
    SELECT window_start, item, count(*) AS freq, n_baskets
    FROM (SELECT window_start, n_baskets, unnest(items) AS item FROM windowed)
    GROUP BY ALL HAVING freq >= 0.02::DOUBLE * n_baskets
"""

PAIR_RULES = pair_rules(CLEAN_BASKETS, 0.01)

RECEIPT_SUGGESTIONS = f"""
    WITH held AS MATERIALIZED ({RECEIPT_ITEMS}),
    offers AS (
        SELECT h.receipt_id, consequent AS suggestion, confidence
        FROM held h JOIN ({PAIR_RULES}) ON h.item = antecedent
        ANTI JOIN held has ON has.receipt_id = h.receipt_id AND has.item = consequent
        QUALIFY row_number() OVER (PARTITION BY h.receipt_id
            ORDER BY confidence DESC, consequent) = 1
    )
    SELECT * FROM (SELECT receipt_id, count(*)::INT AS n_items FROM held GROUP BY receipt_id)
    LEFT JOIN offers USING (receipt_id)
"""
