"""DuckDB SQL reference implementations of the model evaluation queries."""

SCORES = "(SELECT DISTINCT * FROM scored_loans)"
HAS_LABEL_AND_PREDICTION = "outcome IN (0, 1) AND prediction IN (0, 1)"
IS_LATEST = """
    row_number() OVER (PARTITION BY model_name, loan_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

_RANKABLE = f"(SELECT * FROM {SCORES} WHERE outcome IN (0, 1) AND isfinite(raw_score))"

_ACCURACY_COLUMNS = f"""
    count(*) AS n_scores, count(*) FILTER ({HAS_LABEL_AND_PREDICTION}) AS n_judged,
    count(*) FILTER ({HAS_LABEL_AND_PREDICTION} AND outcome = prediction) AS n_correct,
    n_correct / nullif(n_judged, 0) AS accuracy
"""

OVERALL_ACCURACY = f"SELECT {_ACCURACY_COLUMNS} FROM {SCORES}"

ACCURACY_BY_MODEL = (
    f"SELECT model_name, {_ACCURACY_COLUMNS} FROM {SCORES} GROUP BY model_name"
)

CLASS_COUNTS = f"""
    SELECT model_name, unnest(['outcome', 'outcome', 'prediction', 'prediction']) AS basis,
           unnest(['Risky', 'Not risky', 'Risky', 'Not risky']) AS category,
           unnest([count(*) FILTER (outcome = 0), count(*) FILTER (outcome = 1),
                   count(*) FILTER (prediction = 0), count(*) FILTER (prediction = 1)]) AS n
    FROM {SCORES} GROUP BY model_name
"""

RISKY_IDS = f"SELECT loan_id FROM {SCORES} WHERE outcome = 0 AND loan_id IS NOT NULL"

PREDICTED_LISTS = rf"""
    SELECT * FROM (
        SELECT model_name, if(prediction = 0, 'risky', 'notRisky') AS risk_list,
               regexp_replace(loan_id, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS loan_id
        FROM {SCORES} WHERE prediction IN (0, 1)
    ) WHERE loan_id <> ''
"""

CONFUSION_METRICS = f"""
    SELECT model_name, label,
           count(*) FILTER (outcome = label AND prediction = label) AS tp,
           count(*) FILTER (outcome <> label AND prediction = label) AS fp,
           count(*) FILTER (outcome = label AND prediction <> label) AS fn,
           count(*) FILTER (outcome <> label AND prediction <> label) AS tn,
           tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS label FROM {SCORES} WHERE {HAS_LABEL_AND_PREDICTION})
    GROUP BY model_name, label
"""

RANKING_QUALITY = f"""
    WITH ranked AS (
        SELECT model_name, outcome, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank,
               sum(outcome) OVER up / nullif(sum(outcome) OVER model, 0)
               - sum(1 - outcome) OVER up / nullif(sum(1 - outcome) OVER model, 0) AS gap
        FROM {_RANKABLE}
        WINDOW model AS (PARTITION BY model_name),
               up AS (PARTITION BY model_name ORDER BY raw_score)
    )
    SELECT model_name, count(*) FILTER (outcome = 1) AS n_positive,
           count(*) FILTER (outcome = 0) AS n_negative,
           (sum(mean_rank * outcome) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc,
           max(abs(gap)) AS ks
    FROM ranked GROUP BY model_name
"""

BEST_THRESHOLD = f"""
    WITH cutoffs AS (
        SELECT model_name, raw_score AS threshold, count(*) OVER model AS n_scores,
               count(*) OVER down AS n_predicted_positive,
               (sum(2 * outcome - 1) OVER down + sum(1 - outcome) OVER model)::BIGINT AS n_correct
        FROM {_RANKABLE}
        WINDOW model AS (PARTITION BY model_name),
               down AS (PARTITION BY model_name ORDER BY raw_score DESC)
    )
    SELECT *, n_correct / n_scores AS accuracy FROM cutoffs
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY n_correct DESC, threshold) = 1
"""

CALIBRATION = f"""
    SELECT model_name, least(floor(10 * probability), 9)::INT AS band, count(*) AS n_scores,
           avg(probability) AS mean_probability, avg(outcome) AS positive_rate,
           avg((probability - outcome) ** 2) AS brier
    FROM {SCORES}
    WHERE outcome IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1 GROUP BY ALL
"""

GAINS_BY_DECILE = f"""
    WITH deciles AS (
        SELECT model_name, decile, count(*) AS n_scores, count(*) FILTER (outcome = 0) AS n_risky,
               max(raw_score) AS max_score
        FROM (
            SELECT *, row_number() OVER (PARTITION BY model_name
                ORDER BY raw_score, score_id) AS place,
                   (1 + 10 * (place - 1) // count(*) OVER (PARTITION BY model_name))::INT AS decile
            FROM {_RANKABLE}
        ) GROUP BY ALL
    )
    SELECT *, sum(n_risky) OVER (model ORDER BY decile) / nullif(sum(n_risky) OVER model, 0)
                  AS captured_share,
           n_risky / n_scores / nullif(sum(n_risky) OVER model / sum(n_scores) OVER model, 0)
               AS lift
    FROM deciles WINDOW model AS (PARTITION BY model_name)
"""

SCORE_STABILITY = f"""
    WITH scores AS (
        SELECT model_name, raw_score, date_trunc('month', scored_at)::DATE AS month_start,
               min(month_start) OVER (PARTITION BY model_name) AS first_month
        FROM {SCORES} WHERE isfinite(raw_score)
    ),
    deciles AS (
        SELECT model_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (
            SELECT model_name, list(raw_score ORDER BY raw_score) AS sorted
            FROM scores WHERE month_start = first_month GROUP BY model_name
        )
    ),
    shares AS (
        SELECT model_name, month_start, first_month, bin, count(*) AS n_scores,
               greatest(avg((own_bin = bin)::DOUBLE), 0.0001) AS share
        FROM (
            SELECT *, len([e FOR e IN edges IF e < raw_score]) AS own_bin, unnest(range(10)) AS bin
            FROM scores JOIN deciles USING (model_name)
        ) GROUP BY ALL
    )
    SELECT p.model_name, p.month_start, p.n_scores,
           sum((p.share - q.share) * ln(p.share / q.share)) AS psi
    FROM shares p JOIN shares q
        ON (q.model_name, q.month_start, q.bin) = (p.model_name, p.first_month, p.bin)
    GROUP BY ALL
"""

GROUP_FAIRNESS = f"""
    SELECT *, positive_rate / nullif(max(positive_rate) OVER peers, 0) AS impact_ratio
    FROM (
        SELECT model_name, attribute, group_value, count(*) AS n_scores,
               avg((outcome = prediction)::DOUBLE) AS accuracy, avg(prediction) AS positive_rate,
               avg(prediction) FILTER (outcome = 1) AS true_positive_rate,
               avg(prediction) FILTER (outcome = 0) AS false_positive_rate
        FROM (
            SELECT *, unnest(['gender', 'married', 'education']) AS attribute,
                   unnest([gender, married, education]) AS group_value
            FROM {SCORES} WHERE {HAS_LABEL_AND_PREDICTION}
        ) WHERE group_value IS NOT NULL GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY model_name, attribute)
"""

MODEL_AGREEMENT = f"""
    WITH verdicts AS (
        SELECT * FROM scored_loans WHERE loan_id IS NOT NULL AND prediction IN (0, 1)
        QUALIFY {IS_LATEST}
    )
    SELECT * EXCLUDE by_chance, (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
    FROM (
        SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_loans,
               count(*) FILTER (a.prediction < b.prediction) AS n_only_a_risky,
               count(*) FILTER (a.prediction > b.prediction) AS n_only_b_risky,
               avg((a.prediction = b.prediction)::DOUBLE) AS agreement,
               avg(a.prediction) * avg(b.prediction)
                   + avg(1 - a.prediction) * avg(1 - b.prediction) AS by_chance
        FROM verdicts a JOIN verdicts b ON a.loan_id = b.loan_id AND a.model_name < b.model_name
        GROUP BY ALL
    )
"""

LOWEST_SCORED_PER_BRANCH = f"""
    SELECT model_name, branch_id,
           (row_number() OVER (PARTITION BY model_name, branch_id
               ORDER BY raw_score, score_id))::INT
               AS risk_rank,
           loan_id, score_id, raw_score
    FROM (
        SELECT * FROM scored_loans
        WHERE loan_id IS NOT NULL AND branch_id IS NOT NULL AND isfinite(raw_score)
        QUALIFY {IS_LATEST}
    )
    QUALIFY risk_rank <= 20
"""
