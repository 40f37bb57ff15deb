"""DuckDB SQL equivalents of the profiling queries."""

from lendcart.queries.preparation_sql import LOANS, SUBMISSIONS

_FEATURES = [
    "gender",
    "married",
    "education",
    "applicant_income",
    "loan_amount",
    "credit_history",
]


def _unpivot(source: str, cols: list[str]) -> str:
    """Return SQL that unpivots ``cols`` into one row per source row and column."""
    return f"""
        SELECT row_id, outcome, unnest({cols}) AS feature, unnest(range({len(cols)})) AS place,
               unnest([{", ".join(cols)}])::DOUBLE AS value
        FROM (SELECT *, row_number() OVER () AS row_id FROM ({source}))
    """


def _assign_bins(source: str) -> str:
    """Return SQL that bins unpivoted values using decile edges from the ``base`` view."""
    return f"""
        SELECT c.*, if(feature IN ('applicant_income', 'loan_amount'),
                       len([edge FOR edge IN edges IF edge < value]), value)::INT AS bin
        FROM {source} c LEFT JOIN (
            SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
            FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM base GROUP BY feature)
        ) USING (feature)
    """


FEATURE_SUMMARY = f"""
    SELECT feature, outcome, count(*) AS n_rows, avg(value) AS mean, stddev_samp(value) AS std_dev,
           min(value) AS min_value, max(value) AS max_value, median(value) AS median
    FROM ({_unpivot(LOANS, _FEATURES)}) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
    WITH ranked AS MATERIALIZED (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                  + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
        FROM ({_unpivot(LOANS, [*_FEATURES, "outcome"])})
    )
    SELECT a.feature AS column_a, b.feature AS column_b,
           nullif(corr(a.value, b.value), 'NaN') AS pearson,
           nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
    FROM ranked a JOIN ranked b ON a.row_id = b.row_id AND a.place < b.place
    GROUP BY ALL
"""

RISK_CUBE = f"""
    SELECT coalesce(gender::VARCHAR, 'all') AS gender, coalesce(married::VARCHAR, 'all') AS married,
           coalesce(education::VARCHAR, 'all') AS education,
           coalesce(credit_history::VARCHAR, 'all') AS credit_history,
           count(*) AS n_loans, count(*) FILTER (outcome = 0) AS n_risky,
           n_risky / n_loans AS risky_rate, sum((1 - outcome) * loan_amount)::BIGINT AS risky_amount
    FROM ({LOANS}) l
    GROUP BY CUBE (l.gender, l.married, l.education, l.credit_history) HAVING count(*) > 0
"""

DISTRICT_TREND = f"""
    WITH months AS (
        SELECT coalesce(district, 'unknown') AS district,
               date_trunc('month', applied_on)::DATE AS month_start,
               count(*) AS n_loans, count(*) FILTER (outcome = 0) AS n_risky
        FROM ({LOANS}) LEFT JOIN branches USING (branch_id) GROUP BY 1, 2
    )
    SELECT *, n_risky / n_loans AS risky_rate,
           (SELECT sum(n_risky) / sum(n_loans) FROM months r
            WHERE r.district = m.district
              AND r.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start)
                  AS rate_3m
    FROM months m
"""

INFORMATION_VALUE = f"""
    WITH base AS ({_unpivot(LOANS, _FEATURES)}),
    bins AS (
        SELECT feature, bin, count(*) FILTER (outcome = 1) AS n_positive,
               count(*) FILTER (outcome = 0) AS n_negative
        FROM ({_assign_bins("base")}) GROUP BY ALL
    ),
    weighed AS (
        SELECT *, nullif(sum(n_positive) OVER (PARTITION BY feature), 0) AS p,
               nullif(sum(n_negative) OVER (PARTITION BY feature), 0) AS q,
               ln(((n_positive + 0.5) / p) / ((n_negative + 0.5) / q)) AS woe
        FROM bins
    )
    SELECT feature, bin, n_positive, n_negative, woe,
           sum((n_positive / p - n_negative / q) * woe) OVER (PARTITION BY feature) AS feature_iv
    FROM weighed
"""

_USABLE_SUBMISSIONS = f"SELECT * FROM ({SUBMISSIONS}) WHERE has_features AND is_valid"

POPULATION_STABILITY = f"""
    WITH base AS ({_unpivot(LOANS, _FEATURES)}),
    cells AS (
        SELECT *, false AS is_new FROM base
        UNION ALL
        SELECT *, true FROM ({_unpivot(_USABLE_SUBMISSIONS, _FEATURES)})
    ),
    bins AS (
        SELECT feature, bin, count(*) FILTER (NOT is_new) AS in_base,
               count(*) FILTER (is_new) AS in_new
        FROM ({_assign_bins("cells")}) GROUP BY ALL
    ),
    shares AS (
        SELECT feature, (sum(in_base) OVER (PARTITION BY feature))::BIGINT AS n_base,
               (sum(in_new) OVER (PARTITION BY feature))::BIGINT AS n_new,
               greatest(in_base / n_base, 0.0001) AS p, greatest(in_new / n_new, 0.0001) AS q
        FROM bins
    )
    SELECT feature, n_base, n_new, sum((p - q) * ln(p / q)) FILTER (n_base * n_new > 0) AS psi
    FROM shares GROUP BY ALL
"""
