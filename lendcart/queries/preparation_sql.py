"""DuckDB SQL equivalents of the preparation queries, plus loan views shared by other queries."""

COMPLETE_LOANS = """
    SELECT * FROM bank_risk WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(coapplicant_income)
"""

RECORD_COLUMNS = "loan_id, gender, married, education, applicant_income, loan_amount, credit_history, outcome"

_CODES = """
    (gender = 'Male')::INT AS gender, (married = 'Yes')::INT AS married,
    (education = 'Graduate')::INT AS education, (loan_status = 'Y')::INT AS outcome
"""

LOANS = f"""
    SELECT loan_id, {_CODES}, applicant_income::DOUBLE AS applicant_income,
           loan_amount::DOUBLE AS loan_amount, credit_history, branch_id, applied_on
    FROM ({COMPLETE_LOANS})
"""


def _parse_double(column: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(trim({column}, ' ') AS DOUBLE)"
    return f"if(regexp_full_match({column}, ' *{pattern} *') AND isfinite({value}), {value}, NULL)"


def _parse_integer(column: str) -> str:
    value = f"try_cast(trim({column}, ' ') AS INT)"
    return f"if(regexp_full_match({column}, ' *[+-]?[0-9]+ *'), {value}, NULL)"


SUBMISSIONS = f"""
    SELECT *, list_count([applicant_income, loan_amount, credit_history]) = 3 AS is_valid
    FROM (
        SELECT submission_id, submitted_at, loan_id, {_CODES},
               {_parse_double("i.applicant_income")} AS applicant_income,
               {_parse_double("i.loan_amount")} AS loan_amount,
               {_parse_integer("i.credit_history")} AS credit_history,
               (i.gender || i.married || i.education || i.applicant_income || i.loan_amount
                || i.credit_history) IS NOT NULL AS has_features,
               has_features AND (loan_id || dependents || self_employed || coapplicant_income
                   || term_months || property_area || loan_status || branch_id) IS NOT NULL
                       AS is_complete
        FROM (SELECT DISTINCT * FROM loan_intake) i
    )
"""

ALL_LOANS = "SELECT * FROM bank_risk"

ENCODED_RECORDS = f"SELECT {RECORD_COLUMNS} FROM ({LOANS})"

FIRST_RECORDS = f"{ENCODED_RECORDS} ORDER BY ALL LIMIT 20"

MODEL_COLUMNS = (
    f"SELECT {RECORD_COLUMNS} FROM (SELECT *, loan_status AS outcome FROM bank_risk)"
)

INDICATORS = f"""
    SELECT loan_id, coalesce(COLUMNS(* EXCLUDE loan_id), 0)
    FROM (SELECT loan_id, {_CODES} FROM bank_risk)
"""

TYPED_NUMBERS = """
    SELECT loan_id, applicant_income::DOUBLE AS applicant_income,
           loan_amount::DOUBLE AS loan_amount, credit_history
    FROM bank_risk
"""

FEATURE_VECTORS = f"""
    SELECT loan_id, COLUMNS(* EXCLUDE (loan_id, outcome))::DOUBLE FROM ({ENCODED_RECORDS})
"""

ENCODED_SUBMISSIONS = f"""
    WITH submissions AS ({SUBMISSIONS})
    SELECT submission_id, 'ok' AS status, {RECORD_COLUMNS}
    FROM submissions WHERE is_complete AND is_valid
    UNION ALL BY NAME
    SELECT submission_id, if(is_complete, 'bad_number', 'incomplete') AS status, loan_id
    FROM submissions WHERE NOT (is_complete AND is_valid)
"""

INVALID_NUMBERS = f"""
    WITH complete AS (SELECT DISTINCT * FROM loan_intake WHERE COLUMNS(*) IS NOT NULL),
    invalid(column_name, raw_value, submission_id) AS (
        SELECT 'applicant_income', applicant_income, submission_id
        FROM complete WHERE {_parse_double("applicant_income")} IS NULL
        UNION ALL
        SELECT 'loan_amount', loan_amount, submission_id
        FROM complete WHERE {_parse_double("loan_amount")} IS NULL
        UNION ALL
        SELECT 'credit_history', credit_history, submission_id
        FROM complete WHERE {_parse_integer("credit_history")} IS NULL
    )
    SELECT column_name, raw_value, count(*) AS n_submissions,
           min(submission_id) AS first_submission_id
    FROM invalid GROUP BY ALL
"""


def split_bucket_sql(key: str) -> str:
    """Return a SQL expression that hashes a key column into its train/test split bucket."""
    return f"(('0x' || substr(md5('42:' || {key}), 1, 8))::BIGINT % 10000)::INT"


KEYED_SPLIT = f"""
    SELECT loan_id, {split_bucket_sql("loan_id")} AS bucket, if(bucket < 9000, 'train', 'test') AS side
    FROM ({COMPLETE_LOANS})
"""

MERGED_TRAINING_TABLE = f"""
    WITH changes AS (
        SELECT {RECORD_COLUMNS}, submission_id FROM ({SUBMISSIONS}) WHERE is_complete AND is_valid
        QUALIFY row_number() OVER (PARTITION BY loan_id
            ORDER BY submitted_at DESC, submission_id DESC) = 1
    )
    SELECT * FROM changes
    UNION ALL
    SELECT *, NULL FROM ({ENCODED_RECORDS}) WHERE loan_id NOT IN (SELECT loan_id FROM changes)
"""

_LOAN_COLUMNS = """
    loan_id gender married dependents education self_employed applicant_income coapplicant_income
    loan_amount term_months credit_history property_area loan_status branch_id applied_on remarks
""".split()

_COLUMNS_AS_VARCHAR = ", ".join(f"{name}::VARCHAR" for name in _LOAN_COLUMNS)

MISSING_VALUES = f"""
    WITH cleaned AS (
        SELECT * REPLACE (if(isnan(coapplicant_income), NULL, coapplicant_income)
            AS coapplicant_income)
        FROM bank_risk
    ),
    cells AS (
        SELECT unnest({_LOAN_COLUMNS}) AS column_name, unnest(range(16))::INT AS column_position,
               unnest(cells) AS cell, 16 - list_count(cells) AS gaps
        FROM (SELECT [{_COLUMNS_AS_VARCHAR}] AS cells FROM cleaned)
    )
    SELECT column_name, column_position,
           count(*) FILTER (cell IS NULL) AS n_missing,
           count(*) FILTER (cell IS NULL AND gaps = 1) AS n_sole_cause,
           count(*) FILTER (cell = '') AS n_empty,
           count(*) AS n_rows,
           count(*) FILTER (gaps > 0) AS n_dropped
    FROM cells GROUP BY ALL
"""

CATEGORY_SPELLINGS = f"""
    SELECT column_name, raw_value, count(*) AS n_rows, (raw_value = wanted)::INT AS code,
           raw_value <> wanted AND regexp_full_match(raw_value, '[ -~]*')
               AND lower(trim(raw_value, ' ')) = lower(wanted) AS near_miss
    FROM (
        SELECT unnest(['gender', 'married', 'education', 'loan_status']) AS column_name,
               unnest([gender, married, education, loan_status]) AS raw_value,
               unnest(['Male', 'Yes', 'Graduate', 'Y']) AS wanted
        FROM ({COMPLETE_LOANS})
    )
    GROUP BY column_name, raw_value, wanted
"""

DUPLICATE_IDS = f"""
    SELECT loan_id, count(*) AS n_rows, count(DISTINCT loan) AS n_versions,
           count(*) FILTER (loan_status = 'Y') AS n_positive,
           count(DISTINCT loan_status = 'Y') = 2 AS on_both_lists
    FROM ({COMPLETE_LOANS}) loan GROUP BY loan_id HAVING count(*) > 1
"""
