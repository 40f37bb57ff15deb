"""DuckDB SQL reference implementations of the basket queries.

Itemsets are mined by enumerating the frequent subsets of each basket. This is slow but simple,
and independent of the library's implementation.
"""

from lendcart.queries.preparation_sql import COMPLETE_LOANS, split_bucket_sql

RAW_BASKETS = """
    SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                   ELSE string_split(rtrim(line, ' '), ' ') END AS items
    FROM basket_lines
"""

CLEAN_BASKETS = """
    SELECT *, list_distinct([piece FOR piece IN string_split(line, ' ') IF piece <> '']) AS items
    FROM basket_lines
"""

RECEIPT_ITEMS = r"""
    SELECT receipt_id, item FROM (SELECT DISTINCT * FROM basket_scans)
    WHERE regexp_full_match(item, '[^ \t\r\n]+') GROUP BY ALL HAVING sum(quantity) > 0
"""

_DATED_BASKETS = f"""
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start FROM ({CLEAN_BASKETS})
    WHERE sold_at IS NOT NULL
"""


def build_mining_ctes(
    baskets_sql: str,
    min_support: float,
    min_count: int | str = 1,
    group: str = "0",
    max_size: int = 1000,
) -> str:
    """Build a WITH clause that defines ``itemsets`` and ``rules`` for each basket group ``grp``."""
    return f"""
        WITH RECURSIVE baskets AS MATERIALIZED (
            SELECT {group} AS grp, items, row_number() OVER () AS basket,
                   count(*) OVER (PARTITION BY grp) AS n_baskets
            FROM ({baskets_sql})
        ),
        sales AS MATERIALIZED (
            SELECT DISTINCT grp, basket, n_baskets, unnest(items) AS item,
                   greatest({min_support}::DOUBLE * n_baskets, {min_count}) AS needed
            FROM baskets
        ),
        held AS (
            SELECT grp, basket, n_baskets, [item] AS items, item AS last_item FROM sales
            QUALIFY count(*) OVER (PARTITION BY grp, item) >= needed
            UNION ALL
            SELECT h.grp, h.basket, h.n_baskets, list_append(h.items, s.item), s.item
            FROM held h JOIN sales s ON s.basket = h.basket AND s.item > h.last_item
            WHERE len(h.items) < {max_size}
            QUALIFY count(*) OVER (PARTITION BY h.grp, h.items, s.item) >= s.needed
        ),
        itemsets AS MATERIALIZED (
            SELECT grp, items, list_aggregate(items, 'string_agg', ' ') AS itemset,
                   list_aggregate(items, 'string_agg', ', ') AS listed, len(items)::INT AS n_items,
                   count(*) AS freq, n_baskets, freq / n_baskets AS support
            FROM held GROUP BY grp, items, n_baskets
        ),
        rules AS (
            SELECT a.items, a.itemset AS antecedent, a.listed, w.consequent, w.freq, w.support,
                   w.freq / a.freq AS confidence, confidence / c.support AS lift,
                   (200 * w.freq + a.freq) // (2 * a.freq) AS hundredths,
                   printf('%d.%02d', hundredths // 100, hundredths % 100) AS two_decimals
            FROM (SELECT *, unnest(items) AS consequent FROM itemsets) w
            JOIN itemsets a ON a.items = [x FOR x IN w.items IF x <> w.consequent]
            JOIN itemsets c ON c.items = [w.consequent]
        )
    """


def co_purchases(baskets_sql: str) -> str:
    """Build SQL that counts each ordered pair of distinct items co-occurring in a basket."""
    return f"""
        WITH baskets AS MATERIALIZED (
            SELECT items, row_number() OVER () AS basket FROM ({baskets_sql})
        ),
        sales AS (
            SELECT *, count(*) OVER (PARTITION BY item) AS n
            FROM (SELECT basket, unnest(items) AS item FROM baskets)
        )
        SELECT a.item AS antecedent, b.item AS consequent, a.n AS n_a, b.n AS n_b, count(*) AS freq,
               (SELECT count(*) FROM baskets) AS n_baskets
        FROM sales a JOIN sales b ON a.basket = b.basket AND a.item <> b.item GROUP BY 1, 2, 3, 4
    """


def pair_rules(baskets_sql: str, min_support: float) -> str:
    """Build SQL for pairwise association rules with at least 50% confidence."""
    return f"""
        SELECT antecedent, consequent, freq, freq / n_a AS confidence,
               confidence / (n_b / n_baskets) AS lift
        FROM ({co_purchases(baskets_sql)})
        WHERE freq >= {min_support}::DOUBLE * n_baskets AND confidence >= 0.5
    """


_ITEMSET_LINE = "'[' || listed || ']\t' || freq"
_TAB_LINE = "'[' || listed || ']\t[' || consequent || ']\t' || two_decimals"
_ARROW_LINE = (
    "'[' || listed || '] => [' || consequent || '] \t ' || two_decimals || ' '"
)


def _build_report_sql(rule_line_expr: str, min_confidence: float) -> str:
    return f"""
        {build_mining_ctes(RAW_BASKETS, 0.5)}
        SELECT 'itemset' AS kind, {_ITEMSET_LINE} AS line, freq, NULL::DOUBLE AS confidence
        FROM itemsets
        UNION ALL
        SELECT 'rule', {rule_line_expr}, freq, confidence FROM rules
        WHERE confidence >= {min_confidence}::DOUBLE
    """


TAB_REPORT = _build_report_sql(_TAB_LINE, 0.5)
ARROW_REPORT = _build_report_sql(_ARROW_LINE, 0.5)
CONFIDENT_REPORT = _build_report_sql(_TAB_LINE, 0.8)

LINE_ITEMS = f"""
    SELECT line_id, unnest(range(len(items)))::INT AS item_position, unnest(items) AS item
    FROM ({RAW_BASKETS})
"""

LINES_WITH_DUPLICATES = f"""
    SELECT line_id, sum(copies)::INT AS n_items, count(*)::INT AS n_distinct,
           first(item ORDER BY copies DESC, item) AS repeated_item, max(copies)::INT AS n_copies
    FROM (SELECT line_id, item, count(*) AS copies FROM ({LINE_ITEMS}) GROUP BY ALL)
    GROUP BY line_id HAVING n_copies > 1
"""

RECEIPT_LINES = f"""
    SELECT receipt_id, count(*)::INT AS n_items, string_agg(item, ' ' ORDER BY item) AS line
    FROM ({RECEIPT_ITEMS}) GROUP BY receipt_id
"""

FREQUENT_ITEMSETS = f"{build_mining_ctes(RAW_BASKETS, 0.01)} SELECT itemset, n_items, freq FROM itemsets"

ASSOCIATION_RULES = f"""
    {build_mining_ctes(RAW_BASKETS, 0.01)}
    SELECT antecedent, consequent, freq, support, confidence, lift FROM rules
    WHERE confidence >= 0.5
"""

PRODUCTIVE_RULES = f"""
    {build_mining_ctes(CLEAN_BASKETS, 0.01)}
    SELECT r.antecedent, r.consequent, r.freq, r.confidence, r.lift,
           r.confidence - greatest(alone.support, max(simpler.confidence)) AS improvement
    FROM rules r
    JOIN itemsets alone ON alone.items = [r.consequent]
    LEFT JOIN rules simpler ON simpler.consequent = r.consequent
        AND len(simpler.items) < len(r.items) AND list_has_all(r.items, simpler.items)
    WHERE r.confidence >= 0.5
    GROUP BY 1, 2, 3, 4, 5, alone.support HAVING improvement >= 0.05::DOUBLE
"""

ITEMSET_LINES = f"{build_mining_ctes(RAW_BASKETS, 0.05)} SELECT {_ITEMSET_LINE} AS line FROM itemsets"

RULE_LINES = f"""
    {build_mining_ctes(RAW_BASKETS, 0.05)}
    SELECT {_TAB_LINE} AS tab_line, {_ARROW_LINE} AS arrow_line
    FROM rules WHERE confidence >= 0.45::DOUBLE
"""

_ORDERS = """
    SELECT list(DISTINCT p_type) AS items FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE p_type IS NOT NULL GROUP BY l_orderkey
"""

PRODUCT_TYPE_RULES = f"""
    {build_mining_ctes(_ORDERS, 0.05)}
    SELECT listed AS antecedent, consequent, freq, confidence, lift
    FROM rules WHERE confidence >= 0.45::DOUBLE
"""

CLOSED_ITEMSETS = f"""
    {build_mining_ctes(CLEAN_BASKETS, 0.01)}
    SELECT s.itemset, s.n_items, s.freq, count(larger.freq) = 0 AS is_maximal
    FROM itemsets s
    LEFT JOIN (SELECT *, unnest(items) AS member FROM itemsets) larger
        ON larger.member = s.items[-1] AND larger.n_items > s.n_items
        AND list_has_all(larger.items, s.items)
    GROUP BY ALL HAVING coalesce(max(larger.freq), 0) < s.freq
"""

_TOP_ITEM_BASKETS = f"""
    SELECT list_intersect(items, (
        SELECT list(item) FROM (
            SELECT item FROM (SELECT unnest(items) AS item FROM ({CLEAN_BASKETS}))
            GROUP BY item ORDER BY count(*) DESC, item LIMIT 20
        )
    )) AS items FROM ({CLEAN_BASKETS})
"""

# The 100th-highest itemset count among best sellers is a lower bound on the 100th-highest overall.
_TOP_K_MIN_COUNT = f"""(
    {build_mining_ctes(_TOP_ITEM_BASKETS, 0, max_size=4)}
    SELECT if(count(hundredth) = 3, min(hundredth), 1) FROM (
        SELECT list(freq ORDER BY freq DESC)[100] AS hundredth
        FROM itemsets WHERE n_items > 1 GROUP BY n_items
    )
)"""

TOP_ITEMSETS = f"""
    {build_mining_ctes(CLEAN_BASKETS, 0, _TOP_K_MIN_COUNT, max_size=4)}
    SELECT n_items, (row_number() OVER (PARTITION BY n_items ORDER BY freq DESC, itemset))::INT
               AS itemset_rank,
           itemset, freq
    FROM itemsets WHERE n_items > 1 QUALIFY itemset_rank <= 100
"""

TOP_PARTNERS = f"""
    SELECT antecedent AS item,
           (row_number() OVER (PARTITION BY antecedent
               ORDER BY freq / n_b DESC, freq DESC, consequent))
               ::INT AS partner_rank,
           consequent AS partner, freq AS n_both, freq / n_a AS confidence,
           confidence / (n_b / n_baskets) AS lift
    FROM ({co_purchases(CLEAN_BASKETS)}) WHERE freq >= 5 QUALIFY partner_rank <= 5
"""

AFFINITY_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT antecedent AS item, consequent AS other FROM ({co_purchases(CLEAN_BASKETS)})
        WHERE freq >= 5 AND 5 * freq >= n_a + n_b - freq
    ),
    reached AS (
        SELECT item, item AS other FROM links
        UNION
        SELECT r.item, l.other FROM reached r JOIN links l ON l.item = r.other
    )
    SELECT item, min(other) AS group_item, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE links.item = reached.item) AS n_links
    FROM reached GROUP BY item
"""

RECOMMENDATIONS = f"""
    {build_mining_ctes(CLEAN_BASKETS, 0.02)},
    candidates AS (
        SELECT line_id, consequent AS item, max(confidence) AS confidence
        FROM (SELECT line_id, items, unnest(items) AS member FROM ({CLEAN_BASKETS})) b
        JOIN rules r ON b.member = r.items[-1]
        WHERE confidence >= 0.5 AND list_has_all(b.items, r.items)
          AND NOT list_contains(b.items, consequent)
        GROUP BY ALL
    )
    SELECT line_id,
           (row_number() OVER (PARTITION BY line_id ORDER BY confidence DESC, item))::INT
               AS suggestion_rank,
           item, confidence
    FROM candidates QUALIFY suggestion_rank <= 3
"""

_TRAINING_BASKETS = (
    f"SELECT * FROM ({CLEAN_BASKETS}) WHERE {split_bucket_sql('line_id')} < 9000"
)
_HOLDOUT_BASKETS = (
    f"SELECT * FROM ({CLEAN_BASKETS}) WHERE {split_bucket_sql('line_id')} >= 9000"
)

RULES_ON_HOLDOUT = f"""
    {build_mining_ctes(_TRAINING_BASKETS, 0.02)}
    SELECT antecedent, consequent, confidence AS train_confidence, count(b.items) AS n_antecedent,
           count(*) FILTER (list_contains(b.items, consequent)) AS n_both,
           n_both / nullif(n_antecedent, 0) AS test_confidence
    FROM rules r
    LEFT JOIN (SELECT items, unnest(items) AS member FROM ({_HOLDOUT_BASKETS})) b
        ON b.member = r.items[-1] AND list_has_all(b.items, r.items)
    WHERE confidence >= 0.5 GROUP BY 1, 2, 3
"""

SUGGESTION_HIT_RATES = f"""
    {build_mining_ctes(_TRAINING_BASKETS, 0.02)},
    trials AS MATERIALIZED (
        SELECT line_id, hidden, [item FOR item IN items IF item <> hidden] AS shown
        FROM (
            SELECT line_id, list(item) AS items,
                   arg_min(item, md5(line_id || ':' || item)) AS hidden
            FROM (SELECT line_id, unnest(items) AS item FROM ({_HOLDOUT_BASKETS}))
            GROUP BY line_id HAVING count(*) > 1
        )
    ),
    offers AS (
        SELECT 'rules' AS method, line_id, hidden, consequent AS item, max(confidence) AS strength
        FROM trials JOIN rules ON list_has_all(shown, items)
        WHERE confidence >= 0.5 AND NOT list_contains(shown, consequent) GROUP BY ALL
        UNION ALL
        SELECT 'best_sellers', line_id, hidden, itemset, support
        FROM trials JOIN itemsets ON n_items = 1 AND NOT list_contains(shown, itemset)
    ),
    hits AS (
        SELECT method, row_number() OVER trial AS place FROM offers
        WINDOW trial AS (PARTITION BY method, line_id ORDER BY strength DESC, item)
        QUALIFY item = hidden
    )
    SELECT *, n_hits / nullif(n_baskets, 0) AS hit_rate FROM (
        SELECT *, (SELECT count(*) FROM trials) AS n_baskets,
               (SELECT count(*) FROM hits WHERE hits.method = grid.method AND place <= k) AS n_hits
        FROM (
            SELECT *, unnest([1, 2, 3]) AS k FROM unnest(['rules', 'best_sellers']) t(method)
        ) grid
    )
"""

_STORE_BASKETS = f"SELECT * FROM ({CLEAN_BASKETS}) WHERE store_id IS NOT NULL"

STORE_ITEMSETS = f"""
    {build_mining_ctes(_STORE_BASKETS, 0.05, min_count=20, group="store_id")}
    SELECT grp AS store_id, itemset, n_items, freq, n_baskets, support FROM itemsets
"""

# Count total and matching baskets per itemset and month. Requires a ``wanted`` CTE of itemsets.
_MONTHLY_COUNTS = f"""
    SELECT itemset, month_start, n_baskets, count(b.items) AS freq
    FROM (
        SELECT *, unnest((
            SELECT list(months) FROM (
                SELECT month_start, count(*) AS n_baskets FROM ({_DATED_BASKETS}) GROUP BY month_start
            ) months
        ), recursive := true)
        FROM wanted
    ) s
    LEFT JOIN (SELECT month_start AS sold_in, items, unnest(items) AS member FROM ({_DATED_BASKETS})) b
        ON b.sold_in = s.month_start AND b.member = s.items[-1] AND list_has_all(b.items, s.items)
    GROUP BY ALL
"""

MONTHLY_SUPPORT = f"""
    {build_mining_ctes(_DATED_BASKETS, 0.02)},
    wanted AS (SELECT items, itemset FROM itemsets),
    monthly AS (SELECT *, freq / n_baskets AS support FROM ({_MONTHLY_COUNTS}))
    SELECT m.*, m.support / nullif(earlier.support, 0) AS growth
    FROM monthly m LEFT JOIN monthly earlier
        ON earlier.itemset = m.itemset AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
"""

_CUMULATIVE_MONTHLY_BASKETS = f"""
    SELECT up_to, items FROM ({_DATED_BASKETS})
    JOIN (SELECT DISTINCT month_start AS up_to FROM ({_DATED_BASKETS})) ON month_start <= up_to
"""

ITEMSET_CHANGES = f"""
    {build_mining_ctes(_CUMULATIVE_MONTHLY_BASKETS, 0.02, min_count=10, group="up_to")},
    wanted AS (SELECT DISTINCT items, itemset FROM itemsets),
    so_far AS (
        SELECT month_start, itemset, (sum(freq) OVER earlier)::BIGINT AS freq,
               (sum(n_baskets) OVER earlier)::BIGINT AS n_baskets
        FROM ({_MONTHLY_COUNTS}) WINDOW earlier AS (PARTITION BY itemset ORDER BY month_start)
    ),
    flagged AS (
        SELECT *, freq >= greatest(0.02::DOUBLE * n_baskets, 10) AS now,
               lag(now, 1, false) OVER (PARTITION BY itemset ORDER BY month_start) AS was
        FROM so_far
    )
    SELECT month_start, itemset, if(now, if(was, 'kept', 'new'), 'dropped') AS status, freq,
           n_baskets
    FROM flagged WHERE now OR was
"""

_EXTENDED_BASKETS = f"""
    SELECT list_distinct(list(item) || list(ancestor)) AS items
    FROM (SELECT line_id, unnest(items || [NULL]) AS item FROM ({CLEAN_BASKETS}))
    LEFT JOIN lineage ON item = code GROUP BY line_id
"""

CATEGORY_RULES = f"""
    WITH RECURSIVE lineage AS (
        SELECT code, parent_code AS ancestor FROM product_tree WHERE parent_code IS NOT NULL
        UNION
        SELECT l.code, parent_code FROM lineage l JOIN product_tree t ON t.code = l.ancestor
        WHERE parent_code IS NOT NULL
    )
    SELECT * FROM ({pair_rules(_EXTENDED_BASKETS, 0.02)})
    ANTI JOIN lineage up ON antecedent = up.code AND consequent = up.ancestor
    ANTI JOIN lineage down ON consequent = down.code AND antecedent = down.ancestor
"""

OUTCOME_RULES = f"""
    WITH loans AS (SELECT *, (loan_status = 'Y')::INT AS outcome FROM ({COMPLETE_LOANS})),
    counted AS (
        SELECT ['gender=' || gender, 'married=' || married, 'dependents=' || dependents,
                'education=' || education, 'self_employed=' || self_employed,
                'credit_history=' || credit_history, 'property_area=' || property_area] AS met,
               outcome, count(*) AS freq
        FROM loans
        GROUP BY outcome,
                 CUBE (gender, married, dependents, education, self_employed, credit_history,
                        property_area)
    ),
    shares AS (
        SELECT outcome, count(*) / sum(count(*)) OVER () AS share FROM loans GROUP BY outcome
    )
    SELECT list_aggregate(met, 'string_agg', ', ') AS antecedent, outcome,
           list_count(met)::INT AS n_conditions, freq,
           freq / sum(freq) OVER (PARTITION BY met) AS confidence, confidence / share AS lift
    FROM counted JOIN shares USING (outcome)
    QUALIFY n_conditions > 0 AND confidence >= 0.5
        AND freq >= 0.01::DOUBLE * (SELECT count(*) FROM loans)
"""
