"""DuckDB reference SQL for testing the corpus queries whose output is entirely rule-based."""

from __future__ import annotations

import string


def _lower_ascii_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _tokenize_sql(table: str, word_pattern: str) -> str:
    text_expr = _lower_ascii_sql("coalesce(text, '')")
    words_expr = f"regexp_extract_all({text_expr}, '{word_pattern}')"
    return f"SELECT *, row_number() OVER () AS n, {words_expr} AS w FROM {table}"


_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_HOST_SQL = _lower_ascii_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")

URL_VERDICTS_SQL = f"""
    WITH rules(ruled, prefix, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
               ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ), urls AS (
        SELECT row_number() OVER () AS n, page_id, {_HOST_SQL} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, ruled || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || ruled) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(ruled || prefix) DESC) = 1
"""

BENCHMARK_HITS_SQL = f"""
    WITH docs AS MATERIALIZED ({_tokenize_sql("documents", _ALPHANUMERIC_WORD_PATTERN)}),
    windows AS (
        SELECT DISTINCT item_id, least(len(w), 10) AS size,
               array_to_string(w[i:i + 9], ' ') AS words
        FROM ({_tokenize_sql("benchmark", _ALPHANUMERIC_WORD_PATTERN)}),
             unnest(range(1, greatest(len(w) - 8, 2))) AS starts(i)
        WHERE len(w) > 0
    ), tokens AS (
        SELECT n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs
    ), runs AS (
        SELECT n, i, list(word) OVER (
            PARTITION BY n ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM tokens
    ), grams AS (
        SELECT n, i, array_to_string(ahead[:size], ' ') AS words
        FROM runs, (SELECT DISTINCT size FROM windows)
    ), hits AS (
        SELECT n, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM (SELECT n, item_id::VARCHAR AS item, unnest(range(i, i + size)) AS place
              FROM grams JOIN windows USING (words))
        GROUP BY n
    )
    SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (n)
"""

DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE docs AS MATERIALIZED ({_tokenize_sql("documents", _WORD_PATTERN)}),
    tokens AS (
        SELECT n, len(w) AS n_words, unnest(w) AS word, unnest(range(greatest(len(w), 1))) AS i
        FROM docs
    ), shingles AS (
        SELECT DISTINCT n, coalesce(string_agg(word, ' ') OVER (
            PARTITION BY n ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING), '') AS shingle
        FROM tokens QUALIFY i = 0 OR i + 5 <= n_words
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY n) AS size FROM shingles
    ), links AS MATERIALIZED (
        SELECT a.n, b.n AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.n, b.n, a.size, b.size HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
    ), reach(n, other) AS (
        SELECT * FROM links
        UNION SELECT reach.n, links.other FROM reach JOIN links ON reach.other = links.n
    ), classes AS (
        SELECT reach.n, min(doc_id) AS class_id, count(*) AS class_size
        FROM reach JOIN docs ON other = docs.n GROUP BY reach.n
    )
    SELECT doc_id, class_id, class_size, n_links
    FROM docs JOIN classes USING (n)
         JOIN (SELECT n, count(*) - 1 AS n_links FROM links GROUP BY n) USING (n)
"""
