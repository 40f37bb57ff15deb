"""Allow or block URLs using host and path rules, for rule lists of any size.

In reverse domain notation (``org.example.``), a host is a prefix of all its subdomains. One prefix
join (:mod:`lendcart.llm.prefix_join`) on these keys finds the rule hosts that match each URL. A
second, on host and path, finds the longest matching rule for each of those hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.llm.expressions import column, lower_ascii, text_or_empty
from lendcart.llm.prefix_join import join_matching_prefixes
from lendcart.plans.reuse import store

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest ``rule`` (host plus path) takes
    precedence, with ties broken by the longer host. A rule listed with both verdicts blocks. Rules
    missing a host or verdict are ignored, and a null path is treated as empty.

    The host follows the first ``://``, with A-Z lowercased. A URL that is null or lacks ``://``
    has an empty host and path. If no rule matches, ``rule`` is null and the verdict is ``default``.
    URLs are never truncated. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty ``pages`` input returns no rows.
    """
    rules = store(_deduplicate_rules(rules))
    url = text_or_empty(url_col)
    host = lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    page = F.struct(column(id_col).alias("id"), host.alias("host"), path.alias("path"))
    page_with_row_id = page.withField("row", F.monotonically_increasing_id())
    urls = store(pages.select(page_with_row_id.alias("point")))

    rule_hosts = rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("value")
    )
    host_matches = join_matching_prefixes(
        urls.withColumn("key", _host_key(F.col("point.host"))), rule_hosts.distinct()
    )
    candidates = store(host_matches).select(
        "point", F.explode_outer("stack").alias("host_key")
    )
    path_matches = join_matching_prefixes(
        candidates.withColumn("key", _path_key(F.col("point.path"))),
        rules.withColumn("key", _path_key(F.col("path"))),
    )
    best_matches = path_matches.groupBy("point").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    )
    return best_matches.select(
        F.col("point.id").alias(id_col),
        "point.host",
        "point.path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one rule per host and path, with a ``value`` struct that sorts by precedence."""
    host, verdict = F.col("host"), F.col("verdict")
    valid_rules = rules.filter((host != "") & verdict.isNotNull())
    unique_rules = valid_rules.groupBy(
        lower_ascii(host).alias("host"), text_or_empty("path").alias("path")
    ).agg(F.max(F.struct(verdict == BLOCK, verdict))["verdict"].alias("verdict"))
    rule = F.concat("host", "path")
    value = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("depth"),
        rule.alias("rule"),
        verdict,
    )
    return unique_rules.select(
        _host_key(host).alias("host_key"), "path", value.alias("value")
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(path: Column) -> Column:
    """Build the host and path join key, delimited by ``#``, which neither URL part can contain."""
    return F.concat(text_or_empty("host_key"), F.lit("#"), path)
