"""Tests for URL filtering rules and the underlying range join."""

import random

from lendcart.llm import queries
from lendcart.llm.prefix_join import join_matching_prefixes
from lendcart.llm.url_rules import apply_url_rules
from lendcart.plans.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import frame
from tests.support import assert_same_rows, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
URLS_SCHEMA = "page_id long, url string"


def test_verdicts_match_brute_force(spark, corpus_dir):
    pages = brute_force.read_rows(corpus_dir, "pages", ("page_id", "url"))
    expected = [
        (i, *brute_force.url_verdict(url, queries.URL_RULES)) for i, url in pages
    ]
    result_df = queries.url_filter(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Join")
    )


def test_deeply_nested_rules_with_skewed_urls(spark):
    rng = random.Random(0)

    def make_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def make_path(max_length):
        return "".join(
            ["/", *rng.choices("/a!\U0010ffff", k=max_length)][
                : rng.randint(0, max_length)
            ]
        )

    rules = [
        (make_host(3), make_path(4), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [f"http://{make_host(4)}{make_path(6)}?q" for _ in range(1000)] + [
        "http://a.b/a"
    ] * 500
    result_df = apply_url_rules(
        frame(spark, enumerate(urls), URLS_SCHEMA),
        create_local_df(spark, rules, RULES_SCHEMA),
    )
    assert_same_rows(
        result_df, [(i, *brute_force.url_verdict(u, rules)) for i, u in enumerate(urls)]
    )


def test_null_and_missing_rules(spark):
    pages = frame(
        spark, [(1, "http://a.org"), (2, "http://b.org/x"), (3, None)], URLS_SCHEMA
    )
    rules = [
        ("A.org", None, "allow"),
        (None, "", "allow"),
        ("", "", "allow"),
        ("b.org", "/", None),
    ]
    result_df = apply_url_rules(
        pages, create_local_df(spark, rules, RULES_SCHEMA), default="block"
    )
    expected = [(1, "a.org", "allow"), (2, None, "block"), (3, None, "block")]
    assert_same_rows(result_df.select("page_id", "rule", "verdict"), expected)
    assert (
        apply_url_rules(pages, create_local_df(spark, [], RULES_SCHEMA))
        .filter("rule IS NULL")
        .count()
        == 3
    )


def test_prefix_join_finds_all_matches_for_keys_longer_than_range_boundaries(spark):
    common_prefix = "k" * 300
    keys = [common_prefix + format(number, "b") for number in range(200)]
    prefixes = ["", "k", common_prefix, *keys[::7]]
    joined_df = join_matching_prefixes(
        create_local_df(spark, zip(keys, keys), "key string, point string"),
        create_local_df(spark, zip(prefixes, prefixes), "key string, value string"),
    )
    expected = {key: sorted(filter(key.startswith, prefixes)) for key in keys}
    assert dict(joined_df.collect()) == expected
