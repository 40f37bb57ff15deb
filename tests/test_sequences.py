"""Tests for sequential pattern mining over shopper visits."""

import random

import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from lendcart.operators.mining import histories, sequences
from lendcart.operators.mining.baskets import clean_baskets
from lendcart.operators.mining.sequences import frequent_sequences
from lendcart.plans.bounded import create_local_df
from lendcart.queries import baskets
from lendcart.sources.tables import read_table
from tests.support import assert_same_rows

SCHEMA = "card bigint, time bigint, items array<string>"


def mine_with_prefix_span(df, min_support):
    """Mine reference patterns with Spark's PrefixSpan, which needs each history in one row."""
    items = F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    visits_df = df.dropna().groupBy("card", "time").agg(items)
    history = F.sort_array(F.collect_list(F.struct("time", "items")))["items"].alias(
        "sequence"
    )
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=4)
    patterns_df = prefix_span.findFrequentSequentialPatterns(
        visits_df.groupBy("card").agg(history)
    )
    return [
        (list(map(sorted, seq)), freq)
        for seq, freq in patterns_df.collect()
        if len(seq) > 1
    ]


def test_same_timestamp_baskets_merge_and_empty_histories_count_in_support(spark):
    rows = [
        *[(1, 1, ["a"]), (1, 1, ["b"]), (1, 2, ["x"]), (1, 3, ["a"])],
        *[(2, 5, ["b", "a"]), (2, 9, ["a"])],
        *[(3, 1, ["a"]), (3, 1, ["a"]), (3, None, ["a"])],
        *[(4, 1, []), (5, None, ["a"]), (None, 1, ["a"])],
    ]
    result_df = frequent_sequences(
        create_local_df(spark, rows, SCHEMA), "card", "time", 0.5, max_items=4
    )
    patterns = [[["a"], ["a"]], [["b"], ["a"]], [["a", "b"], ["a"]]]
    assert_same_rows(result_df, [(pattern, 2, 0.5) for pattern in patterns])


@pytest.mark.parametrize(("max_visits", "max_patterns"), [(1, 10_000), (7, 400)])
def test_histories_spanning_batches_and_partitions(
    spark, monkeypatch, max_visits, max_patterns
):
    monkeypatch.setattr(histories, "MAX_VISITS", max_visits)
    monkeypatch.setattr(sequences, "MAX_BROADCAST_PATTERNS", max_patterns)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(max_visits)
    rows = [
        (rng.randrange(30), rng.randrange(50), rng.sample("abcd", 2))
        for _ in range(100)
    ]
    rows += [(15, 100 + time, ["abcd"[time // 20]]) for time in range(80)]
    df = create_local_df(session, rows, SCHEMA)
    result_df = frequent_sequences(df, "card", "time", 0.1, max_items=4)
    assert_same_rows(result_df.drop("support"), mine_with_prefix_span(df, 0.1))


def test_purchase_sequences_match_prefix_span(spark, data_dir):
    baskets_df = clean_baskets(read_table(spark, data_dir, "basket_lines"), "line")
    df = baskets_df.selectExpr("card_id AS card", "sold_at AS time", "items")
    n_cards = df.dropna().select("card").distinct().count()
    expected = [
        (
            "  ".join(map(" ".join, seq)),
            len(seq),
            sum(map(len, seq)),
            freq,
            freq / n_cards,
        )
        for seq, freq in mine_with_prefix_span(df, 0.1)
    ]
    assert_same_rows(baskets.purchase_sequences(spark, data_dir), expected)


def test_empty_input_returns_no_sequences(spark):
    assert frequent_sequences(
        create_local_df(spark, [], SCHEMA), "card", "time", 0.1, 4
    ).isEmpty()
