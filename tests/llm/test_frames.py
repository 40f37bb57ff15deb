"""Tests for bounded sampling, lookup joins and Bloom filters."""

import pytest
from pyspark.sql import functions as F

from lendcart.llm import frames
from tests.llm.corpus import frame
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins disabled, so only explicit hints apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_df, second_df = (
        frames.bounded_sample(spark.range(0, 5000, 1, n), 100, "id") for n in (1, 7)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert first_df.count() == 100


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_FILE_BYTES"])
def test_lookup_is_broadcast_only_within_size_limits(unaided, monkeypatch, limit):
    def uses_broadcast_join():
        joined_df = frames.semi_join(unaided.range(99), F.col("id"), unaided.range(50))
        return "SortMergeJoin" not in get_physical_plan(joined_df)

    assert uses_broadcast_join()
    monkeypatch.setattr(frames, limit, 49)
    assert not uses_broadcast_join()


def test_bloom_prefilter_keeps_matching_and_null_keys_with_few_false_positives(spark):
    keys_df = spark.range(20_000).select(
        "id", F.when(F.col("id") > 0, F.xxhash64("id")).alias("hash")
    )
    filtered_df = frames.bloom_prefilter(
        keys_df, "hash", keys_df.filter("id BETWEEN 1 AND 999")
    )
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() < 1010


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_BROADCAST_ROWS": 0},
        {"MAX_BROADCAST_ROWS": 0, "SIEVE_WORDS": 1},
        {"MAX_BROADCAST_ROWS": 0, "MAX_SIEVED_KEYS": 0},
    ],
    ids=["broadcast", "sieved", "crowded sieve", "shuffled"],
)
def test_join_lookup_matches_plain_join_for_every_strategy(
    unaided, monkeypatch, limits, how
):
    for name, value in limits.items():
        monkeypatch.setattr(frames, name, value)
    docs_df = frame(
        unaided, [(None, "no key"), *((i % 150, "text") for i in range(200))]
    )
    lookup_df = unaided.range(0, 180, 3).selectExpr(
        "nullif(id, 0) AS wanted", "-id AS found"
    )
    expected_df = docs_df.join(lookup_df, F.col("doc_id") == F.col("wanted"), how).drop(
        "wanted"
    )
    joined_df = frames.join_lookup(docs_df, F.col("doc_id"), lookup_df, how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_shuffles_few_unmatched_rows(
    unaided, monkeypatch, how
):
    def count_shuffled_rows(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        child_counts = (
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )
        return sum(child_counts, metric.get().value() if metric.isDefined() else 0)

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    unaided.conf.set("spark.sql.adaptive.enabled", False)
    lookup_df = unaided.range(1000).selectExpr("id", "-id AS found")
    joined_df = frames.join_lookup(unaided.range(50_000), F.col("id"), lookup_df, how)
    joined_df.collect()
    assert (
        2000
        <= count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan())
        < 2020
    )
