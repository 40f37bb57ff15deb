"""Tests for physical plans and the checkpoint, cache, bounded collect and skew helpers."""

from types import SimpleNamespace

import pytest

from lendcart.operators.distributions import value_counts, with_centered_ranks
from lendcart.operators.mining.baskets import clean_baskets
from lendcart.operators.mining.counting import partial_counts
from lendcart.plans import parallel
from lendcart.plans.bounded import collect_if_small, collect_bounded, create_local_df
from lendcart.plans.parallel import prepare_for_skew_join, repartition_if_small
from lendcart.plans.reuse import cached, materialize, store
from lendcart.plans.workspace import ensure_checkpoint_dir
from lendcart.queries import baskets, evaluation, preparation
from lendcart.sources.tables import read_table
from tests.support import get_physical_plan, collect_sorted_rows


def session_stub(master, conf):
    """Return a SparkSession stub with no checkpoint directory set."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    spark = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        ensure_checkpoint_dir(spark)
        == spark.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_falls_back_to_local_checkpoint_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session_stub("yarn", {}))
    local_session = session_stub("local[2]", {})
    assert ensure_checkpoint_dir(local_session) == ensure_checkpoint_dir(local_session)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    assert all(
        ensure_checkpoint_dir(spark) in path
        for path in store(spark.range(3)).inputFiles()
    )
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(17)) as df:
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_bounded_collect_enforces_row_limit_without_truncating(spark):
    assert collect_if_small(spark.range(3), 3).num_rows == 3
    assert collect_if_small(spark.range(4), 3) is None
    with pytest.raises(ValueError, match="at most 3 models"):
        collect_bounded(spark.range(4), "models", 3)


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_small(df) is df


@pytest.mark.parametrize(
    "query",
    [preparation.encode_records, preparation.split_train_test, baskets.split_baskets],
)
def test_narrow_transformations_avoid_shuffles_and_python_udfs(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert not any(
        node in plan for node in ("Exchange", "Python", "Arrow", "ExistingRDD")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(evaluation.confusion_metrics(spark, data_dir))
    assert (
        "struct<score_id:bigint,model_name:string,outcome:int,prediction:double>"
        in plan
    )
    assert "In(outcome, [0,1])" in plan


def test_top_n_applies_partial_limit_before_each_shuffle(spark, data_dir):
    plan = get_physical_plan(evaluation.riskiest_loans_per_branch(spark, data_dir))
    assert "row_number(), 1, Partial" in plan and "row_number(), 20, Partial" in plan


def test_partial_counts_and_recommendations_do_not_shuffle_baskets(spark, data_dir):
    baskets_df = clean_baskets(read_table(spark, data_dir, "basket_lines"), "line")
    candidates_df = create_local_df(spark, [(["bag", "milk"],)], "items array<string>")
    assert "Exchange" not in get_physical_plan(
        partial_counts(baskets_df, candidates_df)
    )
    assert "Exchange" not in get_physical_plan(
        baskets.rule_recommendations(spark, data_dir)
    )


def test_grouped_mining_reuses_basket_exchange(spark, data_dir):
    result_df = baskets.itemsets_per_store(spark, data_dir)
    result_df.collect()
    reused = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "ReusedExchange" in line
    ]
    assert any("items" in line for line in reused)


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(50_000, numPartitions=4).selectExpr(
        "id", "if(id < 99, id, 0) AS key"
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_hot_key_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(parallel, "ROWS_PER_SALT", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(5000).selectExpr("id", "if(id < 99, nullif(id, 7), 0) AS key")
    lookup_df = session.range(100).selectExpr("id % 50 AS key", "id AS value")
    joined_df = parallel.salted_join(df, lookup_df, "key", "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    task_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(n for _, n in task_counts_df.collect()) < 3000


def test_only_low_cardinality_feature_is_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = session.range(30_000).selectExpr(
        "double(id) AS income", "int(id % 3) AS history"
    )
    features = ["income", "history"]
    plan = get_physical_plan(
        with_centered_ranks(df, store(value_counts(df, features)), features)
    )
    joins = {
        line.split()[1]: line
        for line in plan.replace(":", "").splitlines()
        if "Join" in line
    }
    assert (
        "history" in joins["BroadcastHashJoin"] and "income" in joins["SortMergeJoin"]
    )
