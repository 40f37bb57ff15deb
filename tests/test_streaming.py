"""Tests for streaming jobs, with helpers for simulating mid-batch failures and restarts."""

import datetime as dt

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendcart.operators.mining.baskets import clean_baskets
from lendcart.plans.bounded import create_local_df
from lendcart.queries import streams_sql
from lendcart.sources.tables import read_table, table_path
from lendcart.streaming.model_refresh import ModelRefresh
from lendcart.streaming.scores import DailyAccuracy
from tests import brute_force
from tests.support import assert_matches_sql, collect_sorted_rows, fail_on_nth_call


def count_committed_batches(job_dir):
    return len(list(job_dir.glob("checkpoint/commits/[0-9]*")))


def fail_before_second_commit(job, source_path):
    """Fail the second batch between its write and its commit, so Spark replays it on restart."""
    expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
    with fail_on_nth_call(job, "write", 2, after=True), expect_failure:
        job.backfill(source_path)


def add_file_and_process(job, feed_dir, rows):
    """Append the rows to the feed as one Parquet file and process all available input."""
    batch_df = create_local_df(job.spark, rows, job.feed_schema)
    batch_df.coalesce(1).write.mode("append").parquet(str(feed_dir))
    return job.catch_up(str(feed_dir))


def relative_optimality_gap(model_df, train):
    weights = model_df.toPandas().set_index("term").weight
    model_loss, optimal_loss = (
        brute_force.log_loss(candidate, train) + brute_force.penalty(candidate, train)
        for candidate in (weights, brute_force.logistic_optimum(train))
    )
    return model_loss / optimal_loss - 1


def test_model_is_retrained_only_on_drift(spark, medium_dir, tmp_path):
    feed_dir = tmp_path / "loan_intake.parquet"
    feed_dir.mkdir()
    job = ModelRefresh(spark, str(tmp_path / "job"))
    intake = pd.read_parquet(table_path(medium_dir, "loan_intake"))
    schema = pq.read_schema(table_path(medium_dir, "loan_intake"))
    flipped_labels = intake.assign(
        loan_status=intake.loan_status.map({"Y": "N", "N": "Y"})
    )
    unlabeled = intake.assign(loan_status=None)
    weights = []
    for batch_id, batch in enumerate([unlabeled, intake, intake, flipped_labels]):
        renumbered = batch.assign(submission_id=batch.submission_id * 10 + batch_id)
        pq.write_table(
            pa.Table.from_pandas(renumbered, schema), feed_dir / f"{batch_id}.parquet"
        )
        weights.append(collect_sorted_rows(job.catch_up(str(feed_dir)).drop("n_train")))
    assert [] == weights[0] != weights[1] == weights[2] != weights[3]
    labeled = brute_force.usable_submissions(str(tmp_path)).dropna(subset="outcome")
    assert relative_optimality_gap(job.result(), labeled) < 1e-9


def test_multi_file_backfill_reads_in_place_and_respects_batch_bytes(
    spark, awkward_dir, tmp_path
):
    log_dir = str(tmp_path / "log")
    read_table(spark, awkward_dir, "scored_loans").repartition(5).write.parquet(log_dir)
    max_file_size = max(
        part_file.stat().st_size for part_file in tmp_path.glob("log/*.parquet")
    )
    result_df = DailyAccuracy(spark, str(tmp_path / "job")).backfill(
        log_dir, batch_bytes=max_file_size
    )
    assert_matches_sql(result_df, streams_sql.DAILY_ACCURACY, awkward_dir)
    assert count_committed_batches(tmp_path / "job") == 5
    assert not (tmp_path / "job" / "backfill").exists()


def test_deduplicates_scores_before_shuffle(spark, awkward_dir, tmp_path):
    single_score_df = read_table(spark, awkward_dir, "scored_loans").limit(1)
    duplicates_df = single_score_df.selectExpr("*", "explode(sequence(1, 5000))").drop(
        "col"
    )
    duplicates_df.write.parquet(str(tmp_path / "feed"))
    job = DailyAccuracy(spark, str(tmp_path / "job"))
    query = job.start(str(tmp_path / "feed"))
    query.awaitTermination()
    metrics = [operator.customMetrics for operator in query.lastProgress.stateOperators]
    assert [
        m["numDroppedDuplicateRows"] for m in metrics if "numDroppedDuplicateRows" in m
    ] == [0]
    assert collect_sorted_rows(job.result().select("n_scores")) == [(1,)]
