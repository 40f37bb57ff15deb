"""Tests for resuming a failed job and running an operator from the CLI."""

import pytest
from pyspark.errors import PySparkException

from lendcart.llm import queries
from lendcart.llm.__main__ import main
from lendcart.llm.stages import run_stages
from tests.support import assert_same_rows, collect_sorted_rows


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def test_failed_job_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    def run_job(first_stage, second_stage):
        return run_stages(
            spark,
            [("even", first_stage), ("long", second_stage)],
            data_dir,
            str(tmp_path),
        )

    failing_stage = make_filter_stage("assert_true(doc_id < 100) IS NULL")
    with pytest.raises(PySparkException):
        run_job(make_filter_stage("doc_id % 2 = 0"), failing_stage)
    partial_file = tmp_path / "long" / "0" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True, exist_ok=True)
    partial_file.write_text("half a file, made up for the test")

    tables = run_job(failing_stage, make_filter_stage("length(text) > 500"))
    expected = collect_sorted_rows(
        tables["documents"].filter("doc_id % 2 = 0 AND length(text) > 500")
    )
    assert list(tables) == ["documents", "even", "long"]
    assert_same_rows(tables["long"], expected)
    assert_same_rows(run_job(failing_stage, failing_stage)["long"], expected)
    assert partial_file.exists()


def test_cli_writes_operator_output(spark, data_dir, tmp_path):
    main(["quality_rules", data_dir, "--out", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        output_df, collect_sorted_rows(queries.quality_rules(spark, data_dir))
    )
