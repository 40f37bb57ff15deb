"""Tests for retraining, releasing and rolling back the scoring model."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendcart.jobs.releases import ModelRegistry, retrain_and_release
from lendcart.queries import modelling, preparation_sql
from lendcart.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture
def tables(spark, medium_dir):
    """Return historical loans and an all-approved intake, a shift only a retrained model learns."""
    intake_df = read_table(spark, medium_dir, "loan_intake").withColumn(
        "loan_status", F.lit("Y")
    )
    return read_table(spark, medium_dir, "bank_risk"), intake_df


def test_champion_and_challenger_log_loss_match_reference_optima(
    spark, any_dir, tmp_path
):
    intake = (
        connect_duckdb(any_dir)
        .sql(f"""SELECT *, {preparation_sql.split_bucket_sql("loan_id")} AS bucket
            FROM ({preparation_sql.ENCODED_SUBMISSIONS}) WHERE status = 'ok'""")
        .df()
    )
    base_train, _ = brute_force.load_train_test(any_dir)
    full_train = pd.concat([base_train, intake[intake.bucket < 9000]])
    test = intake[intake.bucket >= 9000]
    optima = map(brute_force.logistic_optimum, (base_train, full_train))
    champion_loss, challenger_loss = (
        brute_force.log_loss(weights, test) for weights in optima
    )
    expected = [
        (
            "champion",
            len(base_train),
            len(test),
            champion_loss,
            challenger_loss >= champion_loss,
        ),
        (
            "challenger",
            len(full_train),
            len(test),
            challenger_loss,
            challenger_loss < champion_loss,
        ),
    ]
    assert_same_rows(
        modelling.retrain_and_release(spark, any_dir, str(tmp_path)), expected, 1e-6
    )
    assert ModelRegistry(spark, str(tmp_path)).live_version() == int(
        challenger_loss < champion_loss
    )


def test_rollback_restores_previous_model_and_retains_both_versions(
    spark, tables, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    retrain_and_release(*tables, registry, version=1)
    assert registry.roll_back() == 0
    retrain_and_release(*tables, registry, version=1)
    assert registry.load() == registry.load(0) != registry.load(1)
    with pytest.raises(LookupError, match="replaced no other"):
        registry.roll_back()
    with pytest.raises(LookupError, match="no version 7"):
        registry.roll_back(7)


def test_champion_stays_live_when_test_set_is_empty(spark, tables, tmp_path):
    historical_df, intake_df = tables
    result_df = retrain_and_release(
        historical_df, intake_df.limit(0), ModelRegistry(spark, str(tmp_path)), 1
    )
    expected = [("challenger", 0, None, False), ("champion", 0, None, True)]
    assert (
        collect_sorted_rows(
            result_df.select("model_name", "n_test", "log_loss", "is_live")
        )
        == expected
    )
