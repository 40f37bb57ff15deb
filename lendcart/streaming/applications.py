"""Streaming jobs that monitor and score incoming loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.jobs.applications import train_scorecard
from lendcart.loans import LOAN_SPEC
from lendcart.operators.models.scorecard import SCORECARD_SCHEMA, Scorecard
from lendcart.operators.records import (
    select_valid_records,
    check_records,
    select_rejected_rows,
)
from lendcart.plans.parallel import run_concurrently
from lendcart.plans.reuse import materialize
from lendcart.sources import schemas
from lendcart.sources.versioned import CompactedLog, VersionLog
from lendcart.streaming.base import AggregateJob, StreamJob
from lendcart.streaming.deliveries import first_deliveries


class IntakeQuality(AggregateJob):
    """Count daily submissions that have missing features, have invalid numbers or are valid."""

    feed_schema = schemas.LOAN_INTAKE
    keys = ("submitted_on",)
    result_schema = """
        submitted_on date, n_submissions bigint, n_incomplete bigint, n_bad_number bigint,
        n_usable bigint
    """

    def transform(self, feed: DataFrame) -> DataFrame:
        validated = check_records(feed, LOAN_SPEC, required=LOAN_SPEC.features)
        df = validated.selectExpr(
            "submission_id", "date(submitted_at) AS submitted_on", "status"
        )
        return (
            first_deliveries(df, "submission_id")
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n_submissions"),
                F.expr("count_if(status = 'incomplete') AS n_incomplete"),
                F.expr("count_if(status = 'bad_number') AS n_bad_number"),
                F.expr("count_if(status = 'ok') AS n_usable"),
            )
        )


class ApplicationScoring(StreamJob):
    """Score each valid submission once and quarantine invalid submissions.

    The model is trained on the labeled loans in ``decided`` the first time ``folder`` is used.
    Restarts reuse the saved model, even if the training data has changed.
    """

    feed_schema = schemas.LOAN_INTAKE
    score_schema = (
        "submission_id bigint, loan_id string, probability double, prediction double"
    )

    def __init__(self, spark: SparkSession, folder: str, decided: DataFrame):
        super().__init__(spark, folder)
        self._scores = CompactedLog(spark, f"{folder}/scores", self.score_schema)
        self._quarantine = CompactedLog(
            spark, f"{folder}/quarantine", f"{self.feed_schema}, status string"
        )
        model_log = VersionLog(spark, f"{folder}/model", SCORECARD_SCHEMA)
        if model_log.latest_version() < 0:
            model_log.commit(0, train_scorecard(decided).to_frame(spark).coalesce(1))
        self.scorecard = Scorecard.load(spark, model_log.path_of(0))

    def transform(self, feed: DataFrame) -> DataFrame:
        deduplicated = first_deliveries(feed, "submission_id")
        return check_records(deduplicated, LOAN_SPEC, required=LOAN_SPEC.features)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        validated = materialize(batch)
        scores = (
            select_valid_records(validated, "submission_id")
            .withColumn("probability", self.scorecard.probability())
            .withColumn("prediction", F.expr("double(probability > 0.5)"))
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._scores.commit(batch_id, scores),
                lambda: self._quarantine.commit(
                    batch_id, select_rejected_rows(validated)
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._scores.read()

    def quarantined(self) -> DataFrame:
        """Return the raw submissions that failed validation, with their ``status``."""
        return self._quarantine.read()
