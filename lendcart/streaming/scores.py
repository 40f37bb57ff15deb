"""Streaming aggregations over the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.evaluation import SCORE_ORDER
from lendcart.operators.reporting import has_label_and_prediction, risk_list
from lendcart.sources import schemas
from lendcart.streaming.base import AggregateJob
from lendcart.streaming.deliveries import first_deliveries


class CurrentRisk(AggregateJob):
    """Track the latest risk category per model and loan, and whether it has ever changed."""

    feed_schema = schemas.SCORED_LOANS
    keys = ("model_name", "loan_id")
    result_schema = """
        model_name string, loan_id string, score_id bigint, risk_list string, n_scores bigint,
        changed boolean
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter("loan_id IS NOT NULL AND prediction IN (0, 1)")
        scores_df = valid_df.select(*self.keys, *SCORE_ORDER, "prediction")
        latest_score = F.max(F.struct(*SCORE_ORDER, "prediction"))
        grouped_scores = first_deliveries(scores_df, "score_id").groupBy(*self.keys)
        return grouped_scores.agg(
            latest_score["score_id"].alias("score_id"),
            risk_list(latest_score["prediction"], risky_value=0).alias("risk_list"),
            F.count("*").alias("n_scores"),
            F.expr("min(prediction) < max(prediction) AS changed"),
        )


class DailyAccuracy(AggregateJob):
    """Aggregate predicted risk counts and accuracy by model and scoring date."""

    feed_schema = schemas.SCORED_LOANS
    keys = ("model_name", "scored_on")
    result_schema = """
        model_name string, scored_on date, n_scores bigint, n_risky bigint, n_not_risky bigint,
        n_judged bigint, accuracy double
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scores_df = stream_df.selectExpr(
            "score_id",
            "model_name",
            "date(scored_at) AS scored_on",
            "outcome",
            "prediction",
        )
        is_correct = F.when(
            has_label_and_prediction(), F.expr("double(outcome = prediction)")
        )
        return (
            first_deliveries(scores_df, "score_id")
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n_scores"),
                F.expr("count_if(prediction = 0) AS n_risky"),
                F.expr("count_if(prediction = 1) AS n_not_risky"),
                F.count(is_correct).alias("n_judged"),
                F.avg(is_correct).alias("accuracy"),
            )
        )
