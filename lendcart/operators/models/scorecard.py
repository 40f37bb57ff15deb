"""A linear model represented as a human-readable table of weights for scoring in Spark."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.functions.losses import sigmoid
from lendcart.plans.bounded import collect_bounded, create_local_df

INTERCEPT = "intercept"
SCORECARD_SCHEMA = "term string, weight double"


@dataclass(frozen=True)
class Scorecard:
    """Weights of the unscaled features, keyed by column name, and an intercept."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def from_model(cls, model: PipelineModel) -> Scorecard:
        """Extract the weights of a fitted logistic regression or linear SVM."""
        assembler, classifier = model.stages
        weights = classifier.coefficients.toArray().tolist()
        return cls(dict(zip(assembler.getInputCols(), weights)), classifier.intercept)

    @classmethod
    def from_vector(cls, features: Sequence[str], vector: Sequence[float]) -> Scorecard:
        """Build a scorecard from the intercept-first list that the ``vector`` method returns."""
        intercept, *weights = map(float, vector)
        return cls(dict(zip(features, weights, strict=True)), intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load a scorecard from a Parquet table with ``term`` and ``weight`` columns."""
        weights = dict(
            collect_bounded(
                spark.read.schema(SCORECARD_SCHEMA).parquet(path), "weights"
            )
        )
        intercept = weights.pop(INTERCEPT)
        return cls(weights, intercept)

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the scorecard as a Parquet table that ``load`` can read."""
        self.to_frame(spark).coalesce(1).write.mode(mode).parquet(path)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per feature and one for the intercept."""
        terms = [*self.weights.items(), (INTERCEPT, self.intercept)]
        return create_local_df(spark, terms, SCORECARD_SCHEMA)

    def vector(self, features: Sequence[str]) -> list[float]:
        """Return the intercept followed by the weights of ``features``."""
        return [self.intercept, *(self.weights[name] for name in features)]

    def margin(self) -> Column:
        """Return the intercept plus weighted features (class 1 log odds for a logistic model)."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the class 1 probability of a logistic model."""
        return sigmoid(self.margin())


def build_scorecard_table(
    scorecard: Scorecard,
    train: DataFrame,
    label: str,
    loss_fn: Callable[[Column, Column], Column],
    reg_param: float,
) -> DataFrame:
    """Return the weights table with ``n_train`` and the regularized training ``objective``."""
    penalty = sum(
        F.coalesce(F.var_samp(name), F.lit(0.0)) * weight**2
        for name, weight in scorecard.weights.items()
    )
    objective = F.avg(loss_fn(scorecard.margin(), F.col(label))) + penalty * (
        reg_param / 2
    )
    n_train, objective_value = train.agg(F.count("*"), objective).first()
    return scorecard.to_frame(train.sparkSession).withColumns(
        {
            "n_train": F.lit(n_train).cast("bigint"),
            "objective": F.lit(objective_value).cast("double"),
        }
    )


def reason_codes(
    scorecard: Scorecard, df: DataFrame, baseline: DataFrame, id_col: str
) -> DataFrame:
    """Rank each row's features by how much they lower its margin relative to the baseline mean.

    A feature's ``contribution`` is its weight times its deviation from its mean in ``baseline``.
    Rank 1 is the strongest contribution towards class 0; ties keep the scorecard's feature order.
    """
    means = baseline.agg(*(F.avg(name) for name in scorecard.weights)).first()
    contributions = [
        F.struct(
            ((F.col(name) - mean) * weight).alias("contribution"),
            F.lit(position).alias("position"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
        )
        for position, ((name, weight), mean) in enumerate(
            zip(scorecard.weights.items(), means)
        )
    ]
    ranked = df.select(id_col, F.posexplode(F.sort_array(F.array(*contributions))))
    return ranked.select(
        id_col,
        "col.feature",
        "col.feature_value",
        "col.contribution",
        (F.col("pos") + 1).alias("reason_rank"),
    )
