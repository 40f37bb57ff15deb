"""Logistic regression, linear SVM and random forest pipelines over numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.operators.models.scorecard import Scorecard

REG_PARAM = 0.01
RAW_OUTPUTS = ("features", "rawPrediction")


def assemble_features(
    df: DataFrame, cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble ``cols``, in the given order, into an unscaled feature vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=output_col).transform(df)


def fit_logistic(
    train: DataFrame,
    cols: Sequence[str],
    label: str,
    reg_param: float = REG_PARAM,
    max_iter: int = 1000,
) -> PipelineModel:
    """Fit an L2-regularized logistic regression.

    The objective is mean log loss plus ``reg_param / 2`` times the squared standardized weights.
    """
    estimator = LogisticRegression(regParam=reg_param, maxIter=max_iter, tol=1e-7)
    return _fit(estimator, train, cols, label)


def fit_scorecard(train: DataFrame, cols: Sequence[str], label: str) -> Scorecard:
    """Fit a model with ``fit_logistic`` and return its weights as a scorecard."""
    return Scorecard.from_model(fit_logistic(train, cols, label))


def fit_linear_svm(
    train: DataFrame,
    cols: Sequence[str],
    label: str,
    reg_param: float = REG_PARAM,
    max_iter: int = 10,
) -> PipelineModel:
    """Fit a linear SVM for at most ``max_iter`` iterations.

    The objective is mean hinge loss plus the L2 penalty of ``fit_logistic``. This is fast and
    classifies well, but does not converge to the optimum; see ``converged_svm``.
    """
    estimator = LinearSVC(regParam=reg_param, maxIter=max_iter)
    return _fit(estimator, _with_binary_label_metadata(train, label), cols, label)


def fit_random_forest(
    train: DataFrame, cols: Sequence[str], label: str, seed: int = 42, **params
) -> PipelineModel:
    """Fit a random forest.

    ``params`` override Spark's defaults of 20 bootstrapped trees, depth 5 and 32 bins. Rows are
    sampled per partition, so the same partitioning and seed give the same forest.
    """
    estimator = RandomForestClassifier(seed=seed, **params)
    return _fit(estimator, _with_binary_label_metadata(train, label), cols, label)


def score(model: PipelineModel, df: DataFrame, include_raw: bool = False) -> DataFrame:
    """Add the class 1 ``probability`` (``margin`` for an SVM) and the ``prediction``.

    ``include_raw`` also adds the vector columns ``features`` and ``rawPrediction``, the model's raw
    output for each of the two classes.
    """
    classifier = model.stages[-1]
    output_cols = [*df.columns, *RAW_OUTPUTS] if include_raw else df.columns
    base_df = model.transform(df).select(*output_cols) if include_raw else df
    if isinstance(classifier, LinearSVCModel):
        scored = base_df.withColumn("margin", Scorecard.from_model(model).margin())
        return scored.withColumn("prediction", F.expr("double(margin > 0)"))
    if isinstance(classifier, LogisticRegressionModel):
        scored = base_df.withColumn(
            "probability", Scorecard.from_model(model).probability()
        )
    else:
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        scored = model.transform(df).select(*output_cols, probability)
    return scored.withColumn("prediction", F.expr("double(probability > 0.5)"))


def _with_binary_label_metadata(train: DataFrame, label: str) -> DataFrame:
    """Mark the label column as binary.

    This lets the SVM and the forest fit single-class data, and saves the forest a pass.
    """
    return train.withMetadata(label, {"ml_attr": {"type": "nominal", "num_vals": 2}})


def _fit(
    estimator: Estimator, train: DataFrame, cols: Sequence[str], label: str
) -> PipelineModel:
    df = train.select(*cols, label)
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
    try:
        model = Pipeline(stages=[assembler, estimator.setLabelCol(label)]).fit(df)
    except IllegalArgumentException as error:
        if df.isEmpty():
            raise ValueError("There are no rows to train on.") from error
        raise
    # Clear the training summary, which would serialize the session into every scoring task. In
    # Spark 4.1, a session that has ever used an Observation cannot be serialized.
    model.stages[-1]._java_obj.setSummary(train.sparkSession._jvm.scala.Option.empty())
    return model
