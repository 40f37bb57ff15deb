"""Retrain the scoring model and promote it only if it outperforms the live model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendcart.functions.losses import log_loss
from lendcart.loans import FEATURES, ID, LABEL, LOAN_SPEC, encode_loans
from lendcart.operators.models.newton import SegmentedTable, TrainingSpec
from lendcart.operators.models.scorecard import SCORECARD_SCHEMA, Scorecard
from lendcart.operators.records import select_valid_records, check_records
from lendcart.operators.splits import assign_splits, sides
from lendcart.plans.bounded import create_local_df
from lendcart.plans.reuse import cached
from lendcart.sources.versioned import VersionLog

CHAMPION, CHALLENGER = "champion", "challenger"

# ``release`` is the challenger's version, or null if a model was promoted without evaluation.
DECISION_SCHEMA = """
    release bigint, version bigint, model_name string, n_train bigint, n_test bigint,
    log_loss double, is_live boolean
"""


class ModelRegistry:
    """Versioned model store with a log of promotion decisions.

    A version is stored before any decision references it, and each decision commits atomically,
    so an interrupted job always leaves a usable live model. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self._spark = spark
        self._models = VersionLog(
            spark, f"{root_dir}/models", f"{SCORECARD_SCHEMA}, n_train bigint"
        )
        self._decisions = VersionLog(spark, f"{root_dir}/decisions", DECISION_SCHEMA)

    def add(self, version: int, scorecard: Scorecard, n_train: int) -> None:
        """Register a model version without promoting it."""
        weights_df = scorecard.to_frame(self._spark).withColumn(
            "n_train", F.lit(n_train)
        )
        self._models.commit(version, weights_df.coalesce(1))

    def load(self, version: int | None = None) -> Scorecard:
        """Load a model version, defaulting to the live one."""
        version = self.live_version() if version is None else version
        if version not in self._models.versions():
            raise LookupError(f"The registry has no version {version}.")
        return Scorecard.load(self._spark, self._models.path_of(version))

    def n_train(self, version: int) -> int:
        """Return the training row count of a model version."""
        return self._models.read_version(version).first().n_train

    def live_version(self) -> int | None:
        """Return the version used for scoring, or ``None`` for a new registry."""
        live_row = self._decisions.read_latest().filter("is_live").first()
        return live_row and live_row.version

    def test_results(self, release: int) -> DataFrame:
        """Return a release's champion and challenger results; empty if no decision was logged."""
        return (
            self._decisions.read().filter(F.col("release") == release).drop("release")
        )

    def decide(self, rows: list[Row]) -> None:
        """Commit ``DECISION_SCHEMA`` rows, promoting the version marked ``is_live``."""
        decision_df = create_local_df(self._spark, rows, DECISION_SCHEMA).coalesce(1)
        self._decisions.commit(self._decisions.latest_version() + 1, decision_df)

    def make_live(self, version: int) -> None:
        """Promote a registered version without evaluating it."""
        self.load(version)
        self.decide(
            [Row(None, version, CHAMPION, self.n_train(version), None, None, True)]
        )

    def roll_back(self, version: int | None = None) -> int:
        """Roll back to ``version``, by default the one the live model was evaluated against."""
        if version is None:
            results_df = self.test_results(self.live_version())
            if not (
                previous_champion := results_df.filter(
                    F.col("model_name") == CHAMPION
                ).first()
            ):
                raise LookupError("The live model replaced no other.")
            version = previous_champion.version
        self.make_live(version)
        return version


def retrain_and_release(
    decided_df: DataFrame, intake_df: DataFrame, registry: ModelRegistry, version: int
) -> DataFrame:
    """Train a challenger as ``version``, compare it with the live model and return both results.

    The challenger trains on the decided loans and the decided, valid submissions in ``intake_df``,
    excluding the standard holdout. It is promoted if its log loss on the held-out submissions is
    strictly lower. A new registry is initialized with version 0, trained only on the decided loans.

    Both models are evaluated as loaded from the registry. An interrupted release can be retried.
    Rerunning a completed one only returns its results, so use a new ``version`` for each release.
    """
    if version < 1:
        raise ValueError("Releases are numbered from 1.")
    if not registry.test_results(version).isEmpty():
        return registry.test_results(version)
    with cached(_build_labelled_loans(decided_df, intake_df)) as loans_df:
        train_df, holdout_df = sides(loans_df)
        table = SegmentedTable(train_df, FEATURES, LABEL, segment="is_new")
        if registry.live_version() is None:
            registry.add(0, *_fit_scorecard(table, {False}))
            registry.make_live(0)
        versions = {CHAMPION: registry.live_version(), CHALLENGER: version}
        registry.add(
            version, *_fit_scorecard(table, {False, True}, start=registry.load())
        )
        loss_exprs = (
            F.avg(log_loss(registry.load(model_version).margin(), F.col(LABEL))).alias(
                name
            )
            for name, model_version in versions.items()
        )
        metrics = (
            holdout_df.filter("is_new")
            .agg(F.count("*").alias("n"), *loss_exprs)
            .first()
        )
    winner = (
        CHALLENGER
        if metrics.n and metrics[CHALLENGER] < metrics[CHAMPION]
        else CHAMPION
    )
    registry.decide(
        [
            Row(
                version,
                model_version,
                name,
                registry.n_train(model_version),
                metrics.n,
                metrics[name],
                name == winner,
            )
            for name, model_version in versions.items()
        ]
    )
    return registry.test_results(version)


def _build_labelled_loans(decided_df: DataFrame, intake_df: DataFrame) -> DataFrame:
    submissions_df = select_valid_records(
        check_records(intake_df, LOAN_SPEC), "submission_id"
    ).distinct()
    historical_df = encode_loans(decided_df).withColumn("is_new", F.lit(False))
    new_df = submissions_df.drop("submission_id").withColumn("is_new", F.lit(True))
    return assign_splits(historical_df.unionByName(new_df), key=ID).drop(ID, "bucket")


def _fit_scorecard(
    table: SegmentedTable, is_new_values: set[bool], start: Scorecard | None = None
) -> tuple[Scorecard, int]:
    if not (segments := sorted(is_new_values & table.segments.keys())):
        raise ValueError("There are no rows to train on.")
    return (
        table.fit_one(TrainingSpec(segments, start=start)).scorecard,
        table.moments(segments).n_rows,
    )
