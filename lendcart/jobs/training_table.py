"""Encoded training table, updated incrementally as applications are decided or amended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcart.loans import ID, LOAN_SPEC, SUBMISSION_ORDER, encode_loans
from lendcart.operators.ordering import latest_per_key
from lendcart.operators.records import select_valid_records, check_records
from lendcart.plans.parallel import prepare_for_skew_join
from lendcart.sources.versioned import KeyedTable, VersionLog


class TrainingTable:
    """Merge-on-read table: a large immutable base plus amendments that override it by loan id.

    A merge never reads or rewrites the base. Merges commit atomically, so an interrupted merge
    leaves the table readable and is safe to retry.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self._base = VersionLog(spark, f"{root_dir}/base", LOAN_SPEC.schema)
        self._amendments = KeyedTable(
            spark,
            f"{root_dir}/amendments",
            f"{LOAN_SPEC.schema}, submitted_at timestamp_ntz, submission_id bigint",
            [ID],
        )

    def initialize(self, decided_df: DataFrame) -> None:
        """Write the complete rows of a loan table as the base, unless it already exists."""
        if self._base.latest_version() < 0:
            self._base.commit(0, encode_loans(decided_df))

    def merge(self, intake_df: DataFrame) -> DataFrame:
        """Upsert each loan's latest complete, valid submission if it is newer than the stored one.

        Returns the changed rows. Merges are idempotent and order-independent.
        """
        valid_df = select_valid_records(
            check_records(intake_df, LOAN_SPEC), *SUBMISSION_ORDER
        )
        latest_df = latest_per_key(valid_df, [ID], SUBMISSION_ORDER)
        ordering_key = F.struct(*SUBMISSION_ORDER)
        stored_df = (
            self._amendments.read().select(ID, ordering_key).toDF("stored_id", "stored")
        )
        is_stale = (F.col(ID) == F.col("stored_id")) & (ordering_key <= F.col("stored"))
        updates_df = latest_df.join(stored_df, is_stale, "left_anti")
        return self._amendments.upsert(
            self._amendments.latest_version() + 1, updates_df
        )

    def read(self) -> DataFrame:
        """Return all records with the ``submission_id`` that amended them, or null if unamended."""
        amended_df = self._amendments.read().drop("submitted_at")
        unchanged_df = self._base.read().join(
            prepare_for_skew_join(amended_df.select(ID)), ID, "left_anti"
        )
        return unchanged_df.unionByName(amended_df, allowMissingColumns=True)
