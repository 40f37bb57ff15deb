"""Base classes for streaming jobs: file source, checkpointing and run modes."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendcart.plans.workspace import is_single_machine
from lendcart.sources import files
from lendcart.sources.versioned import KeyedTable, VersionLog

# Late data is always accepted, so there is no watermark and state grows unbounded. Unless the
# session overrides these settings, state is stored off-heap and checkpointed incrementally.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MIN_CLUSTER_PARTITIONS = 200

# Maximum input size per micro-batch, which limits the work lost if the job is interrupted.
BATCH_BYTES = 64 << 30

# Backfill batches are also capped at this fraction of the table, to commit progress incrementally.
BACKFILL_FRACTION = 0.45
FILES_PER_BACKFILL_BATCH = 5


class StreamJob(ABC):
    """A job that streams a directory of Parquet files and stores its results under ``folder``.

    Spark's checkpoint records the input of each micro-batch, and ``write`` stores the output by
    batch ID. A job restarted on the same folder therefore resumes with exactly-once semantics,
    regardless of where it was interrupted.
    """

    feed_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        source_path: str,
        batch_bytes: int = BATCH_BYTES,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Stream ``source_path`` every ``interval`` (e.g. ``"1 minute"``), or until caught up.

        Each batch reads whole files totaling up to ``batch_bytes``, and always at least one file.
        """
        reader = self.spark.readStream.schema(self.feed_schema)
        writer = (
            self.transform(
                reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_path)
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _state_settings(self.spark):
            return writer.start()

    def catch_up(self, source_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Process all new files in ``source_path``, then stop and return the result."""
        self.start(source_path, batch_bytes).awaitTermination()
        return self.result()

    def backfill(self, table_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream an existing Parquet table through the job, in several batches of bounded size.

        The file source reads whole files, so if any file exceeds the batch size, the table is
        first rewritten as smaller files.
        """
        total_bytes, max_file_bytes = files.get_total_and_max_bytes(
            self.spark, table_path
        )
        batch_bytes = min(batch_bytes, int(BACKFILL_FRACTION * total_bytes) + 1)
        if max_file_bytes <= batch_bytes:
            return self.catch_up(table_path, batch_bytes)
        staging_log = VersionLog(
            self.spark, f"{self.folder}/backfill", self.feed_schema
        )
        batch_fraction = batch_bytes / total_bytes
        if staging_log.latest_version() < 0:
            source_df = self.spark.read.schema(self.feed_schema).parquet(table_path)
            rows_per_file = math.ceil(
                source_df.count() * batch_fraction / FILES_PER_BACKFILL_BATCH
            )
            staging_log.commit(0, source_df, maxRecordsPerFile=rows_per_file)
        # The staged copy compresses differently, so size batches as the same fraction of it.
        staged_bytes, _ = files.get_total_and_max_bytes(
            self.spark, staging_log.path_of(0)
        )
        return self.catch_up(
            staging_log.path_of(0), math.ceil(batch_fraction * staged_bytes)
        )


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts changed groups into a result table."""

    output_mode = "update"
    result_schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/result", self.result_schema, self.keys
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query inherits them."""
    # A stream's state partition count is permanent, and Spark never coalesces idle partitions.
    cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        cores if is_single_machine(spark) else max(cores, MIN_CLUSTER_PARTITIONS)
    )
    defaults = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
