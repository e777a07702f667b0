"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfledger.session import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from shelfledger.sources.stored_table import StoredTable, TableLayout

# State never expires, so keep it off-heap in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder`, which must be accessible to all executors.

    Each micro-batch is committed to each table with a load ID derived from the batch ID. On restart, Spark replays the
    unfinished batch and tables that already have that load skip it, giving exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, StoredTable] = {}

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to read while the job is running."""

    def start(self, stream_df: DataFrame, every: str | None) -> StreamingQuery:
        """Start or resume the job with trigger interval `every`. If None, process all available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df, every=None).awaitTermination()
        return self.result()

    def table(self, name: str, layout: TableLayout) -> StoredTable:
        """Return the named table. The instance is cached so that each batch only looks up new commit markers."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, f"{self.folder}/{name}", layout
            )
        return self._tables[name]


class StatefulJob(StreamJob):
    """A streaming job that uses Spark's state store and writes its result to a single table.

    The number of state partitions is fixed on the first run: `state_partitions`, or the session's shuffle partition
    count by default. Aim for about one per core, since every partition is checkpointed on every batch.
    """

    layout: TableLayout

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self._state_partitions = state_partitions or get_shuffle_partitions(spark)

    def start(self, stream_df: DataFrame, every: str | None) -> StreamingQuery:
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        with session_settings(
            self.spark,
            settings | {SHUFFLE_PARTITIONS_SETTING: str(self._state_partitions)},
        ):
            return super().start(stream_df, every)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to commit for a micro-batch."""
        return batch_df

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        table = self.table("result", self.layout)
        if table.has_load(load_id):
            # Spark only commits state once the batch is consumed, so evaluate it even if the table already has it.
            batch_df.write.format("noop").save(mode="append")
        else:
            table.commit(load_id, self.changes(batch_df))

    def result(self) -> DataFrame:
        return self.table("result", self.layout).read()
