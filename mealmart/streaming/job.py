"""Base class and state store configuration for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mealmart.operators.frames import create_local_df
from mealmart.runtime import files, scratch
from mealmart.schemas import Feed, as_ddl
from mealmart.session import temporary_settings
from mealmart.sinks.keyed import KeyedTable
from mealmart.sinks.partitioned import PartitionedTable

# An order may be redelivered at any time, so deduplication state is never evicted by a watermark.
# RocksDB keeps that state off-heap, and only its changelog is uploaded after each batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(eq=False)
class FeedJob(ABC):
    """Streams Parquet files from `inbox` and maintains a table under `output_dir`.

    The checkpoint is stored next to the table, so a job restarted with the same `output_dir`
    resumes where it stopped. Spark then replays the uncommitted batch, so `apply_batch` must be
    idempotent.
    """

    feed: ClassVar[Feed]
    table_type: ClassVar[type[KeyedTable | PartitionedTable]] = KeyedTable

    spark: SparkSession
    inbox: str
    output_dir: str

    @property
    def table_path(self) -> str:
        return files.join(self.output_dir, "table")

    @property
    def table(self) -> KeyedTable | PartitionedTable:
        return self.table_type(self.spark, self.table_path)

    @property
    def checkpoint_path(self) -> str:
        return files.join(self.output_dir, "checkpoint")

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def create_table(self, empty_df: DataFrame) -> None:
        """Create the table before the first batch. `empty_df` has `transform`'s output schema."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the table with one micro-batch of `transform` output."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def start(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int = 10_000,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Poll for files every `trigger_interval`, or, if unset, process available files and stop.

        Args:
            state_partitions: Number of state store partitions. Defaults to the session's shuffle
                partition count and cannot be changed after the first run.
        """
        schema = as_ddl(self.feed.columns)
        if not self.table_type.exists(self.spark, self.table_path):
            self.create_table(self.transform(create_local_df(self.spark, [], schema)))
        stream_df = (
            self.spark.readStream.schema(schema)
            .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
            # Files moved into the inbox keep their modification time; don't skip them as too old.
            .option("maxFileAge", "36500d")
            .parquet(self.inbox)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .trigger(**trigger)
        )
        with temporary_settings(
            self.spark, _state_settings(self.spark, state_partitions)
        ):
            return writer.foreachBatch(self._process).start(
                checkpointLocation=self.checkpoint_path
            )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch and apply it in the job's own session.

        Stateful operators then run once regardless of how often the batch is read, and downstream
        joins can use adaptive query execution, which Spark disables in stateful streams.
        """
        with scratch.scope(self.spark):
            path = files.join(scratch.new_folder(self.spark, "batch"), "rows")
            batch_df.write.parquet(path)
            self.apply_batch(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id
            )


def _state_settings(spark: SparkSession, n_partitions: int | None) -> dict[str, str]:
    """Return the state store settings, with session values taking precedence over the defaults."""
    settings = {
        name: spark.conf.get(name, default) for name, default in _STATE_DEFAULTS.items()
    }
    if n_partitions:
        settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    return settings
