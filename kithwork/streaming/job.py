"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithwork.files.folders import ensure_signature
from kithwork.files.parquet import read_table
from kithwork.files.scratch import ScratchFolder, tidy
from kithwork.session import SHUFFLE_PARTITIONS, get_shuffle_partitions, using_settings

# State without a watermark outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. The timestamp is fixed per batch and is stable on replay.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class StreamingJob(ABC):
    """Base class for jobs that incrementally update an output table from a stream.

    The table and checkpoint are stored under ``folder``. A job recreated with the same ``folder``
    resumes from the checkpoint. It must use the same ``parameters``, which are the values that its
    state depends on.
    """

    def __init__(self, source: DataFrame, folder: str, *parameters: int) -> None:
        self.spark = source.sparkSession
        self.source = source
        self.folder = folder
        ensure_signature(self.spark, folder, type(self).__name__, *parameters)

    @abstractmethod
    def updates(self) -> DataFrame:
        """Build the streaming transformation, which may be stateful."""

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch of ``updates`` to the data that ``apply`` needs."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output table. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the latest batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query in the background with a trigger interval such as ``"1 minute"``.

        Without an interval, the query processes all available data and then stops.
        """
        conf = self.spark.conf
        settings = {
            name: conf.get(name, value) for name, value in _STATE_SETTINGS.items()
        }
        settings[SHUFFLE_PARTITIONS] = str(get_shuffle_partitions(self.spark))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates().writeStream.outputMode("update").foreachBatch(self._process)
        )
        with using_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start().awaitTermination()
        return self.read()

    @tidy
    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated exactly once, however often `apply` reads it.
        # Reading it back in the job's own session also enables AQE, which streaming plans lack.
        reduced = self.condense(batch)
        scratch = ScratchFolder(self.spark)
        try:
            reduced.write.mode("append").parquet(scratch.path)
            self.apply(read_table(self.spark, scratch.path, reduced.schema), batch_id)
        finally:
            scratch.discard()
