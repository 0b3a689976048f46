"""Base class for streaming jobs, covering storage layout, exactly-once writes and triggers.

Posts may arrive years late and must still be counted, so no job sets a watermark. State is therefore kept on disk:
in RocksDB for Spark's streaming aggregations, and in the job's tables for everything else.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askmill.session import fallback_settings
from askmill.sources.scratch import Checkpoint
from askmill.sources.table import Table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    After a crash, Spark replays the last micro-batch. Every write is labelled with its batch ID, so tables
    that already committed the batch skip it and the others apply it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch of :meth:`transform`'s output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the tables. Safe to call while the stream is running."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process all available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: self.process(batch, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with fallback_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_expr: Column | None = None,
    ) -> Table:
        """Return a table stored under the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", schema, key, partition_expr)

    def staged(self, df: DataFrame) -> Checkpoint:
        """Materialize ``df`` and read it back in the job's own session.

        A stateful batch must be fully consumed even when its writes are skipped, and the session that
        ``foreachBatch`` provides has adaptive query execution (AQE) disabled.
        """
        return Checkpoint(df, self.spark)
