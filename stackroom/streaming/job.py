"""Base class for streaming jobs, providing a directory for outputs and checkpoints and two exactly-once sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stackroom.session import parallel_file_listing, preferring

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STREAM_SETTINGS = {
    # Use RocksDB because state outgrows the heap. Joins use one store per partition; triggers upload only changes.
    STATE_STORE: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No output waits for the watermark, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # With isolation enabled, every query start launches its own Python workers and recompiles generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


class StreamJob(ABC):
    """A streaming job that stores outputs and checkpoints together under `path`, as neither is valid alone."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Build the job's writers for the given input streams without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the main output as of the last completed trigger."""

    def start(
        self, *streams: DataFrame, every: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start long-running queries with a processing-time trigger at the given interval."""
        return self._start(streams, processingTime=every)

    def run_available(self, *streams: DataFrame) -> None:
        """Resume from the checkpoints, process all available data, and stop."""
        with parallel_file_listing(self.spark):
            queries = self._start(streams, availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    def appended(self, name: str) -> DataFrame:
        """Read the committed rows of an output written by `_append`."""
        return self.spark.read.parquet(self._output(name))

    def _start(
        self, streams: Sequence[DataFrame], **trigger_options: str | bool
    ) -> list[StreamingQuery]:
        """Start all writers or none. Skip `STREAM_SETTINGS` if the session configures a different state store."""
        settings = (
            STREAM_SETTINGS
            if self.spark.conf.get(STATE_STORE, ROCKSDB) == ROCKSDB
            else {}
        )
        queries = []
        with preferring(self.spark, settings), ExitStack() as on_failure:
            for sink in self.sinks(*streams):
                queries.append(sink.trigger(**trigger_options).start())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def _output(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _append(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Build a writer for Spark's file sink, whose metadata log guarantees exactly-once output."""
        return (
            self._writer(name, df).format("parquet").option("path", self._output(name))
        )

    def _each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a `foreachBatch` writer.

        A restart can replay the last batch, so `process_batch` must commit with the batch ID as its `sequence`.
        """
        return self._writer(name, df).outputMode("update").foreachBatch(process_batch)

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.path}/checkpoints/{name}"
        )
