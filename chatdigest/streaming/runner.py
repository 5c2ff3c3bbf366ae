"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chatdigest.session import default_settings
from chatdigest.sources.tables import MAX_FILE_AGE, stream_table
from chatdigest.sources.topic import topic_source

# Takes a micro-batch and a load ID. The ID is stable when a batch is retried after a failure and unique
# across all batches and queries, so writes keyed on it are exactly-once.
BatchWriter = Callable[[DataFrame, str], object]

# Late rows must be counted, so state is never evicted. RocksDB keeps it on disk and checkpoints only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limits for a job, which runs indefinitely or until the available input is processed.

    ``interval``, such as ``"1 minute"``, overrides the job's default trigger interval when ``continuous``
    is set. Each batch writes a new load, so a longer interval produces fewer, larger files.

    ``files_per_batch`` limits the batch size for tables, and ``records_per_batch`` for Kafka. If
    ``partitions`` is set, each batch is repartitioned first, which a slow summarizer needs for parallelism.
    """

    continuous: bool = False
    files_per_batch: int | None = None
    interval: str | None = None
    records_per_batch: int | None = None
    partitions: int | None = None
    max_file_age: str = MAX_FILE_AGE

    def table(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table as a stream with these settings."""
        return self._dealt(
            stream_table(spark, path, schema, self.files_per_batch, self.max_file_age)
        )

    def topic(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic as a stream with these settings."""
        return self._dealt(
            topic_source(
                spark,
                topic,
                self.files_per_batch,
                self.records_per_batch,
                self.max_file_age,
            )
        )

    def writer(
        self, stream_df: DataFrame, checkpoint: str, default_interval: str = "0 seconds"
    ) -> DataStreamWriter:
        """Return a stream writer with the checkpoint location and trigger configured."""
        trigger = (
            {"processingTime": self.interval or default_interval}
            if self.continuous
            else {"availableNow": True}
        )
        return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )

    def _dealt(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.repartition(self.partitions) if self.partitions else stream_df


CATCH_UP = Pace()
CONTINUOUS = Pace(continuous=True)


def start_foreach_batch(
    writer: DataStreamWriter, write_batch: BatchWriter
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its load ID."""
    # The query ID is stored in the checkpoint, so it is stable across restarts. It is only available after start().
    query_id: Future[str] = Future()
    query = writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(
            batch_df, f"{query_id.result()}-{batch_id:010d}"
        )
    ).start()
    query_id.set_result(query.id)
    return query


def start_stateful(
    stream_df: DataFrame, checkpoint: str, pace: Pace, write_batch: BatchWriter
) -> StreamingQuery:
    """Run an aggregation in update mode via :func:`start_foreach_batch`, using RocksDB unless the session sets a state store."""
    with _query_start_lock, default_settings(
        stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS
    ):
        return start_foreach_batch(
            pace.writer(stream_df, checkpoint).outputMode("update"), write_batch
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
