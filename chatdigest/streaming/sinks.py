"""Streaming sinks. Each sink function starts a query and returns it."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from chatdigest.operators.ingest import encode_messages
from chatdigest.schemas import DOCUMENT
from chatdigest.sources import files
from chatdigest.sources.index import append_to_index, create_index
from chatdigest.sources.keyed import KeyedTable
from chatdigest.sources.scratch import cached
from chatdigest.sources.tables import append_load, load_path, read_table
from chatdigest.sources.text_log import append_log
from chatdigest.sources.topic import TopicWriter
from chatdigest.streaming.runner import (
    CATCH_UP,
    BatchWriter,
    Pace,
    start_foreach_batch,
    start_stateful,
)

FLUSH_INTERVAL = "3 seconds"

_CONSOLE_TOTALS = {
    "records": "count(*)",
    "no_text": "count_if(text IS NULL OR text = '')",
    "undated": "count_if(timestamp IS NULL)",
    "text_chars": "sum(text_length)",
    "summary_chars": "sum(summary_length)",
}


@dataclass(frozen=True)
class Display:
    """Console output options: ``rows`` limits the rows shown per batch, and ``cut`` truncates values to 20 characters."""

    rows: int = 20
    cut: bool = True

    def show(self, batch_df: DataFrame, load_id: str) -> None:
        """Print a batch's load ID, row count and first rows."""
        print(f"Batch {load_id}: {batch_df.count()} rows")
        batch_df.show(self.rows, truncate=self.cut)


def publish_to_topic(
    messages_df: DataFrame, topic: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Append each message to a topic as one keyless JSON record."""
    writer = pace.writer(encode_messages(messages_df), checkpoint, FLUSH_INTERVAL)
    return start_foreach_batch(
        writer, TopicWriter(messages_df.sparkSession, topic).append
    )


def index_sink(
    documents_df: DataFrame, index_path: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Append documents to an index exactly once, creating the index if it doesn't exist.

    Spark's built-in file sink isn't used because its commit log would hide files that batch jobs wrote to the index.
    """
    create_index(documents_df.sparkSession, index_path)
    return start_foreach_batch(
        pace.writer(documents_df, checkpoint),
        lambda batch_df, load_id: append_to_index(batch_df, index_path, load_id),
    )


def text_log_sink(
    documents_df: DataFrame, log_path: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Append one line per document to a text log, exactly once."""
    files.make_folder(documents_df.sparkSession, log_path)
    return start_foreach_batch(
        pace.writer(documents_df, checkpoint),
        lambda batch_df, load_id: append_log(batch_df, log_path, load_id),
    )


def console_sink(
    documents_df: DataFrame,
    checkpoint: str,
    pace: Pace = CATCH_UP,
    display: Display = Display(),
) -> StreamingQuery:
    """Print each micro-batch and save its totals in the checkpoint directory for :func:`read_console_totals`."""
    files.make_folder(documents_df.sparkSession, f"{checkpoint}/totals")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            display.show(batch_df, load_id)
            totals_df = batch_df.agg(
                *(
                    expr(agg_expr).alias(name)
                    for name, agg_expr in _CONSOLE_TOTALS.items()
                )
            )
            append_load(totals_df, f"{checkpoint}/totals", load_id)

    return start_foreach_batch(pace.writer(documents_df, checkpoint), write_batch)


def read_console_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return one row of totals for all console sink input, printed or not: documents, missing texts and timestamps, and lengths."""
    batch_totals_df = read_table(
        spark,
        f"{checkpoint}/totals",
        ", ".join(f"{name} bigint" for name in _CONSOLE_TOTALS),
    )
    return batch_totals_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _CONSOLE_TOTALS)
    )


def connector_sink(
    stream_df: DataFrame,
    connector: str,
    options: Mapping[str, str],
    checkpoint: str,
    pace: Pace = CATCH_UP,
    target: str | None = None,
) -> StreamingQuery:
    """Append rows to ``target`` via any streaming connector, such as a search engine's. Fails if the connector is missing."""
    return (
        pace.writer(stream_df, checkpoint)
        .format(connector)
        .options(**options)
        .start(target)
    )


def fan_out(
    documents_df: DataFrame,
    index_path: str,
    log_path: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
    display: Display = Display(),
) -> StreamingQuery:
    """Write the same documents to an index, a text log and the console.

    Each batch is read back from the index for the log and the console, so the summarizer runs once per
    message and the outputs stay consistent even after a failure between writes. A single query serves all
    three sinks: it fails if any write fails, and completes the batch's missing writes on restart.
    """
    create_index(documents_df.sparkSession, index_path)
    files.make_folder(documents_df.sparkSession, log_path)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        append_to_index(batch_df, index_path, load_id)
        indexed_df = read_table(
            batch_df.sparkSession, load_path(index_path, load_id), DOCUMENT
        )
        append_log(indexed_df, log_path, load_id)
        display.show(indexed_df, load_id)

    return start_foreach_batch(pace.writer(documents_df, checkpoint), write_batch)


def upsert_sink(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    pace: Pace = CATCH_UP,
    upsert: BatchWriter | None = None,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch.

    Pass ``upsert`` to override the default upsert when the table's rows are derived from those changes.
    """

    def write_batch(changed_df: DataFrame, load_id: str) -> None:
        if table.version_of(load_id) is None:
            (upsert or table.upsert)(changed_df, load_id)
        else:
            # This batch is already in the table, but Spark commits its state only if the batch is evaluated.
            changed_df.write.format("noop").mode("append").save()

    return start_stateful(aggregated_df, checkpoint, pace, write_batch)
