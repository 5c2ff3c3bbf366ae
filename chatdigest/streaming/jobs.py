"""The bot's stages as streaming jobs: updates to topic, topic to index, index to replies.

Each function starts its job and returns the query; wait for it with :func:`chatdigest.streaming.runner.await_queries`.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.functions.times import DEFAULT_ZONE
from chatdigest.operators.delivery import Sender, deliver_replies, retry_failed_replies
from chatdigest.operators.documents import has_message_key
from chatdigest.operators.enrich import (
    enrich_messages,
    records_to_documents,
    to_search_documents,
)
from chatdigest.operators.ingest import decode_messages, updates_to_messages
from chatdigest.operators.replies import append_to_outbox, build_replies
from chatdigest.operators.rollup import DailyRollup
from chatdigest.operators.rows import earliest_per_key
from chatdigest.schemas import DOCUMENT, MESSAGE, MESSAGE_KEY, REPLY, UPDATE
from chatdigest.sources import files
from chatdigest.sources.index import reserve_sequence_range, append_to_index, read_index
from chatdigest.sources.scratch import materialize, scratch_scope
from chatdigest.sources.tables import append_load, stream_table
from chatdigest.streaming.runner import (
    CATCH_UP,
    Pace,
    start_foreach_batch,
    start_stateful,
    await_queries,
)
from chatdigest.streaming.sinks import (
    Display,
    connector_sink,
    console_sink,
    fan_out,
    index_sink,
    publish_to_topic,
)

POLL_INTERVAL = "5 seconds"

_MIN_OFFSET = -(2**63)


def producer_stream(
    spark: SparkSession,
    updates: str,
    topic: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish a message record for each raw update that contains a new text message."""
    return publish_to_topic(
        updates_to_messages(pace.table(spark, updates, UPDATE)), topic, checkpoint, pace
    )


def collector_stream(
    spark: SparkSession,
    messages: str,
    topic: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish posted message records unchanged."""
    return publish_to_topic(
        pace.table(spark, messages, MESSAGE), topic, checkpoint, pace
    )


def archive_stream(
    spark: SparkSession,
    topic: str,
    archive_path: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Copy a topic's records unchanged to a table to keep them beyond the broker's retention period."""
    files.make_folder(spark, archive_path)
    writer = pace.writer(pace.topic(spark, topic), checkpoint)
    return start_foreach_batch(
        writer, lambda records, load_id: append_load(records, archive_path, load_id)
    )


def summary_stream(
    spark: SparkSession,
    topic: str,
    index: str,
    checkpoint: str,
    summarizer: Summarizer = lead_summary,
    zone: str = DEFAULT_ZONE,
    log: str | None = None,
    pace: Pace = CATCH_UP,
    display: Display = Display(),
    connector: str | None = None,
    connector_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Decode, summarise and index every topic record. If ``log`` is set, also log and print it.

    If ``connector`` is set, ``index`` names an external search index, which is written through that connector
    with its options passed unchanged. When restarted from the same checkpoint, the job resumes after the last
    committed batch.
    """
    if connector and log:
        raise ValueError(
            "The log is fed from the library's own index, so it can't be combined with a connector"
        )
    records = pace.topic(spark, topic)
    if connector:
        documents = to_search_documents(records_to_documents(records, summarizer, zone))
        return connector_sink(
            documents, connector, connector_options or {}, checkpoint, pace, index
        )
    documents = records_to_documents(
        records, summarizer, zone, reserve_sequence_range(spark, index, checkpoint)
    )
    if log:
        return fan_out(documents, index, log, checkpoint, pace, display)
    return index_sink(documents, index, checkpoint, pace)


def console_stream(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    summarizer: Summarizer = lead_summary,
    zone: str = DEFAULT_ZONE,
    pace: Pace = CATCH_UP,
    display: Display = Display(),
) -> StreamingQuery:
    """Decode and summarise every topic record, writing only to the console."""
    return console_sink(
        records_to_documents(pace.topic(spark, topic), summarizer, zone),
        checkpoint,
        pace,
        display,
    )


def resume_stream(
    spark: SparkSession, topic: str, index: str, checkpoint: str, **options
) -> None:
    """Resume :func:`summary_stream` from its checkpoint and block until it terminates."""
    await_queries(summary_stream(spark, topic, index, checkpoint, **options))


def unique_summary_stream(
    spark: SparkSession,
    topic: str,
    index: str,
    checkpoint: str,
    summarizer: Summarizer = lead_summary,
    zone: str = DEFAULT_ZONE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Like :func:`summary_stream`, but deduplicate by message key and index only the first record.

    The state store holds each message's minimum offset, so a batch looks up only its own keys, no watermark
    limits how late a duplicate can arrive, and duplicates never reach the summariser. Documents indexed
    before the first run take precedence over all offsets. An out-of-order record with a lower offset is
    also appended, and supersedes the previously indexed one in :func:`read_unique_index`.
    """
    first_seq = reserve_sequence_range(spark, index, checkpoint)
    indexed_df = (
        read_index(spark, index)
        .select(*MESSAGE_KEY, lit(_MIN_OFFSET).alias("record_offset"))
        .dropna()
    )
    files.write_once(spark, f"{checkpoint}/known", indexed_df.write.parquet)

    messages = decode_messages(pace.topic(spark, topic)).filter(has_message_key())
    offsets = messages.select(indexed_df.columns).union(
        stream_table(spark, f"{checkpoint}/known", indexed_df.schema)
    )
    min_offsets = offsets.groupBy(*MESSAGE_KEY).agg(
        F.min("record_offset").alias("lowest")
    )

    def index_batch(batch_df: DataFrame, load_id: str) -> None:
        with scratch_scope(spark):
            df = materialize(batch_df)
            deduplicated_df = df.join(
                df.select(col("lowest").alias("record_offset")),
                "record_offset",
                "left_semi",
            )
            if pace.partitions:
                deduplicated_df = deduplicated_df.repartition(pace.partitions)
            sequenced_df = deduplicated_df.withColumn(
                "doc_seq", col("record_offset") + first_seq
            )
            append_to_index(
                enrich_messages(sequenced_df, summarizer, zone), index, load_id
            )

    # Each micro-batch holds its records plus, for each of their message keys, a row with the running minimum offset.
    return start_stateful(
        messages.unionByName(min_offsets, allowMissingColumns=True),
        checkpoint,
        pace,
        index_batch,
    )


def read_unique_index(spark: SparkSession, index: str) -> DataFrame:
    """Read the index deduplicated by message key, keeping the document with the lowest ``doc_seq``."""
    return earliest_per_key(
        read_index(spark, index).filter(has_message_key()), MESSAGE_KEY, ["doc_seq"]
    )


def rollup_stream(
    spark: SparkSession,
    topic: str,
    rollup: DailyRollup,
    checkpoint: str,
    summarizer: Summarizer = lead_summary,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Aggregate each topic record into a daily rollup exactly once, even if offsets arrive out of order."""
    writer = pace.writer(pace.topic(spark, topic), checkpoint)
    return start_foreach_batch(
        writer, lambda records, load_id: rollup.add(records, load_id, summarizer)
    )


def reply_stream(
    spark: SparkSession, index: str, outbox: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Append a reply to the outbox for each new document that is eligible for one.

    The job reads the index in arrival order, not by event time, so late documents also get replies.
    """
    files.make_folder(spark, outbox)
    writer = pace.writer(
        build_replies(pace.table(spark, index, DOCUMENT)), checkpoint, POLL_INTERVAL
    )
    return start_foreach_batch(
        writer, lambda replies, load_id: append_to_outbox(replies, outbox, load_id)
    )


def delivery_stream(
    spark: SparkSession,
    outbox: str,
    deliveries: str,
    checkpoint: str,
    connect: Callable[[], Sender],
    pace: Pace = CATCH_UP,
    retry_failed: bool = False,
) -> StreamingQuery:
    """Send each new reply in the outbox to the chat service, and record its status in ``deliveries``.

    A replayed batch skips replies that already have a status. With ``retry_failed``, replies
    that failed in earlier runs are retried first.
    """
    files.make_folder(spark, deliveries)
    if retry_failed:
        retry_failed_replies(spark, deliveries, connect)
    writer = pace.writer(pace.table(spark, outbox, REPLY), checkpoint, POLL_INTERVAL)
    return start_foreach_batch(
        writer, lambda replies, _: deliver_replies(replies, deliveries, connect)
    )


def run_bot(
    spark: SparkSession,
    updates: str,
    topic: str,
    index: str,
    outbox: str,
    checkpoint: str,
    summarizer: Summarizer = lead_summary,
    zone: str = DEFAULT_ZONE,
    pace: Pace = CATCH_UP,
    connect: Callable[[], Sender] | None = None,
    deliveries: str | None = None,
    retry_failed: bool = False,
) -> None:
    """Run the producer, summary and reply jobs, each with its own checkpoint, and wait for them.

    If ``connect`` and a ``deliveries`` table are given, :func:`delivery_stream` runs as a fourth job and sends
    the replies. In continuous mode the jobs run concurrently until one fails. In catch-up mode they run
    sequentially, so that each stage sees the full output of the previous one.
    """
    if bool(connect) != bool(deliveries):
        raise ValueError("Sending needs both a sender and a table of deliveries")
    stages = [
        lambda: producer_stream(spark, updates, topic, f"{checkpoint}/producer", pace),
        lambda: summary_stream(
            spark, topic, index, f"{checkpoint}/summary", summarizer, zone, pace=pace
        ),
        lambda: reply_stream(spark, index, outbox, f"{checkpoint}/reply", pace),
    ]
    if connect:
        checkpoint_path = f"{checkpoint}/delivery"
        stages.append(
            lambda: delivery_stream(
                spark, outbox, deliveries, checkpoint_path, connect, pace, retry_failed
            )
        )
    queries = []
    try:
        for start_stage in stages:
            queries.append(start_stage())
            if not pace.continuous:
                await_queries(queries[-1])
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()
