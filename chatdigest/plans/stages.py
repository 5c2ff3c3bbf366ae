"""Jobs that run a single pipeline stage over a whole table, for inspecting its output in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, md5, struct, unix_millis

from chatdigest.functions import payloads, times
from chatdigest.operators import enrich, ingest, replies
from chatdigest.operators.documents import with_event_time
from chatdigest.plans import sql
from chatdigest.schemas import DOCUMENT, MESSAGE_KEY
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import create_workspace
from chatdigest.sources.text_log import read_log
from chatdigest.sources.topic import read_topic
from chatdigest.streaming import jobs, sinks
from chatdigest.streaming.runner import CATCH_UP, await_queries


def text_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that pass the producer's filter: new messages with non-null text."""
    return ingest.filter_text_updates(Dataset(spark, data_dir).updates()).select(
        "update_id", "message.text"
    )


TEXT_UPDATES_SQL = "SELECT update_id, message.text AS text FROM bot_updates WHERE message.text IS NOT NULL"


def chat_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new messages by chat and display name."""
    updates = Dataset(spark, data_dir).updates().filter(col("message.chat").isNotNull())
    name = payloads.chat_name(col("message.chat")).alias("chat")
    return updates.groupBy(col("message.chat.id").alias("id_chat"), name).agg(
        count("*").alias("messages")
    )


CHAT_NAMES_SQL = f"""
SELECT message.chat.id AS id_chat, {sql.CHAT_NAME} AS chat, count(*) AS messages
FROM bot_updates WHERE message.chat IS NOT NULL GROUP BY 1, 2"""


def updates_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert updates to message records in batch, without serialising them."""
    return ingest.flatten_sender(
        ingest.updates_to_messages(Dataset(spark, data_dir).updates())
    )


UPDATE_MESSAGES_SQL = f"SELECT {sql.MESSAGE_COLUMNS} FROM {sql.PRODUCED}"


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from its earliest offset into an archive and return the archived records."""
    workdir = create_workspace(spark)
    topic = Dataset(spark, data_dir).path("topic_records")
    await_queries(
        jobs.archive_stream(spark, topic, f"{workdir}/archive", f"{workdir}/checkpoint")
    )
    return read_topic(spark, f"{workdir}/archive").select(
        "record_offset",
        unix_millis("appended_at").alias("appended_ms"),
        md5("value").alias("payload_md5"),
    )


TOPIC_RECORDS_SQL = """
SELECT record_offset, epoch_us(appended_at) // 1000 AS appended_ms, md5(value) AS payload_md5 FROM topic_records"""


def local_iso_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored message's Unix timestamp and its local ISO time as formatted for the index."""
    local_time = times.local_iso_time(col("timestamp")).alias("local_time")
    return (
        Dataset(spark, data_dir)
        .messages()
        .select(*MESSAGE_KEY, col("timestamp").alias("epoch"), local_time)
    )


LOCAL_TIMES_SQL = f"""
SELECT id_chat, id_message, epoch, "timestamp" AS local_time
FROM {sql.enriched('(SELECT *, "timestamp" AS epoch FROM chat_messages)')}"""


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and enrich topic records into documents in batch, without writing an index."""
    return ingest.flatten_sender(
        enrich.enrich_messages(ingest.decode_messages(Dataset(spark, data_dir).topic()))
    )


ENRICHED_RECORDS_SQL = f"""
SELECT record_offset, {sql.MESSAGE_COLUMNS}, summary, text_length, summary_length FROM {sql.enriched(sql.DECODED)}"""


def message_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each document's text and summary lengths, and flag mismatched stored values as ``stale``."""
    lengths = struct("text_length", "summary_length")
    recomputed = enrich.with_message_lengths(
        Dataset(spark, data_dir).index().withColumn("stored", lengths)
    )
    return recomputed.select(
        "doc_seq",
        "text_length",
        "summary_length",
        (lengths != col("stored")).alias("stale"),
    )


MEASURED_LENGTHS_SQL = """
SELECT doc_seq, length(text)::INT AS text_length, length(summary)::INT AS summary_length,
       length(text) IS DISTINCT FROM i.text_length OR length(summary) IS DISTINCT FROM i.summary_length AS stale
FROM message_index i"""


def index_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's timestamp string and the parsed event time used for filtering and sorting."""
    return with_event_time(Dataset(spark, data_dir).index()).select(
        "doc_seq", "timestamp", "event_ms"
    )


DOCUMENT_TIMES_SQL = f'SELECT doc_seq, "timestamp", event_ms FROM {sql.DOCUMENTS}'


def text_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the index into a text log and return the log lines."""
    workdir = create_workspace(spark)
    documents = CATCH_UP.table(
        spark, Dataset(spark, data_dir).path("message_index"), DOCUMENT
    )
    await_queries(
        sinks.text_log_sink(documents, f"{workdir}/log", f"{workdir}/checkpoint")
    )
    return read_log(spark, f"{workdir}/log")


STREAMED_LOG_LINES_SQL = f"SELECT {sql.LOG_LINE} AS line FROM {sql.DOCUMENTS}"


def after_cursor(
    spark: SparkSession, data_dir: str, time: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Return the documents pending after a cursor at ``time``, by default a reply job's initial position."""
    pending = replies.filter_after_cursor(
        Dataset(spark, data_dir).index(), replies.Cursor.at(time)
    )
    return pending.select("doc_seq", "event_ms", *MESSAGE_KEY, "summary")


PENDING_DOCUMENTS_SQL = f"""
SELECT doc_seq, event_ms, id_chat, id_message, summary FROM {sql.DOCUMENTS} WHERE event_ms > 0"""


def reply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build replies from the index in batch, without writing an outbox."""
    return replies.build_replies(Dataset(spark, data_dir).index())


DUE_REPLIES_SQL = f"SELECT * FROM {sql.REPLIES}"
