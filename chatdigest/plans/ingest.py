"""Ingestion plans: publishing messages to the topic, decoding them and auditing the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatdigest.operators import audits, ingest
from chatdigest.plans import sql
from chatdigest.schemas import MESSAGE
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import create_workspace
from chatdigest.sources.topic import read_topic
from chatdigest.streaming import jobs
from chatdigest.streaming.runner import await_queries


def ingest_updates_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the raw updates and return the new topic's decoded records.

    Only new text messages can be summarised, so edits, stickers and other updates are filtered out.
    Redelivered updates are not deduplicated.
    """
    work_dir = create_workspace(spark)
    updates_path = Dataset(spark, data_dir).path("bot_updates")
    await_queries(
        jobs.producer_stream(
            spark, updates_path, f"{work_dir}/topic", f"{work_dir}/checkpoint"
        )
    )
    return ingest.flatten_sender(
        ingest.decode_messages(read_topic(spark, f"{work_dir}/topic"), keep=())
    )


PRODUCED_MESSAGES_SQL = f"SELECT {sql.MESSAGE_COLUMNS} FROM {sql.PRODUCED}"


def collect_messages_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the posted messages and return each new record's decoded fields and raw JSON.

    Downstream stages read only from the topic, so the decoded fields must match the posted fields
    exactly.
    """
    work_dir = create_workspace(spark)
    messages_path = Dataset(spark, data_dir).path("chat_messages")
    await_queries(
        jobs.collector_stream(
            spark, messages_path, f"{work_dir}/topic", f"{work_dir}/checkpoint"
        )
    )
    decoded = ingest.decode_messages(
        read_topic(spark, f"{work_dir}/topic"), keep=("value",)
    )
    return ingest.flatten_sender(
        decoded.select(*MESSAGE.fieldNames(), col("value").cast("string"))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a typed message, one row per offset.

    A malformed record must not fail the stream or be dropped: an unparseable payload produces a row of
    nulls, and an invalid field becomes null without affecting the other fields.
    """
    return ingest.flatten_sender(
        ingest.decode_messages(Dataset(spark, data_dir).topic())
    )


DECODED_MESSAGES_SQL = f"SELECT record_offset, {sql.MESSAGE_COLUMNS} FROM {sql.DECODED}"


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and quarantine tables and return each record's validation result.

    ``verdict`` is the first failure among ``unreadable``, ``no_key``, ``no_time`` and ``no_text``, or
    ``ok`` if all checks pass. Quarantined payloads are preserved byte for byte for repair and replay.
    """
    output_dir = create_workspace(spark)
    audits.validate_topic(Dataset(spark, data_dir).topic(), output_dir)
    valid_records, quarantined_records = audits.read_validated(spark, output_dir)
    columns = ["record_offset", "verdict", "payload_bytes"]
    return valid_records.select(columns).unionByName(
        quarantined_records.select(columns)
    )


PAYLOAD_VALIDATION_SQL = f"""
SELECT record_offset,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN id_chat IS NULL OR id_message IS NULL THEN 'no_key'
            WHEN NOT coalesce("timestamp" >= 1 AND {sql.USABLE_EPOCH}, false) THEN 'no_time'
            WHEN text IS NULL THEN 'no_text' ELSE 'ok' END AS verdict,
       octet_length(value)::INT AS payload_bytes
FROM {sql.DECODED}"""


def update_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates by chat and type, to reconcile updates received with records published.

    If ``deliveries`` exceeds ``updates``, the chat service delivered duplicates.
    """
    return audits.update_intake_report(Dataset(spark, data_dir).updates())


UPDATE_INTAKE_SQL = """
SELECT CASE WHEN message IS NOT NULL THEN message.chat.id ELSE edited_message.chat.id END AS id_chat,
       CASE WHEN message.text IS NOT NULL THEN 'text' WHEN message IS NOT NULL THEN 'no_text'
            WHEN edited_message IS NOT NULL THEN 'edit' ELSE 'other' END AS kind,
       count(*) AS deliveries, count(DISTINCT update_id) AS updates
FROM bot_updates GROUP BY ALL"""


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and topic append time, one row per UTC append date.

    Returns the exact median, p99 and maximum lag over records with a valid timestamp, and the number of
    records more than a minute late. Clock skew can make the lag negative.
    """
    return audits.ingest_lag_daily(Dataset(spark, data_dir).topic())


INGEST_LAG_SQL = f"""
SELECT day, count(*) AS records, count(lag) AS timed_records,
       list(lag ORDER BY lag NULLS LAST)[(50 * count(lag) + 99) // 100] AS median_lag_ms,
       list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_lag_ms,
       max(lag) AS max_lag_ms, count(*) FILTER (lag > 60000) AS slow_records
FROM (SELECT epoch_ms(epoch_us(appended_at) // 1000)::DATE AS day,
             CASE WHEN "timestamp" >= 1 AND {sql.USABLE_EPOCH}
                  THEN epoch_us(appended_at) // 1000 - 1000 * floor("timestamp")::BIGINT END AS lag
      FROM {sql.DECODED})
GROUP BY day"""
