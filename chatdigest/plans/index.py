"""Index maintenance: exports, monthly indexes, upserts, rewrites and audits."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.operators import audits, maintenance, retention
from chatdigest.operators.documents import with_event_time
from chatdigest.plans import sql
from chatdigest.schemas import MESSAGE_KEY
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.index import append_monthly, scan_indexes
from chatdigest.sources.scratch import create_workspace


def time_range_export(
    spark: SparkSession,
    data_dir: str,
    start: str = "2023-10-29T01:00:00Z",
    end: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Export the documents in a dashboard time range and return the written rows.

    Both bounds are inclusive. Timestamps are compared as instants, regardless of their stored UTC offset.
    """
    exported = maintenance.export_time_range(
        Dataset(spark, data_dir).index(),
        start,
        end,
        f"{create_workspace(spark)}/export",
    )
    return exported.select(
        "doc_seq", "event_ms", "timestamp", "chat", "id_message", "text", "summary"
    )


TIME_RANGE_SQL = f"""
SELECT doc_seq, event_ms, "timestamp", chat, id_message, text, summary FROM {sql.DOCUMENTS}
WHERE event_ms BETWEEN epoch_ms(TIMESTAMP '2023-10-29 01:00:00') AND epoch_ms(TIMESTAMP '2024-01-01')"""


def index_pattern_scan(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = (
        "messages*",
        "messages_2024*",
        "undated_messages",
        "replies*",
    ),
) -> DataFrame:
    """Partition the index by UTC month, so old months can be dropped as a unit, and scan it by glob pattern.

    Returns one row per pattern and matching index, with that index's size and time range.
    """
    index_root = create_workspace(spark)
    append_monthly(Dataset(spark, data_dir).index(), index_root, "initial")
    scans = [
        scan_indexes(spark, f"{index_root}/{pattern}").withColumn(
            "pattern", lit(pattern)
        )
        for pattern in patterns
    ]
    return (
        with_event_time(reduce(DataFrame.unionByName, scans))
        .groupBy("pattern", "index_name")
        .agg(
            count("*").alias("doc_count"),
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
            F.sum(zeroifnull("text_length")).alias("text_chars"),
        )
    )


MONTHLY_INDEXES_SQL = f"""
SELECT pattern, index_name, count(*) AS doc_count, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
       sum(coalesce(text_length, 0))::BIGINT AS text_chars
FROM (SELECT *, coalesce(strftime(epoch_ms(event_ms), 'messages_%Y_%m'), 'undated_messages') AS index_name,
             unnest(['messages*', 'messages_2024*', 'undated_messages', 'replies*']) AS pattern
      FROM {sql.DOCUMENTS})
WHERE index_name GLOB pattern GROUP BY ALL"""


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic records into a deduplicated copy of the index.

    The latest record for a message replaces its entire document. ``action`` indicates whether the
    document was ``kept``, ``inserted`` or ``updated``.
    """
    dataset = Dataset(spark, data_dir)
    merged_index = maintenance.MergedIndex(spark, create_workspace(spark))
    merged_index.seed(dataset.index())
    fields = [
        "text",
        "sender.*",
        "chat",
        "timestamp",
        "summary",
        "text_length",
        "summary_length",
    ]
    return merged_index.changes_since(merged_index.merge(dataset.topic())).select(
        *MESSAGE_KEY, "action", *fields
    )


_STORED_FIELDS = (
    'text, username, id_sender, chat, "timestamp", summary, text_length, summary_length'
)

MERGED_INDEX_SQL = f"""
WITH stored AS {sql.deduplicate_messages(sql.DOCUMENTS, "doc_seq DESC")},
arrived AS {sql.enriched(sql.deduplicate_messages(sql.DECODED, "record_offset DESC"))}
SELECT id_chat, id_message, 'kept' AS action, {_STORED_FIELDS}
FROM stored ANTI JOIN arrived USING (id_chat, id_message)
UNION ALL SELECT id_chat, id_message, 'inserted', {_STORED_FIELDS}
FROM arrived ANTI JOIN stored USING (id_chat, id_message)
UNION ALL SELECT id_chat, id_message, 'updated', {_STORED_FIELDS}
FROM arrived SEMI JOIN stored USING (id_chat, id_message)"""


def index_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a new deduplicated index, since duplicates inflate the panel counts.

    Keeps the latest document per message, with the original document count in ``copies``. Documents
    without a message key are all retained.
    """
    deduplicated = maintenance.write_deduplicated(
        Dataset(spark, data_dir).index(), f"{create_workspace(spark)}/index"
    )
    return deduplicated.select(
        "doc_seq", *MESSAGE_KEY, "timestamp", "text", "summary", "copies"
    )


DEDUPLICATED_INDEX_SQL = f"""
SELECT doc_seq, id_chat, id_message, "timestamp", text, summary,
       CASE WHEN {sql.HAS_KEY} THEN count(*) OVER message ELSE 1 END AS copies
FROM message_index WINDOW message AS (PARTITION BY id_chat, id_message)
QUALIFY NOT ({sql.HAS_KEY}) OR doc_seq = max(doc_seq) OVER message"""


def resummarize_index(
    spark: SparkSession, data_dir: str, summarizer: Summarizer = lead_summary
) -> DataFrame:
    """Write a new index using the given summariser, leaving the existing index available to readers.

    Returns each document's new summary, and whether it differs from the stored one.
    """
    output_path = f"{create_workspace(spark)}/index"
    rewritten = maintenance.write_resummarized(
        Dataset(spark, data_dir).index(), output_path, summarizer
    )
    return rewritten.select("doc_seq", "summary", "summary_length", "changed")


NEW_SUMMARIES_SQL = f"""
SELECT doc_seq, fresh AS summary, length(fresh)::INT AS summary_length, fresh IS DISTINCT FROM stored AS changed
FROM (SELECT doc_seq, summary AS stored, {sql.summary("text")} AS fresh FROM message_index)"""


def topic_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index with the topic, reporting missing and stale messages per chat.

    Compares the latest version of each message on each side. ``first_missing_offset`` is the offset a
    replay would need to start from.
    """
    dataset = Dataset(spark, data_dir)
    return audits.topic_index_reconciliation(dataset.topic(), dataset.index())


RECONCILIATION_SQL = f"""
WITH on_topic AS (
    SELECT id_chat, id_message, last(text ORDER BY record_offset) AS sent, min(record_offset) AS first_offset
    FROM {sql.DECODED} WHERE {sql.HAS_KEY} GROUP BY ALL)
SELECT id_chat, count(*) FILTER (doc_seq IS NULL) AS only_topic, count(*) FILTER (first_offset IS NULL) AS only_index,
       count(doc_seq + first_offset) AS in_both,
       count(doc_seq + first_offset) FILTER (sent IS DISTINCT FROM text) AS text_differs,
       min(first_offset) FILTER (doc_seq IS NULL) AS first_missing_offset
FROM on_topic FULL JOIN {sql.deduplicate_messages("message_index", "doc_seq DESC")} USING (id_chat, id_message)
GROUP BY id_chat"""


def late_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving documents that a consumer polling the index by event time could miss.

    A document is late if its event time is at or before the maximum indexed before it. ``behind_ms`` is
    the difference, or 0 for a tie.
    """
    return audits.late_documents(Dataset(spark, data_dir).index())


LATE_DOCUMENTS_SQL = f"""
SELECT doc_seq, id_chat, id_message, event_ms,
       max(event_ms) OVER (ORDER BY doc_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       - event_ms AS behind_ms
FROM {sql.TIMESTAMPED_DOCUMENTS} QUALIFY behind_ms >= 0"""


def topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one week of retention, measured from the topic's latest record, and return each record's status.

    Unexpired records are ``kept``. Expired records are ``deleted`` if the index contains the same
    message and text, and ``archived`` otherwise.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = create_workspace(spark)
    records = dataset.topic()
    output_paths = (f"{work_dir}/topic", f"{work_dir}/archive")
    retention.expire_records(
        records, dataset.index(), *output_paths, retention.get_last_append_time(records)
    )
    return retention.get_retention_status(records, *output_paths)


RETENTION_STATUS_SQL = f"""
SELECT record_offset, fate, CASE WHEN fate <> 'deleted' THEN octet_length(value)::INT END AS payload_bytes
FROM (SELECT *, CASE WHEN epoch_us(max(appended_at) OVER ()) - epoch_us(appended_at) <= 168 * 3600000000 THEN 'kept'
                     WHEN EXISTS (FROM message_index i WHERE i.id_chat = r.id_chat AND i.id_message = r.id_message
                                  AND i.text IS NOT DISTINCT FROM r.text) THEN 'deleted'
                     ELSE 'archived' END AS fate
      FROM {sql.DECODED} r)"""


def erase_removed_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all five message stores, excluding chats that have removed the bot.

    Returns an audit report with row counts before and after erasure, per store and chat.
    """
    dataset = Dataset(spark, data_dir)
    after_erasure = retention.erase_chats(
        dataset,
        retention.find_removed_chats(dataset.receipts()),
        create_workspace(spark),
    )
    return retention.erasure_report(dataset, after_erasure)


ERASED_ROWS_SQL = f"""
WITH stored(store, id_chat) AS (
    SELECT 'bot_updates', coalesce(message.chat.id, edited_message.chat.id) FROM bot_updates
    UNION ALL SELECT 'chat_messages', id_chat FROM chat_messages
    UNION ALL SELECT 'topic_records', id_chat FROM {sql.DECODED}
    UNION ALL SELECT 'message_index', id_chat FROM message_index
    UNION ALL SELECT 'theme_labels', id_chat FROM theme_labels LEFT JOIN message_index USING (doc_seq)),
responses AS (
    SELECT chat_id AS id_chat, last(status_code ORDER BY receipt_id) AS last_status
    FROM send_receipts WHERE status_code IN (200, 403) GROUP BY 1)
SELECT store, id_chat, count(*) AS rows_before, count(*) FILTER (last_status IS DISTINCT FROM 403) AS rows_after
FROM stored LEFT JOIN responses USING (id_chat) GROUP BY ALL"""
