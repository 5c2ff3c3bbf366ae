"""Tables maintained by streaming queries. Each plan runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from chatdigest.plans import sql
from chatdigest.plans.dashboard import group_activity_sql
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import create_workspace
from chatdigest.streaming import live
from chatdigest.streaming.runner import await_queries

_VALID_MESSAGES_SQL = f"""(
    SELECT *, floor("timestamp")::BIGINT AS seconds FROM chat_messages
    WHERE id_chat IS NOT NULL AND {sql.USABLE_EPOCH})"""


def _run_live_table(
    table_cls: type[live.LiveTable], dataset: Dataset, *input_tables: str, **options
) -> DataFrame:
    """Create a live table, run its streaming job on the input tables and return the result."""
    work_dir = create_workspace(dataset.spark)
    table = table_cls(dataset.spark, f"{work_dir}/table")
    await_queries(
        table.start(
            *map(dataset.path, input_tables), f"{work_dir}/checkpoint", **options
        )
    )
    return table.read()


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream updates into a table of each message's current text and summary.

    The latest edit takes precedence, even if the original message arrives later or is missing.
    """
    return _run_live_table(
        live.CurrentMessages, Dataset(spark, data_dir), "bot_updates"
    )


CURRENT_VERSIONS_SQL = f"""
SELECT id_chat, id_message, update_id, edited, text, {sql.summary("text")} AS summary
FROM {sql.deduplicate_messages(sql.VERSIONS, "edited DESC, edit_date DESC NULLS LAST, update_id DESC")}"""


def stream_chat_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a chat lookup table.

    Each chat uses its latest non-null name by event time, so a late message can't revert a rename.
    """
    return _run_live_table(
        live.ChatDirectory, Dataset(spark, data_dir), "chat_messages"
    )


CHAT_DIRECTORY_SQL = f"""
SELECT id_chat, last(chat ORDER BY "timestamp", chat) FILTER (chat IS NOT NULL) AS chat,
       count(*) AS messages, min(seconds) AS first_s, max(seconds) AS last_s
FROM {_VALID_MESSAGES_SQL} GROUP BY id_chat"""


def live_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the chat activity panel, without requiring an index or summaries."""
    return _run_live_table(
        live.GroupActivityPanel, Dataset(spark, data_dir), "topic_records"
    )


TOPIC_GROUP_ACTIVITY_SQL = group_activity_sql(sql.DECODED)


def live_daily_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a daily term panel (Europe/Rome). Late messages count towards their event date."""
    dataset = Dataset(spark, data_dir)
    return _run_live_table(
        live.DailyTerms, dataset, "chat_messages", stop_words=dataset.stop_words()
    )


DAILY_TERMS_SQL = f"""
WITH counts AS (
    SELECT {sql.to_rome_time("event_ms")}::DATE AS day, term, count(*) AS doc_count
    FROM {sql.explode_terms(sql.enriched("chat_messages"))} WHERE event_ms IS NOT NULL GROUP BY ALL)
SELECT day, term, rank, doc_count FROM {sql.top_n("counts", "doc_count DESC, term", 20, "day")}"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into one-hour windows that slide every 15 minutes, to show activity spikes per chat.

    Each message falls into four windows. Empty windows produce no rows.
    """
    return _run_live_table(
        live.SlidingActivity, Dataset(spark, data_dir), "chat_messages"
    )


SLIDING_ACTIVITY_SQL = f"""
SELECT id_chat, (seconds // 900 - back) * 900 AS window_start_s,
       count(*) AS messages, avg(length(text)) AS avg_text_length
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {_VALID_MESSAGES_SQL}) GROUP BY ALL"""


def stream_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the message stream into conversations, splitting on inactivity gaps of over 30 minutes.

    A late message that bridges a gap merges the two conversations into one.
    """
    return _run_live_table(
        live.Conversations, Dataset(spark, data_dir), "chat_messages"
    )


CONVERSATIONS_SQL = f"""
SELECT id_chat, min(seconds) AS start_s, max(seconds) AS end_s, count(*) AS messages,
       sum(coalesce(length(text), 0))::BIGINT AS text_chars
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY id_chat ORDER BY seconds) AS conversation
      FROM (SELECT *, seconds - lag(seconds) OVER (PARTITION BY id_chat ORDER BY seconds) AS pause FROM {_VALID_MESSAGES_SQL}))
GROUP BY id_chat, conversation"""


def stream_reply_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the index and receipt streams to check the one-hour reply SLA.

    Returns one row per answerable document, with its first delivery receipt within that hour, or nulls if none.
    """
    return _run_live_table(
        live.ReplyMatches, Dataset(spark, data_dir), "message_index", "send_receipts"
    )


REPLY_MATCHES_SQL = f"""
SELECT doc_seq, id_chat, id_message, receipt_id, epoch_us(sent_at) // 1000 - event_ms AS latency_ms
FROM {sql.ANSWERABLE} LEFT JOIN send_receipts
ON status_code = 200 AND chat_id = id_chat AND reply_to_message_id = id_message
   AND epoch_us(sent_at) // 1000 BETWEEN event_ms AND event_ms + 3600000
QUALIFY row_number() OVER (PARTITION BY doc_seq ORDER BY sent_at, receipt_id) = 1"""
