"""Chat analytics: name history, activity patterns, sender statistics, conversations and digests."""

from pyspark.sql import DataFrame, SparkSession

from chatdigest.operators import activity, catch_up, conversations
from chatdigest.plans import sql
from chatdigest.sources.dataset import Dataset


def chat_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's name history, to map the display names used by the panels back to chats.

    Each row is an interval during which a chat had one name. ``to_ms`` is null for the current name.
    """
    return activity.chat_name_history(Dataset(spark, data_dir).index())


CHAT_NAME_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, chat IS DISTINCT FROM lag(chat) OVER (PARTITION BY id_chat ORDER BY event_ms, doc_seq) AS renamed
    FROM {sql.TIMESTAMPED_DOCUMENTS} WHERE id_chat IS NOT NULL AND chat IS NOT NULL),
spells AS (
    SELECT id_chat, spell, chat, min(event_ms) AS from_ms, count(*) AS doc_count
    FROM (SELECT *, (sum(renamed::INT) OVER (PARTITION BY id_chat ORDER BY event_ms, doc_seq))::INT AS spell
          FROM marked)
    GROUP BY ALL)
SELECT id_chat, spell, chat, from_ms, lead(from_ms) OVER (PARTITION BY id_chat ORDER BY spell) AS to_ms,
       doc_count, count(DISTINCT id_chat) OVER (PARTITION BY chat) - 1 AS namesakes
FROM spells"""


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per chat name by weekday and hour (Europe/Rome)."""
    return activity.activity_heatmap(Dataset(spark, data_dir).index())


ACTIVITY_HEATMAP_SQL = f"""
SELECT *, doc_count / sum(doc_count) OVER (PARTITION BY chat) AS share
FROM (SELECT chat, isodow({sql.to_rome_time("event_ms")})::INT AS weekday, hour({sql.to_rome_time("event_ms")})::INT AS hour,
             count(*) AS doc_count
      FROM {sql.TIMESTAMPED_DOCUMENTS} WHERE chat IS NOT NULL GROUP BY ALL)"""


def sender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sender's activity across chats, using deduplicated messages.

    Senders are grouped by ID because usernames change; the username comes from their latest message.
    """
    return activity.sender_activity(Dataset(spark, data_dir).index())


SENDER_ACTIVITY_SQL = f"""
SELECT id_sender, last(username ORDER BY event_ms, doc_seq) AS username, count(*) AS messages,
       count(DISTINCT id_chat) AS chats, count(DISTINCT {sql.to_rome_time("event_ms")}::DATE) AS active_days,
       sum(coalesce(text_length, 0))::BIGINT AS text_chars, first(id_chat ORDER BY written DESC, id_chat) AS main_chat
FROM (SELECT *, count(*) OVER (PARTITION BY id_sender, id_chat) AS written FROM {sql.LATEST_DOCUMENTS})
WHERE id_sender IS NOT NULL GROUP BY id_sender"""


def chat_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest of three summaries in chronological order per chat and day (Europe/Rome).

    The digest uses the longest messages, which tend to be the most informative.
    """
    return conversations.chat_daily_digest(Dataset(spark, data_dir).index())


DAILY_DIGESTS_SQL = f"""
WITH dated AS (
    SELECT *, {sql.to_rome_time("event_ms")}::DATE AS day, coalesce(text_length > 0 AND summary <> '', false) AS worded
    FROM {sql.LATEST_DOCUMENTS})
SELECT id_chat, day, count(*) AS messages, count(DISTINCT id_sender) AS senders,
       string_agg(summary, ' | ' ORDER BY event_ms, id_message) FILTER (worded AND place <= 3) AS digest
FROM (SELECT *, row_number() OVER (PARTITION BY id_chat, day, worded ORDER BY text_length DESC, id_message) AS place
      FROM dated)
GROUP BY ALL"""


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each chat into conversations and return one digest per conversation.

    An inactivity gap of over 30 minutes ends a conversation. Its headline is the summary of its longest
    message, and its keywords are the top three summary terms by document count.
    """
    dataset = Dataset(spark, data_dir)
    return conversations.conversation_digests(
        dataset.index(), stop_words=dataset.stop_words()
    )


CONVERSATION_DIGESTS_SQL = f"""
WITH placed AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY id_chat ORDER BY event_ms) AS conversation
    FROM (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY id_chat ORDER BY event_ms) AS pause
          FROM {sql.LATEST_DOCUMENTS})),
listed AS (
    SELECT id_chat, conversation, array_to_string(list(term ORDER BY n DESC, term)[1:3], ' ') AS keywords
    FROM (SELECT id_chat, conversation, term, count(*) AS n FROM {sql.explode_terms("placed")} GROUP BY ALL)
    GROUP BY id_chat, conversation)
SELECT id_chat, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS messages,
       first(summary ORDER BY text_length DESC NULLS LAST, id_message) AS headline,
       coalesce(min(keywords), '') AS keywords
FROM placed LEFT JOIN listed USING (id_chat, conversation) GROUP BY id_chat, conversation"""


def member_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the activity in each member's chats since their last message in that chat.

    Each row contains the message and sender counts, and the summaries of the three longest messages.
    """
    return catch_up.member_catch_up(Dataset(spark, data_dir).index())


MISSED_MESSAGES_SQL = f"""
WITH messages AS MATERIALIZED {sql.LATEST_DOCUMENTS},
signed AS (FROM messages WHERE id_sender IS NOT NULL),
members AS {sql.top_n("signed", "event_ms DESC, id_message DESC", 1, "id_chat, id_sender")},
missed AS (
    SELECT m.id_chat, m.id_sender, m.event_ms AS since_ms, d.id_sender AS writer, d.event_ms, d.id_message, d.summary,
           coalesce(d.text_length > 0 AND d.summary <> '', false) AS worded, d.text_length
    FROM members m JOIN messages d ON m.id_chat = d.id_chat AND (d.event_ms, d.id_message) > (m.event_ms, m.id_message))
SELECT id_chat, id_sender, since_ms, count(*) AS missed, count(DISTINCT writer) AS senders,
       string_agg(summary, ' | ' ORDER BY event_ms, id_message) FILTER (worded AND place <= 3) AS highlights
FROM (SELECT *, row_number() OVER (PARTITION BY id_chat, id_sender
                                   ORDER BY worded DESC, text_length DESC, id_message) AS place FROM missed)
GROUP BY ALL"""
