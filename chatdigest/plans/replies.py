"""Jobs that reply to messages with their summaries."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatdigest.operators import replies
from chatdigest.operators.replies import REPLY_KEY, Cursor
from chatdigest.plans import sql
from chatdigest.schemas import REPLY
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import create_workspace
from chatdigest.sources.tables import read_table
from chatdigest.streaming import jobs
from chatdigest.streaming.runner import await_queries

# One cursor per case: before all documents, timestamp only, after all documents, and with a message key tie-breaker.
CURSORS = {
    "start": Cursor(),
    "time": Cursor.at("2024-05-06T07:00:00Z"),
    "end": Cursor.at("2030-01-01T00:00:00Z"),
    "full": Cursor.at("2024-05-06T07:00:00Z", id_chat=-1001000000007, id_message=0),
}

_PENDING_SQL = f"""
WITH cursors(cursor_name, at_ms, at_chat, at_message) AS (VALUES
    ('start', 0, NULL, NULL),
    ('time', epoch_ms(TIMESTAMP '2024-05-06 07:00:00'), NULL, NULL),
    ('end', epoch_ms(TIMESTAMP '2030-01-01'), NULL, NULL),
    ('full', epoch_ms(TIMESTAMP '2024-05-06 07:00:00'), -1001000000007, 0)),
waiting AS (
    SELECT *, count(*) OVER (PARTITION BY cursor_name) AS total,
           row_number() OVER (PARTITION BY cursor_name ORDER BY event_ms, id_chat, id_message, doc_seq) AS place
    FROM cursors JOIN {sql.ANSWERABLE}
    ON event_ms > at_ms OR event_ms = at_ms AND (id_chat > at_chat OR id_chat = at_chat AND id_message > at_message))"""


def reply_bot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reply stream over the index and return its outbox.

    Each document with a message key, a summary and an event time after the Unix epoch gets one reply,
    including late-arriving documents.
    """
    workdir = create_workspace(spark)
    index_path = Dataset(spark, data_dir).path("message_index")
    await_queries(
        jobs.reply_stream(
            spark, index_path, f"{workdir}/outbox", f"{workdir}/checkpoint"
        )
    )
    return read_table(spark, f"{workdir}/outbox", REPLY)


REPLIES_SQL = f"SELECT * FROM {sql.REPLIES}"


def updates_to_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, summary stream and reply stream in sequence and return the outbox.

    Each stage reads the previous stage's stored output, as in production.
    """
    root = create_workspace(spark)
    updates_path = Dataset(spark, data_dir).path("bot_updates")
    jobs.run_bot(
        spark,
        updates_path,
        f"{root}/topic",
        f"{root}/index",
        f"{root}/outbox",
        f"{root}/checkpoint",
    )
    return read_table(spark, f"{root}/outbox", REPLY).drop("doc_seq")


UPDATE_REPLIES_SQL = f"""
SELECT id_chat AS chat_id, id_message AS reply_to_message_id, summary AS text, event_ms
FROM {sql.enriched(sql.PRODUCED)} WHERE event_ms > 0 AND {sql.HAS_KEY}"""


def reply_bot_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the whole index in one job, as a polling bot would, and return the outbox.

    Replies are ordered by event time, chat, message and ``doc_seq``, and numbered in pages of ten. The
    cursor is saved so that a later run can resume from it.
    """
    outbox_path = create_workspace(spark)
    replies.catch_up(Dataset(spark, data_dir).index(), outbox_path)
    return replies.read_pages(spark, outbox_path).select(
        "doc_seq", "page", "place", *REPLY_KEY, "text"
    )


PAGED_REPLIES_SQL = f"""
SELECT doc_seq, n // 10 + 1 AS page, (n % 10 + 1)::INT AS place, chat_id, reply_to_message_id, text
FROM (SELECT *, row_number() OVER (ORDER BY event_ms, chat_id, reply_to_message_id, doc_seq) - 1 AS n
      FROM {sql.REPLIES})"""


def reply_page(
    spark: SparkSession, data_dir: str, cursors: Mapping[str, Cursor] = CURSORS
) -> DataFrame:
    """Return the next page for each named cursor: up to ten answerable documents, oldest first."""
    return _union_over_cursors(
        cursors, replies.reply_page, Dataset(spark, data_dir).index()
    )


REPLY_PAGES_SQL = f"""{_PENDING_SQL}
SELECT cursor_name, place::INT AS place, doc_seq, event_ms, id_chat, id_message, summary
FROM waiting WHERE place <= 10"""


def next_cursor(
    spark: SparkSession, data_dir: str, cursors: Mapping[str, Cursor] = CURSORS
) -> DataFrame:
    """Return each named cursor's position after one poll, and its pending document count before that poll."""
    return _union_over_cursors(
        cursors, replies.next_cursor, Dataset(spark, data_dir).index()
    ).drop("doc_seq")


NEXT_CURSORS_SQL = f"""{_PENDING_SQL}
SELECT cursor_name, coalesce(total, 0) AS waiting, coalesce(event_ms, cursors.at_ms) AS event_ms,
       coalesce(id_chat, cursors.at_chat) AS id_chat, coalesce(id_message, cursors.at_message) AS id_message
FROM cursors LEFT JOIN (SELECT * FROM waiting WHERE place = least(total, 10)) USING (cursor_name)"""


def reply_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the outbox of pending replies from the receipts, for recovery when the bot's state is lost.

    Returns one reply per message, from its latest answerable document, unless it has a receipt with status 200.
    """
    data = Dataset(spark, data_dir)
    outbox_path = create_workspace(spark)
    backlog = replies.reply_backlog(data.index(), data.receipts())
    replies.append_to_outbox(backlog, outbox_path)
    return read_table(spark, outbox_path, backlog.schema).drop("doc_seq", "event_ms")


REPLY_BACKLOG_SQL = f"""
SELECT id_chat AS chat_id, id_message AS reply_to_message_id, summary AS text,
       count(DISTINCT receipt_id) AS attempts, last(status_code ORDER BY receipt_id) AS last_status
FROM {sql.deduplicate_messages(sql.ANSWERABLE, "doc_seq DESC")}
LEFT JOIN send_receipts r ON r.chat_id = id_chat AND r.reply_to_message_id = id_message
GROUP BY id_chat, id_message, summary HAVING count(*) FILTER (status_code = 200) = 0"""


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery metrics per chat: duplicate and undelivered replies, retries, throttling and bot removal."""
    return replies.delivery_health(Dataset(spark, data_dir).receipts())


DELIVERY_HEALTH_SQL = """
SELECT chat_id, count(DISTINCT reply_to_message_id) AS messages,
       count(DISTINCT reply_to_message_id) FILTER (deliveries > 1) AS repeatedly,
       count(DISTINCT reply_to_message_id) FILTER (deliveries = 0) AS never,
       count(*) AS attempts, count(*) FILTER (status_code = 429) AS throttled, max(tries) AS most_attempts,
       coalesce(last(status_code = 403 ORDER BY receipt_id) FILTER (status_code IS NOT NULL), false) AS bot_removed
FROM (SELECT *, count(*) OVER message AS tries, count(*) FILTER (status_code = 200) OVER message AS deliveries
      FROM (SELECT DISTINCT * FROM send_receipts WHERE chat_id IS NOT NULL AND reply_to_message_id IS NOT NULL)
      WINDOW message AS (PARTITION BY chat_id, reply_to_message_id))
GROUP BY chat_id"""


def stale_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replies that need updating because a later edit changed the message's summary."""
    return replies.stale_replies(Dataset(spark, data_dir).updates())


STALE_REPLIES_SQL = f"""
WITH versions AS MATERIALIZED (SELECT *, {sql.summary("text")} AS summary FROM {sql.VERSIONS} WHERE {sql.HAS_KEY})
SELECT * FROM (
    SELECT id_chat AS chat_id, id_message AS reply_to_message_id,
           first(summary ORDER BY update_id) FILTER (NOT edited) AS answered,
           last(summary ORDER BY edit_date NULLS FIRST, update_id) FILTER (edited) AS text
    FROM versions GROUP BY id_chat, id_message)
WHERE answered <> text"""


def _union_over_cursors(
    cursors: Mapping[str, Cursor],
    query: Callable[[DataFrame, Cursor], DataFrame],
    index: DataFrame,
) -> DataFrame:
    results = [
        query(index, cursor).select(lit(name).alias("cursor_name"), "*")
        for name, cursor in cursors.items()
    ]
    return reduce(DataFrame.unionByName, results)
