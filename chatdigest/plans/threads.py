"""Jobs that derive discussion threads and the sender graph from reply links in the raw updates."""

from pyspark.sql import DataFrame, SparkSession

from chatdigest.operators import threads
from chatdigest.plans import sql
from chatdigest.sources.dataset import Dataset

_LINKED_SQL = f"""
WITH RECURSIVE delivered AS MATERIALIZED (
    SELECT update_id, message.chat.id AS id_chat, message.message_id AS id_message, message.text AS text,
           message.from_user.id AS sender, message.reply_to_message_id AS replied
    FROM bot_updates),
posts AS {sql.deduplicate_messages("delivered", "update_id")},
linked AS (
    SELECT post.*, above.id_message AS parent, above.sender AS parent_sender
    FROM posts post LEFT JOIN posts above
    ON above.id_chat = post.id_chat AND above.id_message = post.replied AND post.replied < post.id_message)"""

_THREADED_SQL = f"""{_LINKED_SQL},
threaded AS (
    SELECT id_chat, id_message, id_message AS root_message, 0 AS depth FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT linked.id_chat, linked.id_message, root_message, depth + 1
    FROM threaded JOIN linked ON linked.id_chat = threaded.id_chat AND parent = threaded.id_message)"""


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root message id and reply depth of each message within its thread.

    A reply becomes the root of a new thread if its parent is missing or doesn't have a lower message id.
    """
    return threads.reply_threads(Dataset(spark, data_dir).updates())


REPLY_THREADS_SQL = f"{_THREADED_SQL} SELECT * FROM threaded"


def thread_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's statistics and the summaries of its first and last text messages.

    Single-message threads are excluded.
    """
    return threads.thread_digests(Dataset(spark, data_dir).updates())


THREAD_DIGESTS_SQL = f"""{_THREADED_SQL}
SELECT id_chat, root_message, count(*) AS messages, count(DISTINCT sender) AS senders, max(depth) AS max_depth,
       first(summary ORDER BY id_message) FILTER (text IS NOT NULL) AS opening,
       last(summary ORDER BY id_message) FILTER (text IS NOT NULL) AS closing
FROM threaded JOIN (SELECT *, {sql.summary("text")} AS summary FROM posts) USING (id_chat, id_message)
GROUP BY id_chat, root_message HAVING count(*) >= 2"""


def sender_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sender influence with PageRank over the reply graph.

    Each reply to another sender is one edge. The scores sum to 1.
    """
    return threads.sender_influence(Dataset(spark, data_dir).updates())


def sender_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group senders into connected components of the mutual-reply graph.

    ``circle`` is the lowest sender id in the component. A sender with no mutual replies is a singleton component.
    """
    return threads.sender_circles(Dataset(spark, data_dir).updates())


SENDER_CIRCLES_SQL = f"""{_LINKED_SQL},
ties AS (SELECT sender AS a, parent_sender AS b FROM linked WHERE a <> b
         INTERSECT SELECT parent_sender, sender FROM linked),
reached AS (
    SELECT sender AS id_sender, sender AS origin FROM posts WHERE sender IS NOT NULL
    UNION SELECT b, origin FROM reached JOIN ties ON a = id_sender WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY circle) AS circle_size
FROM (SELECT id_sender, min(origin) AS circle FROM reached GROUP BY id_sender)"""
