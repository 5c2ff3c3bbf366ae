"""Chat digests by day and by conversation.

A conversation is a session: consecutive messages in a chat with no inactivity gap above a threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.functions.times import DEFAULT_ZONE, local_date
from chatdigest.operators.documents import current_messages
from chatdigest.operators.joins import salted_lookup, split_hot_keys
from chatdigest.operators.rows import concat_in_order, top_per_group
from chatdigest.operators.terms import count_summary_terms
from chatdigest.sources.scratch import materialize

MAX_PAUSE_SECONDS = 1800

# To limit skew, a chat is processed in a single task only if it is at most this fraction of the task's input.
_MAX_SHARE_OF_TASK = 0.1


def time_slot(timestamp: Column, max_gap: int) -> Column:
    """Return the index of the time slot of width ``max_gap`` that contains a timestamp.

    A chat's messages in one slot always belong to the same conversation. Pre-aggregating by slot leaves
    at most 48 rows per chat and day at the default gap, few enough to sort in a single task.
    """
    return floor(timestamp / max_gap)


def with_conversation_start(
    intervals: DataFrame, start_column: str, end_column: str, max_gap: int
) -> DataFrame:
    """Sessionize each chat's time intervals, adding the session start time as ``conversation``."""
    chat_window = Window.partitionBy("id_chat").orderBy(start_column)
    previous_end = F.max(end_column).over(
        chat_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col(start_column) - previous_end > max_gap, lit(True))
    with_starts = intervals.withColumn(
        "conversation", when(is_session_start, col(start_column))
    )
    return with_starts.withColumn(
        "conversation", F.max("conversation").over(chat_window)
    )


def chat_daily_digest(
    index: DataFrame, size: int = 3, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return counts and the summaries of the longest messages, in chronological order, per chat and local day.

    Every step is keyed by chat, so a small chat is shuffled once and processed in a single task. Large chats
    (hot keys) are distributed across all tasks and reduced map-side before each shuffle.
    """
    # Each task buffers its rows in two sorts at once, so give it half of an input split.
    num_tasks = max(2 * index.rdd.getNumPartitions(), 1)
    small, large = split_hot_keys(index, ["id_chat"], _MAX_SHARE_OF_TASK / num_tasks)
    small_df = _dated_messages(small.repartition(num_tasks, "id_chat"), zone)
    large_df = _dated_messages(large, zone)

    keys = ["id_chat", "day"]
    longest_first = [desc("worded_length"), "id_message"]
    has_content = col("worded_length").isNotNull()
    counts = [
        count("*").alias("messages"),
        count_distinct("id_sender").alias("senders"),
    ]
    digest = nullif(
        concat_in_order("summary", ["event_ms", "id_message"], " | "), lit("")
    ).alias("digest")

    # Null out summaries outside the top N instead of filtering the rows, so the same pass can count all messages.
    is_top = has_content & (
        row_number().over(Window.partitionBy(*keys).orderBy(*longest_first)) <= size
    )
    small_digests = (
        small_df.withColumn("summary", when(is_top, col("summary")))
        .groupBy(keys)
        .agg(*counts, digest)
    )

    longest = top_per_group(large_df.filter(has_content), keys, longest_first, size)
    large_digests = (
        large_df.groupBy(keys)
        .agg(*counts)
        .join(longest.groupBy(keys).agg(digest), keys, "left")
    )
    return small_digests.unionByName(large_digests)


def conversation_digests(
    index: DataFrame,
    max_gap_seconds: int = MAX_PAUSE_SECONDS,
    num_keywords: int = 3,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return each conversation with its longest message's summary as ``headline`` and its most frequent terms."""
    max_gap_ms = 1000 * max_gap_seconds
    messages = current_messages(index, "text_length", "summary").drop("doc_seq")
    messages = materialize(messages).withColumn(
        "slot", time_slot(col("event_ms"), max_gap_ms)
    )
    length_then_age = struct(
        "text_length", bitwise_not("id_message").alias("age"), "summary"
    )
    slots = messages.groupBy("id_chat", "slot").agg(
        F.min("event_ms").alias("start_ms"),
        F.max("event_ms").alias("end_ms"),
        count("*").alias("messages"),
        F.max(length_then_age).alias("longest"),
    )
    slots = with_conversation_start(slots, "start_ms", "end_ms", max_gap_ms)

    keys = ["id_chat", "conversation"]
    conversations = slots.groupBy(keys).agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("messages").alias("messages"),
        F.max("longest")["summary"].alias("headline"),
    )
    slot_lookup = slots.select(*keys, "slot", "messages")
    sessionized = salted_lookup(
        messages,
        slot_lookup,
        ["id_chat", "slot"],
        ["id_message"],
        size_column="messages",
    )
    term_counts = count_summary_terms(sessionized, keys, stop_words)
    top_terms = top_per_group(
        term_counts, keys, [desc("doc_count"), "term"], num_keywords
    )
    keywords = top_terms.groupBy(keys).agg(
        concat_in_order("term", ["rank"], " ").alias("keywords")
    )
    digests = conversations.join(keywords, keys, "left").fillna({"keywords": ""})
    return digests.withColumnRenamed("conversation", "start_ms")


def _dated_messages(index: DataFrame, zone: str) -> DataFrame:
    """Return current messages with their local ``day``. ``worded_length`` is null if the text or summary is empty."""
    messages = current_messages(index, "sender.id_sender", "text_length", "summary")
    length = when((col("text_length") > 0) & (col("summary") != ""), col("text_length"))
    return messages.withColumns(
        {"day": local_date(col("event_ms"), zone), "worded_length": length}
    )
