"""Reply graph analysis: discussion threads and interactions between senders.

A message's parent is the earlier message it replies to in the same chat, if that message exists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    zeroifnull,
)

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.operators.enrich import summarize
from chatdigest.operators.graphs import connected_components, find_roots
from chatdigest.operators.joins import salted_lookup, with_group_size
from chatdigest.operators.page_rank import page_rank
from chatdigest.schemas import MESSAGE_KEY
from chatdigest.sources.scratch import materialize

_THREAD_KEY = ["id_chat", "root_message"]


def get_original_messages(updates: DataFrame, **columns: Column) -> DataFrame:
    """Return one row per message, with its key and ``columns`` taken from its earliest update."""
    messages = updates.select(
        col("message.chat.id").alias("id_chat"),
        col("message.message_id").alias("id_message"),
        "update_id",
        *(expr.alias(name) for name, expr in columns.items()),
    )
    # Rows with the same update_id are duplicates, so a per-column min_by still yields a consistent row.
    agg_exprs = [min_by(name, "update_id").alias(name) for name in columns]
    return (
        messages.dropna(subset=list(MESSAGE_KEY)).groupBy(*MESSAGE_KEY).agg(*agg_exprs)
    )


def reply_threads(updates: DataFrame) -> DataFrame:
    """Return each message with its thread's ``root_message`` and its ``depth`` from that root."""
    messages = get_original_messages(updates, parent=col("message.reply_to_message_id"))
    return find_roots(
        messages.withColumnsRenamed({"id_chat": "scope", "id_message": "node"})
    ).select(
        col("scope").alias("id_chat"),
        col("node").cast("int").alias("id_message"),
        col("root").cast("int").alias("root_message"),
        col("depth").cast("int"),
    )


def thread_digests(
    updates: DataFrame, summarizer: Summarizer = lead_summary
) -> DataFrame:
    """Return size metrics and summaries of the first and last text for threads with at least two messages."""
    metadata = get_original_messages(
        updates,
        sender=col("message.from_user.id"),
        has_text=col("message.text").isNotNull(),
    )
    text_message_id = when(col("has_text"), col("id_message"))
    threads = materialize(
        reply_threads(updates)
        .join(metadata, list(MESSAGE_KEY))
        .groupBy(*_THREAD_KEY)
        .agg(
            count("*").alias("messages"),
            count_distinct("sender").alias("senders"),
            F.max("depth").alias("max_depth"),
            F.min(text_message_id).alias("opening"),
            F.max(text_message_id).alias("closing"),
        )
        .filter(col("messages") >= 2)
    )
    # Join texts after aggregating so that at most two per thread are summarised. A thread with no text
    # joins on its root message instead, so it is retained with null summaries.
    boundary_cols = ("opening", "closing")
    boundary_ids = array_distinct(
        array(*(coalesce(name, "root_message") for name in boundary_cols))
    )
    boundary_messages = threads.withColumn("id_message", explode(boundary_ids))
    texts = boundary_messages.join(
        get_original_messages(updates, text=col("message.text")), list(MESSAGE_KEY)
    )
    summary_exprs = [
        F.max(when(col(name) == col("id_message"), col("summary"))).alias(name)
        for name in boundary_cols
    ]
    return (
        summarize(texts, summarizer=summarizer)
        .groupBy(threads.drop(*boundary_cols).columns)
        .agg(*summary_exprs)
    )


def build_reply_graph(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sender nodes as ``(node, community)`` and reply edges as ``(source, target, weight)``.

    Edges are weighted by reply count. A sender's community is the lowest ID of the chats they post in.
    """
    messages = get_original_messages(
        updates,
        source=col("message.from_user.id"),
        parent=col("message.reply_to_message_id"),
    )
    messages = materialize(messages.filter(col("source").isNotNull()))
    parent_authors = messages.select(
        "id_chat", col("id_message").alias("parent"), col("source").alias("target")
    )
    replies = messages.filter(col("parent") < col("id_message"))
    edges = salted_lookup(
        replies, parent_authors, ["id_chat", "parent"], ["id_message"]
    )
    edges = edges.filter(col("source") != col("target")).groupBy("source", "target")
    senders = messages.groupBy(col("source").alias("node")).agg(
        F.min("id_chat").alias("community")
    )
    return senders, materialize(edges.agg(count("*").alias("weight")))


def sender_influence(updates: DataFrame) -> DataFrame:
    """Return each sender's ``replies_received`` and ``influence`` (PageRank over the reply graph)."""
    senders, edges = build_reply_graph(updates)
    reply_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    scores = page_rank(senders, edges).join(reply_counts, "node", "left")
    return scores.select(
        col("node").alias("id_sender"),
        zeroifnull("received").alias("replies_received"),
        col("score").alias("influence"),
    )


def sender_circles(updates: DataFrame) -> DataFrame:
    """Assign each sender a ``circle``: their connected component in the graph of reciprocal replies."""
    senders, edges = build_reply_graph(updates)
    pairs = edges.groupBy(
        least("source", "target").alias("a"), greatest("source", "target").alias("b")
    )
    components = materialize(
        connected_components(pairs.count().filter(col("count") == 2))
    )
    components_with_size = with_group_size(components, ["component"], ["node"], "size")
    return senders.join(components_with_size, "node", "left").select(
        col("node").alias("id_sender"),
        coalesce("component", "node").alias("circle"),
        coalesce("size", lit(1)).alias("circle_size"),
    )
