"""Summaries of what each chat member has missed since their last message in that chat.

Joining members to later messages would be quadratic in chat size. Instead, each chat is scanned once from newest
to oldest, with a marker row at each member's last message. The scan is range-partitioned, so a large chat is
spread across many tasks, and only the counts and top few messages are carried between partitions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bitwise_not,
    broadcast,
    col,
    desc,
    flatten,
    least,
    lit,
    nullif,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from chatdigest.operators.documents import current_messages
from chatdigest.operators.ordered import (
    RANGE_ID,
    with_range_id,
    repartition_by_range_id,
)
from chatdigest.operators.rows import top_per_group
from chatdigest.sources.scratch import materialize

_NEWEST_FIRST = ["age", "messages"]


def member_catch_up(index: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the last message time, missed message and sender counts, and ``highlights`` per chat and member.

    Highlights are the summaries of the ``top_n`` longest missed messages, in chronological order.
    Members who missed nothing are omitted.
    """
    keys = [RANGE_ID, "id_chat"]
    ranged = with_range_id(_messages_and_markers(index), ["id_chat", *_NEWEST_FIRST])
    totals = ranged.groupBy(keys).agg(
        F.sum("messages").alias("messages"), F.sum("members").alias("members")
    )
    top_highlights = top_per_group(
        ranged.select(*keys, "highlight").dropna(), keys, [desc("highlight")], top_n
    )
    partials = totals.withColumn("rank", lit(0)).unionByName(
        top_highlights, allowMissingColumns=True
    )
    cumulative = _with_later_activity(
        partials, Window.partitionBy("id_chat").orderBy(RANGE_ID, "rank"), top_n
    )
    # Only a partition's first chat can continue from an earlier one, so this has at most one row per partition.
    carry = cumulative.filter(
        "rank = 0 AND later.messages + later.members > 0"
    ).selectExpr(*keys, "later AS carried")

    per_range = _with_later_activity(
        repartition_by_range_id(ranged),
        Window.partitionBy(keys).orderBy(*_NEWEST_FIRST),
        top_n,
    )
    members = per_range.filter("members = 1").join(broadcast(carry), keys, "left")
    candidates = flatten(array_compact(array("later.best", "carried.best")))
    highlights = sort_array(
        F.slice(sort_array(candidates, asc=False), 1, top_n)["message"]
    )
    missed_activity = members.select(
        "id_chat",
        "id_sender",
        bitwise_not("age.time").alias("since_ms"),
        (col("later.messages") + zeroifnull("carried.messages")).alias("missed"),
        (col("later.members") + zeroifnull("carried.members")).alias("senders"),
        nullif(array_join(highlights["summary"], " | "), lit("")).alias("highlights"),
    )
    return missed_activity.filter(col("missed") > 0)


def _messages_and_markers(index: DataFrame) -> DataFrame:
    """Return a row per message plus a marker row at each member's last message. ``age`` sorts newest first."""
    current = materialize(
        current_messages(index, "sender.id_sender", "text_length", "summary")
    )
    age = struct(
        bitwise_not("event_ms").alias("time"), bitwise_not("id_message").alias("number")
    )
    message = struct("event_ms", "id_message", "summary").alias("message")
    has_content = (col("text_length") > 0) & (col("summary") != "")
    highlight = when(
        has_content,
        struct("text_length", bitwise_not("id_message").alias("number"), message),
    )
    messages = current.select(
        "id_chat",
        age.alias("age"),
        highlight.alias("highlight"),
        lit(1).alias("messages"),
    )
    markers = (
        current.dropna(subset="id_sender")
        .groupBy("id_chat", "id_sender")
        .agg(F.min(age).alias("age"))
    )
    combined = messages.unionByName(
        markers.withColumn("messages", lit(0)), allowMissingColumns=True
    )
    return combined.withColumn("members", 1 - col("messages"))


def _with_later_activity(df: DataFrame, window: WindowSpec, top_n: int) -> DataFrame:
    """Add ``later``: the message count, member count and ``top_n`` highlights of the preceding rows in the window.

    Each rank is a running maximum over the candidates left over from the previous rank.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("contender", col("highlight"))
    top_cols = [f"best{rank}" for rank in range(top_n)]
    for top_col in top_cols:
        remaining = when(
            col(top_col).isNotNull() & col("contender").isNotNull(),
            least(top_col, "contender"),
        )
        df = df.withColumn(top_col, F.max("contender").over(preceding)).withColumn(
            "contender", remaining
        )

    def prefix_sum(name: str) -> Column:
        return zeroifnull(F.sum(name).over(preceding)).alias(name)

    best = array_compact(array(*top_cols)).alias("best")
    return df.withColumn(
        "later", struct(prefix_sum("messages"), prefix_sum("members"), best)
    ).drop("contender", *top_cols)
