"""Activity profiles for chats and senders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    weekday,
    when,
    zeroifnull,
)

from chatdigest.functions.times import DEFAULT_ZONE, local_date, local_hour
from chatdigest.operators.documents import current_messages, timed
from chatdigest.operators.joins import salted_lookup
from chatdigest.operators.ordered import (
    RANGE_ID,
    with_range_id,
    repartition_by_range_id,
)
from chatdigest.sources.scratch import materialize


def activity_heatmap(index: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count documents by chat name, local weekday (1 is Monday) and hour, with their share of the name's total."""
    ts = col("event_ms")
    counts = (
        timed(index.filter(col("chat").isNotNull()))
        .groupBy(
            "chat",
            (weekday(local_date(ts, zone)) + 1).alias("weekday"),
            local_hour(ts, zone).alias("hour"),
        )
        .agg(count("*").alias("doc_count"))
    )
    # Each window partition has at most 7 * 24 rows.
    return counts.withColumn(
        "share", col("doc_count") / F.sum("doc_count").over(Window.partitionBy("chat"))
    )


def sender_activity(index: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return each sender's message volume, active days, chat count, main chat and latest username."""
    messages = current_messages(
        index, "sender.id_sender", "sender.username", "text_length"
    )
    messages = messages.filter(col("id_sender").isNotNull())
    per_chat = messages.groupBy("id_sender", "id_chat").agg(
        count("*").alias("written"),
        F.sum(zeroifnull("text_length")).alias("chars"),
        F.max(struct("event_ms", "doc_seq", "username")).alias("latest"),
    )
    profiles = per_chat.groupBy("id_sender").agg(
        F.max("latest")["username"].alias("username"),
        F.sum("written").alias("messages"),
        count("*").alias("chats"),
        F.sum("chars").alias("text_chars"),
        min_by("id_chat", struct(-col("written"), "id_chat")).alias("main_chat"),
    )
    days = messages.groupBy("id_sender").agg(
        count_distinct(local_date(col("event_ms"), zone)).alias("active_days")
    )
    columns = [
        "id_sender",
        "username",
        "messages",
        "chats",
        "active_days",
        "text_chars",
        "main_chat",
    ]
    return profiles.join(days, "id_sender").select(columns)


def chat_name_history(index: DataFrame) -> DataFrame:
    """Return the validity periods of each chat's display names, and how many other chats ever used each name."""
    named_docs = timed(
        index.filter(col("id_chat").isNotNull() & col("chat").isNotNull())
    )
    runs = materialize(
        _name_runs(named_docs.select("id_chat", "event_ms", "doc_seq", "chat"))
    )
    # Also emit each run for the previous period, whose end time is the start of this run's period.
    exploded = _with_name_period(runs).withColumn(
        "back", explode(array(lit(0), lit(1)))
    )
    is_own_period = col("back") == 0
    periods = exploded.groupBy(
        "id_chat", (col("spell") - col("back")).cast("int").alias("spell")
    ).agg(
        F.max(when(is_own_period, col("chat"))).alias("chat"),
        F.min(when(is_own_period, col("from_ms"))).alias("from_ms"),
        F.min(when(~is_own_period, col("from_ms"))).alias("to_ms"),
        F.sum(when(is_own_period, col("doc_count"))).alias("doc_count"),
    )
    same_name_counts = runs.groupBy("chat").agg(
        (count_distinct("id_chat") - 1).alias("namesakes")
    )
    history = salted_lookup(
        periods.filter(col("spell") > 0),
        same_name_counts,
        ["chat"],
        ["id_chat", "spell"],
    )
    return history.select(*periods.columns, "namesakes")


def _name_runs(documents: DataFrame) -> DataFrame:
    """Group consecutive documents with the same chat name into runs, numbered from 1 per range partition and chat."""
    range_window = Window.partitionBy(RANGE_ID, "id_chat").orderBy(
        "event_ms", "doc_seq"
    )
    renamed = ~col("chat").eqNullSafe(lag("chat").over(range_window))
    flagged = repartition_by_range_id(
        with_range_id(documents, ["id_chat", "event_ms", "doc_seq"])
    ).withColumn("renamed", renamed)
    numbered = flagged.withColumn("run", count_if("renamed").over(range_window))
    return numbered.groupBy(RANGE_ID, "id_chat", "run", "chat").agg(
        F.min("event_ms").alias("from_ms"), count("*").alias("doc_count")
    )


def _with_name_period(runs: DataFrame) -> DataFrame:
    """Add a chat-wide period number as ``spell``. Runs split by a range partition boundary share one number."""
    ranges = runs.groupBy(RANGE_ID, "id_chat").agg(
        min_by("chat", "run").alias("first"),
        max_by("chat", "run").alias("last"),
        F.max("run").alias("runs"),
    )
    chat_window = Window.partitionBy("id_chat").orderBy(RANGE_ID)
    is_continuation = col("first").eqNullSafe(lag("last").over(chat_window)).cast("int")
    run_counts = ranges.withColumn("begun", col("runs") - is_continuation)
    offsets = run_counts.select(
        RANGE_ID,
        "id_chat",
        (F.sum("begun").over(chat_window) - col("runs")).alias("offset"),
    )
    return runs.join(offsets, [RANGE_ID, "id_chat"]).withColumn(
        "spell", col("offset") + col("run")
    )
