"""Summarise entire conversations hierarchically with a model that has a limited context window."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    trim,
    when,
)

from chatdigest.functions.summaries import (
    MAX_PROMPT_TOKENS,
    MAX_SUMMARY_TOKENS,
    Summarizer,
)
from chatdigest.functions.text import normalize_whitespace
from chatdigest.functions.times import truncate_to_seconds
from chatdigest.models.tokens import Splitter, word_pieces
from chatdigest.operators.conversations import (
    MAX_PAUSE_SECONDS,
    time_slot,
    with_conversation_start,
)
from chatdigest.operators.enrich import summarize
from chatdigest.operators.joins import salted_lookup
from chatdigest.operators.ordered import with_preceding_sum
from chatdigest.operators.rows import concat_in_order
from chatdigest.schemas import MESSAGE_KEY
from chatdigest.sources.scratch import materialize

# Reserved for the prompt prefix, the EOS token, and words that tokenise differently at a chunk boundary.
_RESERVED_TOKENS = 12

_CONVERSATION_KEYS = ["id_chat", "conversation"]


def conversation_summaries(
    messages: DataFrame,
    summarizer: Summarizer,
    splitter: Splitter = word_pieces,
    input_tokens: int = MAX_PROMPT_TOKENS - _RESERVED_TOKENS,
    summary_tokens: int = MAX_SUMMARY_TOKENS,
    max_pause_seconds: int = MAX_PAUSE_SECONDS,
) -> DataFrame:
    """Return one summary per conversation, without truncating its messages.

    The transcript is split into parts of ``input_tokens``, and each part is summarised. Adjacent summaries
    are then grouped to fit the model input and summarised again until one remains; ``passes`` is the
    number of rounds. No task ever aggregates more of a conversation than fits in one model input.
    """
    fan_in = input_tokens // summary_tokens
    if fan_in < 2:
        raise ValueError(
            "An input must hold at least two summaries, or they never become fewer"
        )

    segments = _split_transcript(
        _conversation_messages(messages, max_pause_seconds), splitter, input_tokens
    )
    completed = []
    while True:
        summaries = materialize(_summarize_parts(segments, summarizer))
        completed.append(
            summaries.filter(col("parts") == 1).withColumn(
                "passes", lit(len(completed) + 1)
            )
        )
        pending = summaries.filter(col("parts") > 1)
        if pending.isEmpty():
            break
        segments = pending.withColumns(
            {
                "text": col("summary"),
                "position": col("part"),
                "part": floor(col("part") / fan_in),
                "parts": ceil(col("parts") / fan_in),
            }
        )
    conversations = reduce(DataFrame.unionByName, completed).withColumnRenamed(
        "conversation", "start_s"
    )
    return conversations.select(
        "id_chat", "start_s", "end_s", "messages", "tokens", "passes", "summary"
    )


def _conversation_messages(messages: DataFrame, max_pause: int) -> DataFrame:
    """Drop exact duplicates and assign a ``conversation`` to each non-blank message with a chat and valid timestamp."""
    selected = messages.select(
        *MESSAGE_KEY,
        "sender",
        truncate_to_seconds(col("timestamp")).alias("end_s"),
        "text",
    )
    deduped = (
        selected.dropna(subset=["id_chat", "end_s"])
        .filter(col("text").rlike(r"\S"))
        .distinct()
        .drop("sender")
    )
    slotted = deduped.withColumns(
        {
            "slot": time_slot(col("end_s"), max_pause),
            "text": normalize_whitespace(col("text")),
        }
    )
    slots = slotted.groupBy("id_chat", "slot").agg(
        F.min("end_s").alias("first"),
        F.max("end_s").alias("last"),
        count("*").alias("size"),
    )
    starts = with_conversation_start(slots, "first", "last", max_pause).drop(
        "first", "last"
    )
    return salted_lookup(
        slotted, starts, ["id_chat", "slot"], ["id_message"], size_column="size"
    ).drop("slot", "size")


def _split_transcript(
    messages: DataFrame, splitter: Splitter, part_tokens: int
) -> DataFrame:
    """Split each message's text into segments at the transcript's ``part`` boundaries."""
    with_counts = messages.withColumn("tokens", size(splitter(col("text"))))
    sort_keys = ["end_s", "id_message", "text"]
    with_offsets = with_preceding_sum(
        with_counts, _CONVERSATION_KEYS, sort_keys, col("tokens"), "position", "total"
    )
    start = col("position")
    end = col("position") + col("tokens")
    part_ids = sequence(floor(start / part_tokens), floor((end - 1) / part_tokens))
    segment_start = greatest(start, col("part") * part_tokens)
    segment_length = least(end, (col("part") + 1) * part_tokens) - segment_start
    segment = F.slice(
        splitter(col("text")),
        (segment_start - start + 1).cast("int"),
        segment_length.cast("int"),
    )
    return with_offsets.withColumn("part", explode(part_ids)).select(
        *_CONVERSATION_KEYS,
        "part",
        ceil(col("total") / part_tokens).alias("parts"),
        "position",
        "end_s",
        (segment_start == start).cast("int").alias("messages"),
        segment_length.alias("tokens"),
        when(segment_length == col("tokens"), col("text"))
        .otherwise(array_join(segment, ""))
        .alias("text"),
    )


def _summarize_parts(segments: DataFrame, summarizer: Summarizer) -> DataFrame:
    """Concatenate each part's segments in order and summarise the result."""
    # Use a fixed partition count: inference is slow even when the data is small.
    num_partitions = segments.sparkSession.sparkContext.defaultParallelism
    parts = segments.repartition(num_partitions, *_CONVERSATION_KEYS, "part").groupBy(
        *_CONVERSATION_KEYS, "part", "parts"
    )
    part_texts = parts.agg(
        F.max("end_s").alias("end_s"),
        F.sum("messages").alias("messages"),
        F.sum("tokens").alias("tokens"),
        trim(concat_in_order("text", ["position"], " ")).alias("text"),
    )
    return summarize(part_texts, summarizer=summarizer).drop("text")
