"""Match each document to the first successful delivery receipt for its reply within a time limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    floor,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from chatdigest.operators.joins import salted_lookup
from chatdigest.operators.replies import STATUS_DELIVERED, filter_answerable
from chatdigest.schemas import MESSAGE_KEY

ONE_HOUR_MS = 3_600_000


def build_reply_events(index: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union answerable documents and delivery receipts into one event table. Also supports streaming input.

    Each event has a message key, an ``event_ms``, and either a ``doc_seq`` or a ``receipt_id`` with
    its exact timestamp ``sent_us``.
    """
    documents = filter_answerable(index).select(*MESSAGE_KEY, "event_ms", "doc_seq")
    deliveries = receipts.filter(col("status_code") == STATUS_DELIVERED).select(
        col("chat_id").alias("id_chat"),
        col("reply_to_message_id").alias("id_message"),
        unix_millis("sent_at").alias("event_ms"),
        unix_micros("sent_at").alias("sent_us"),
        "receipt_id",
    )
    return documents.unionByName(deliveries.dropna(), allowMissingColumns=True)


def match_receipts(events: DataFrame, within_ms: int = ONE_HOUR_MS) -> DataFrame:
    """As-of join each document event to its message's first receipt from 0 to ``within_ms`` later, inclusive.

    A plain join would pair every duplicate of a message with every retry. Instead, each message's events are
    aggregated to one row per millisecond and scanned in reverse time order, in buckets of ``within_ms``.
    """
    event_keys = [*MESSAGE_KEY, "event_ms"]
    is_receipt = col("receipt_id").isNotNull()
    bucket = floor(col("event_ms") / within_ms)
    # A receipt can match documents in its own time bucket or the previous one.
    bucketed = events.withColumn(
        "slot", explode(sequence(bucket - is_receipt.cast("int"), bucket))
    )
    aggregated = bucketed.groupBy(*event_keys, "slot").agg(
        F.min(when(is_receipt, struct("sent_us", "receipt_id", "event_ms"))).alias(
            "receipt"
        ),
        bool_or(~is_receipt).alias("has_document"),
    )
    desc_window = Window.partitionBy(*MESSAGE_KEY, "slot").orderBy(desc("event_ms"))
    next_receipts = aggregated.withColumn(
        "receipt", F.min("receipt").over(desc_window)
    ).filter("has_document")
    latency = (col("receipt.event_ms") - col("event_ms")).alias("latency_ms")
    matches = next_receipts.select(
        *event_keys, "receipt.receipt_id", "receipt.sent_us", latency
    )
    documents = events.filter(~is_receipt).select("doc_seq", *event_keys)
    return salted_lookup(
        documents,
        matches.filter(col("latency_ms") <= within_ms),
        event_keys,
        ["doc_seq"],
    )
