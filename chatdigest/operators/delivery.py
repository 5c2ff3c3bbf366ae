"""Send replies to the chat service, oldest first within each chat, and record the delivery outcomes.

Outcomes are partitioned by message week, and each chat's latest ``send_order`` is stored alongside them, so a
delivery run reads only the partitions for its own replies instead of scanning the full history.
"""

import heapq
import itertools
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from chatdigest.operators.joins import salted_lookup
from chatdigest.operators.ordered import with_preceding_sum
from chatdigest.operators.rows import latest_per_key
from chatdigest.schemas import REPLY, record
from chatdigest.sources import files
from chatdigest.sources.keyed import KeyedTable
from chatdigest.sources.scratch import materialize, scratch_scope, create_workspace
from chatdigest.sources.tables import (
    append_to_partitions,
    read_folders,
    read_table,
    write_table,
)

# Takes a reply (with chat_id, reply_to_message_id, text and its other columns as attributes) and the
# 1-based attempt number. Returns whether the service accepted it; an exception counts as a failed attempt.
Sender = Callable[[Any, int], bool]

_OUTCOME_SCHEMA = record(
    send_order=LongType(), attempts=IntegerType(), status=StringType()
)
DELIVERY = StructType([*REPLY.fields, *_OUTCOME_SCHEMA.fields])

# doc_seq is not unique across indexes that share an outbox, so the reply key includes the message key.
_REPLY_KEYS = ["doc_seq", "chat_id", "reply_to_message_id"]
_OLDEST_FIRST = ["event_ms", "reply_to_message_id", "doc_seq"]
_WEEK_EXPR = f"event_ms div {7 * 86_400_000} AS week"
_LAST_ORDER_SCHEMA = record(chat_id=LongType(), send_order=LongType())


def read_deliveries(spark: SparkSession, outbox: str) -> DataFrame:
    """Return each attempted reply with its ``send_order``, total ``attempts`` across runs and latest ``status``."""
    outcomes = read_table(spark, outbox, DELIVERY).where(col("status").isNotNull())
    return latest_per_key(outcomes, _REPLY_KEYS, ["attempts"]).select(
        DELIVERY.fieldNames()
    )


def deliver_replies(
    replies: DataFrame, outbox: str, connect: Callable[[], Sender], **options
) -> None:
    """Send the replies that have no status in the outbox, and append each as ``sent`` or ``failed``.

    ``options`` are passed to :func:`send_replies`.
    """
    spark = replies.sparkSession
    files.make_folder(spark, outbox)
    orders = KeyedTable(
        spark,
        f"{outbox}/_orders",
        _LAST_ORDER_SCHEMA,
        ["chat_id"],
        precedence=["send_order"],
    )

    def get_max_send_orders(outcomes: DataFrame) -> DataFrame:
        return outcomes.groupBy("chat_id").agg(F.max("send_order").alias("send_order"))

    with scratch_scope(spark):
        replies, order_offset = materialize(replies), lit(0)
        # Safe to collect: there is at most one row per calendar week.
        week_paths = [
            f"{outbox}/week={row.week}"
            for row in replies.selectExpr(_WEEK_EXPR).distinct().collect()
        ]
        existing_paths = [path for path in week_paths if files.exists(spark, path)]
        if existing_paths or not orders.is_new():
            attempted = read_folders(spark, existing_paths, DELIVERY)
            # Include the outcomes, since a failed run may have written some without updating the orders table.
            max_orders = get_max_send_orders(
                orders.read().union(attempted.select(_LAST_ORDER_SCHEMA.names))
            ).toDF("chat_id", "_numbered")
            replies = salted_lookup(
                replies.join(attempted, _REPLY_KEYS, "left_anti"),
                max_orders,
                ["chat_id"],
                ["doc_seq"],
            )
            order_offset = zeroifnull("_numbered")
        queue = _with_queue_position(replies).withColumns(
            {"send_order": order_offset + col("_waiting") + 1, "attempts": lit(0)}
        )
        send_replies(queue.drop("_numbered"), outbox, connect, **options)
        orders.upsert(
            get_max_send_orders(read_folders(spark, week_paths, DELIVERY)),
            uuid.uuid4().hex,
        )


def retry_failed_replies(
    spark: SparkSession, outbox: str, connect: Callable[[], Sender], **options
) -> None:
    """Retry the failed replies in the outbox, preserving ``send_order`` and accumulating attempt counts."""
    with scratch_scope(spark):
        failed = (
            read_deliveries(spark, outbox)
            .where(col("status") == "failed")
            .drop("status")
        )
        send_replies(_with_queue_position(failed), outbox, connect, **options)


def send_replies(
    queue: DataFrame,
    outbox: str,
    connect: Callable[[], Sender],
    max_attempts: int = 3,
    retry_pause: float = 0.5,
    wave_size: int = 50_000,
) -> None:
    """Send queued replies and record the outcome of each.

    ``connect`` is called once per task and returns the sender. A rejected reply is retried with exponential
    backoff starting at ``retry_pause`` seconds, for up to ``max_attempts`` attempts in total. Pending retries
    don't block later replies, and each task serves its chats round-robin.

    Replies within a chat must be sent sequentially. Chats with more than ``wave_size`` replies are therefore
    processed separately, in batches (waves) of that size, each recorded before the next begins.
    Delivery is at-least-once: a failure resends at most part of one wave.
    """
    if max_attempts < 1:
        raise ValueError("A reply needs at least one attempt")
    spark = queue.sparkSession
    schema = queue.drop("_backlog").schema
    send_partition = _make_send_task(connect, max_attempts, retry_pause)
    # Partition the queue by wave so that each wave is read only once.
    staging_path = f"{create_workspace(spark)}/waves"
    partition_cols = {
        "_large": col("_backlog") > wave_size,
        "_wave": expr(f"_waiting div {int(wave_size)}"),
    }
    queue.withColumns(partition_cols).drop("_backlog").write.partitionBy(
        *partition_cols
    ).parquet(staging_path)

    def send_waves(queue_path: str) -> None:
        for wave_path in sorted(
            files.glob_paths(spark, f"{queue_path}/_wave=*"),
            key=lambda path: int(path.rpartition("=")[2]),
        ):
            # Use a fixed partition count: sending is slow even when the data is small.
            by_chat = read_table(spark, wave_path, schema).repartition(
                spark.sparkContext.defaultParallelism, "chat_id"
            )
            interleaved = by_chat.sortWithinPartitions("_waiting", "chat_id").drop(
                "_waiting"
            )
            # Write the outcomes before shuffling by week, so that a lost shuffle file can't trigger a resend.
            load_id = f"sent-{uuid.uuid4().hex}"
            outcomes = write_table(
                interleaved.mapInPandas(send_partition, DELIVERY),
                f"{staging_path}-{load_id}",
            )
            append_to_partitions(
                outcomes.selectExpr("*", _WEEK_EXPR), outbox, load_id, "week"
            )

    with ThreadPoolExecutor() as pool:
        queue_paths = files.glob_paths(spark, f"{staging_path}/_large=*")
        futures = [
            pool.submit(inheritable_thread_target(spark)(send_waves), queue_path)
            for queue_path in queue_paths
        ]
    for future in futures:
        future.result()


def _with_queue_position(replies: DataFrame) -> DataFrame:
    """Add each reply's 0-based position in its chat's queue (``_waiting``) and the queue's size (``_backlog``)."""
    return with_preceding_sum(
        replies, ["chat_id"], _OLDEST_FIRST, lit(1), "_waiting", "_backlog"
    )


def _make_send_task(
    connect: Callable[[], Sender], max_attempts: int, retry_pause: float
):
    columns = DELIVERY.fieldNames()

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send, retry_heap, completed, tiebreaker = None, [], [], itertools.count()

        def attempt_send(reply, attempt: int) -> None:
            try:
                accepted = send(reply, reply.attempts + attempt)
            except Exception:
                logging.getLogger("chatdigest.delivery").exception(
                    "Reply %s was not sent", reply.doc_seq
                )
                accepted = False
            if accepted or attempt == max_attempts:
                outcome = {
                    "attempts": reply.attempts + attempt,
                    "status": "sent" if accepted else "failed",
                }
                completed.append(reply._asdict() | outcome)
            else:
                retry_at = time.monotonic() + retry_pause * 2 ** (attempt - 1)
                heapq.heappush(
                    retry_heap, (retry_at, next(tiebreaker), reply, attempt + 1)
                )

        def run_due_retries() -> None:
            while retry_heap and retry_heap[0][0] <= time.monotonic():
                attempt_send(*heapq.heappop(retry_heap)[2:])

        def flush_outcomes() -> Iterator[pd.DataFrame]:
            if completed:
                yield pd.DataFrame(completed, columns=columns)
                completed.clear()

        for batch in batches:
            send = send or connect()
            for reply in batch.itertuples(False, "Reply"):
                run_due_retries()
                attempt_send(reply, 1)
            yield from flush_outcomes()
        while retry_heap:
            time.sleep(max(retry_heap[0][0] - time.monotonic(), 0))
            run_due_retries()
        yield from flush_outcomes()

    return send_partition
