"""Data retention: expire old topic records and erase the chats that have removed the bot.

Both jobs write new tables and leave their input unchanged, for its owner to replace.
"""

import uuid
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    max_by,
    sha2,
    timestamp_micros,
    unix_micros,
)

from chatdigest.functions.payloads import parse_message
from chatdigest.functions.times import UNIX_EPOCH, to_micros
from chatdigest.operators.documents import Instant, has_message_key
from chatdigest.operators.ingest import decode_messages
from chatdigest.operators.joins import having_keys, lacking_keys
from chatdigest.operators.replies import STATUS_BOT_REMOVED, STATUS_DELIVERED
from chatdigest.schemas import MESSAGE_KEY, TOPIC_RECORD
from chatdigest.sources import files
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import materialize, scratch_scope
from chatdigest.sources.tables import append_load
from chatdigest.sources.topic import read_topic

RETENTION = timedelta(hours=168)


def get_last_append_time(records: DataFrame) -> datetime:
    """Return the topic's latest append time, or the Unix epoch if it is empty."""
    return UNIX_EPOCH + timedelta(
        microseconds=records.agg(F.max(unix_micros("appended_at"))).first()[0] or 0
    )


def expire_records(
    records: DataFrame,
    index: DataFrame,
    topic: str,
    archive: str,
    as_of: Instant,
    retention: timedelta = RETENTION,
) -> None:
    """Write the records appended within ``retention`` of ``as_of`` to a new ``topic``, unless it already exists.

    An expired record is dropped only if the index has its message with identical text. All other expired records,
    including malformed ones, are appended to ``archive`` unless it already has their offset. Both outputs are topics.
    """
    spark = records.sparkSession
    columns = TOPIC_RECORD.fieldNames()
    cutoff_us = to_micros(as_of) - retention // timedelta(microseconds=1)
    is_expired = col("appended_at") < timestamp_micros(lit(cutoff_us))
    text_hash = coalesce(sha2("text", 256), lit("no text")).alias("wording")

    files.make_folder(spark, archive)
    with scratch_scope(spark):
        indexed = materialize(
            index.filter(has_message_key()).select(*MESSAGE_KEY, text_hash)
        )
        expired = decode_messages(
            records.filter(is_expired), keep=tuple(columns)
        ).select(*columns, *MESSAGE_KEY, text_hash)
        to_archive = lacking_keys(expired, indexed).join(
            read_topic(spark, archive), "record_offset", "left_anti"
        )
        append_load(to_archive.select(columns), archive, f"expired-{uuid.uuid4().hex}")
    files.write_once(
        spark, topic, records.filter(~is_expired).select(columns).write.parquet
    )


def get_retention_status(records: DataFrame, topic: str, archive: str) -> DataFrame:
    """Return each record's status (``fate``) and stored ``payload_bytes`` after :func:`expire_records`."""

    def read_with_status(path: str, status: str) -> DataFrame:
        size = length("value").alias("payload_bytes")
        return read_topic(records.sparkSession, path).select(
            "record_offset", lit(status).alias("fate"), size
        )

    statuses = read_with_status(topic, "kept").union(
        read_with_status(archive, "archived")
    )
    return (
        records.select("record_offset")
        .join(statuses, "record_offset", "left")
        .fillna({"fate": "deleted"})
    )


def find_removed_chats(receipts: DataFrame) -> DataFrame:
    """Return the ``id_chat`` of each chat that has banned the bot and had no successful delivery since."""
    relevant = receipts.filter(
        col("chat_id").isNotNull()
        & col("status_code").isin(STATUS_DELIVERED, STATUS_BOT_REMOVED)
    )
    latest = relevant.groupBy(col("chat_id").alias("id_chat")).agg(
        max_by("status_code", "receipt_id").alias("status")
    )
    return latest.filter(col("status") == STATUS_BOT_REMOVED).select("id_chat")


def erase_chats(source: Dataset, chats: DataFrame, output: str) -> Dataset:
    """Copy every store that holds messages to ``output``, excluding rows whose ``id_chat`` is in ``chats``.

    Rows whose chat can't be determined are kept. Raises ``FileExistsError`` if a store exists under ``output``.
    """
    erased = Dataset(source.spark, output)
    with scratch_scope(source.spark):
        # Snapshot the chat IDs, so that every store drops the same chats even if new receipts arrive.
        chats = materialize(chats.select("id_chat"))
        for name, df in _read_stores(source).items():
            if name == "theme_labels":
                retained = df.join(
                    having_keys(source.index(), chats).select("doc_seq"),
                    "doc_seq",
                    "left_anti",
                )
            else:
                retained = lacking_keys(_with_chat_id(name, df, source), chats)
            _write_new_table(
                source.spark, retained.select(df.columns), erased.path(name)
            )
    return erased


def erasure_report(source: Dataset, erased: Dataset) -> DataFrame:
    """Count the rows before and after :func:`erase_chats` per ``store`` and ``id_chat``, including null IDs."""
    tagged_dfs = [
        _with_chat_id(name, df, source).select(
            lit(name).alias("store"), "id_chat", lit(dataset is erased).alias("after")
        )
        for dataset in (source, erased)
        for name, df in _read_stores(dataset).items()
    ]
    counts = count_if(~col("after")).alias("rows_before"), count_if("after").alias(
        "rows_after"
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("store", "id_chat").agg(*counts)


def _read_stores(dataset: Dataset) -> Mapping[str, DataFrame]:
    return {
        "bot_updates": dataset.updates(),
        "chat_messages": dataset.messages(),
        "topic_records": dataset.topic(),
        "message_index": dataset.index().drop("month"),
        "theme_labels": dataset.theme_labels(),
    }


def _with_chat_id(store: str, df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``id_chat`` to a store's rows. Theme labels take it from their document in ``dataset``."""
    match store:
        case "bot_updates":
            return df.withColumn(
                "id_chat", coalesce("message.chat.id", "edited_message.chat.id")
            )
        case "topic_records":
            return df.withColumn("id_chat", parse_message(col("value"))["id_chat"])
        case "theme_labels":
            return df.join(
                dataset.index().select("doc_seq", "id_chat"), "doc_seq", "left"
            )
    return df


def _write_new_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    if not files.write_once(spark, path, df.write.parquet):
        raise FileExistsError(f"{path} exists already")
