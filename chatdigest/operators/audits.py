"""Data quality checks between pipeline stages for dropped, malformed, missing and late records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    octet_length,
    sha2,
    unhex,
    unix_millis,
    when,
)
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from chatdigest.functions.times import local_date, truncate_to_seconds
from chatdigest.operators.documents import has_message_key, timed
from chatdigest.operators.ingest import decode_messages, with_message
from chatdigest.operators.ordered import with_preceding_max, with_preceding_sum
from chatdigest.schemas import MESSAGE, MESSAGE_KEY, record
from chatdigest.sources import files
from chatdigest.sources.tables import load_path, read_table

SLOW_LAG_MS = 60_000

_VALIDATION_SCHEMA = record(
    record_offset=LongType(), verdict=StringType(), payload_bytes=IntegerType()
)
_OUTPUT_SCHEMAS = {
    "accepted": StructType([*_VALIDATION_SCHEMA.fields, *MESSAGE.fields]),
    "quarantine": StructType(
        [*_VALIDATION_SCHEMA.fields, *record(value=BinaryType()).fields]
    ),
}


def update_intake_report(updates: DataFrame) -> DataFrame:
    """Count ``deliveries`` and distinct ``updates`` per chat and update kind.

    Only ``text`` updates reach the topic; ``no_text``, ``edit`` and ``other`` are dropped.
    """
    is_message = col("message").isNotNull()
    kind = (
        when(col("message.text").isNotNull(), "text")
        .when(is_message, "no_text")
        .when(col("edited_message").isNotNull(), "edit")
        .otherwise("other")
    )
    id_chat = when(is_message, col("message.chat.id")).otherwise(
        col("edited_message.chat.id")
    )
    return updates.groupBy(id_chat.alias("id_chat"), kind.alias("kind")).agg(
        count("*").alias("deliveries"), count_distinct("update_id").alias("updates")
    )


def with_verdict(records: DataFrame) -> DataFrame:
    """Add each topic record's decoded ``message`` and a ``verdict``: ``ok``, or the first failed validation."""
    verdict = (
        when(col("message").isNull(), "unreadable")
        .when(
            col("message.id_chat").isNull() | col("message.id_message").isNull(),
            "no_key",
        )
        .when(_valid_event_seconds(col("message.timestamp")).isNull(), "no_time")
        .when(col("message.text").isNull(), "no_text")
        .otherwise("ok")
    )
    return with_message(records).withColumn("verdict", verdict)


def validate_topic(
    records: DataFrame, output_dir: str, load_name: str = "validated"
) -> None:
    """Append valid records to ``<output_dir>/accepted`` as messages, and the rest to ``<output_dir>/quarantine``.

    Quarantined records keep their raw payload. Both tables are written in one pass over the topic, and
    the write to each is idempotent per ``load_name``.
    """
    spark = records.sparkSession
    is_valid = col("verdict") == "ok"
    routed = with_verdict(records).select(
        "record_offset",
        "verdict",
        octet_length("value").alias("payload_bytes"),
        *(
            when(is_valid, col("message")[name]).alias(name)
            for name in MESSAGE.fieldNames()
        ),
        when(~is_valid, col("value")).alias("value"),
        when(is_valid, "accepted").otherwise("quarantine").alias("table"),
    )
    with files.staging_folder(spark, output_dir) as staging_dir:
        routed.write.partitionBy("table").parquet(staging_dir)
        for table in _OUTPUT_SCHEMAS:
            target_dir = load_path(f"{output_dir}/{table}", load_name)
            if not files.exists(spark, target_dir):
                files.make_folder(spark, f"{staging_dir}/table={table}")
                files.move(spark, f"{staging_dir}/table={table}", target_dir)


def read_validated(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the accepted messages and quarantined records written by :func:`validate_topic`."""
    accepted, quarantine = (
        read_table(spark, f"{path}/{name}", schema)
        for name, schema in _OUTPUT_SCHEMAS.items()
    )
    return accepted, quarantine


def topic_index_reconciliation(records: DataFrame, index: DataFrame) -> DataFrame:
    """Count each chat's messages that are only in the topic, only in the index or in both, and text mismatches."""

    def hash_texts(messages: DataFrame, order_column: str) -> DataFrame:
        # Compare SHA-256 hashes to avoid shuffling the full texts.
        text_hash = unhex(sha2("text", 256)).alias("digest")
        return messages.filter(has_message_key()).select(
            *MESSAGE_KEY, order_column, text_hash
        )

    topic_hashes = hash_texts(decode_messages(records), "record_offset")
    index_hashes = hash_texts(index, "doc_seq")
    same_text = max_by("digest", "record_offset").eqNullSafe(
        max_by("digest", "doc_seq")
    )
    messages = (
        topic_hashes.unionByName(index_hashes, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min("record_offset").alias("first_offset"),
            F.max("doc_seq").isNotNull().alias("indexed"),
            same_text.alias("same_text"),
        )
    )
    in_topic = col("first_offset").isNotNull()
    in_index = col("indexed")
    return messages.groupBy("id_chat").agg(
        count_if(~in_index).alias("only_topic"),
        count_if(~in_topic).alias("only_index"),
        count_if(in_topic & in_index).alias("in_both"),
        count_if(in_topic & in_index & ~col("same_text")).alias("text_differs"),
        F.min(when(~in_index, col("first_offset"))).alias("first_missing_offset"),
    )


def late_documents(index: DataFrame) -> DataFrame:
    """Return documents that arrived at or behind the event-time high-water mark, with the lag as ``behind_ms``.

    These are exactly the documents that an incremental reader with a timestamp-only cursor can miss.
    """
    documents = timed(index).select("doc_seq", *MESSAGE_KEY, "event_ms")
    with_watermark = with_preceding_max(
        documents, [], ["doc_seq"], col("event_ms"), "mark"
    )
    with_lag = with_watermark.select(
        *documents.columns, (col("mark") - col("event_ms")).alias("behind_ms")
    )
    return with_lag.filter(col("behind_ms") >= 0)


def ingest_lag_daily(
    records: DataFrame, slow_threshold_ms: int = SLOW_LAG_MS
) -> DataFrame:
    """Compute statistics per UTC day for the lag between message event time and topic append time.

    Percentiles are exact. They use cumulative counts over each day's distinct lags, so a
    high-volume day is never shuffled to a single task.
    """
    appended_ms = unix_millis("appended_at")
    lags = decode_messages(records, keep=("appended_at",)).select(
        local_date(appended_ms, "UTC").alias("day"),
        (appended_ms - 1000 * _valid_event_seconds(col("timestamp"))).alias("lag"),
    )
    histogram = lags.groupBy("day", "lag").agg(
        count("*").alias("records"), count("lag").alias("timed")
    )
    cumulative = with_preceding_sum(
        histogram, ["day"], ["lag"], col("timed"), "below", total="all_timed"
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * (col("below") + col("timed")) >= percent * col(
            "all_timed"
        )
        return F.min(when(reaches_percentile, col("lag")))

    return cumulative.groupBy("day").agg(
        F.sum("records").alias("records"),
        F.sum("timed").alias("timed_records"),
        percentile(50).alias("median_lag_ms"),
        percentile(99).alias("p99_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
        F.sum(when(col("lag") > slow_threshold_ms, col("timed")).otherwise(0)).alias(
            "slow_records"
        ),
    )


def _valid_event_seconds(epoch: Column) -> Column:
    """Truncate an epoch timestamp to whole seconds, returning null for invalid event times such as 0."""
    return when(epoch >= 1, truncate_to_seconds(epoch))
