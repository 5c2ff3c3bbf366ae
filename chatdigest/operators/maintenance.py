"""Batch jobs that backfill, compact, deduplicate, merge and export indexes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.functions.times import DEFAULT_ZONE
from chatdigest.operators.documents import (
    Instant,
    has_message_key,
    filter_time_range,
    with_event_time,
)
from chatdigest.operators.enrich import enrich_messages, summarize
from chatdigest.operators.ingest import decode_messages
from chatdigest.operators.rows import latest_per_key
from chatdigest.schemas import DOCUMENT, MESSAGE_KEY
from chatdigest.sources.index import (
    append_to_index,
    create_index,
    read_index,
    write_new_index,
)
from chatdigest.sources.keyed import CHANGED_IN, CREATED_IN, KeyedTable
from chatdigest.sources.scratch import materialize, scratch_scope
from chatdigest.sources.tables import append_load, write_table

_FIRST_BACKFILL_SEQ = -(2**62)


def backfill(
    messages: DataFrame,
    index_path: str,
    load_id: str = "backfill",
    summarizer: Summarizer = lead_summary,
    zone: str = DEFAULT_ZONE,
) -> bool:
    """Enrich stored messages and append them to an index, once per ``load_id``. Return whether the load was written.

    The documents get negative ``doc_seq`` values greater than those of earlier backfills. These can't
    collide with topic offsets, and a duplicate ingested from the topic counts as newer.
    """
    spark = messages.sparkSession
    first_seq = _FIRST_BACKFILL_SEQ
    if not create_index(spark, index_path):
        max_seq = (
            read_index(spark, index_path)
            .filter(col("doc_seq") < 0)
            .agg(F.max("doc_seq"))
            .first()[0]
        )
        first_seq = first_seq if max_seq is None else max_seq + 1
    sequenced = messages.withColumn(
        "doc_seq", monotonically_increasing_id() + first_seq
    )
    return append_to_index(
        enrich_messages(sequenced, summarizer, zone), index_path, load_id
    )


def export_time_range(
    index: DataFrame, start: Instant | None, end: Instant | None, output_path: str
) -> DataFrame:
    """Write the documents between ``start`` and ``end`` inclusive to a new directory, and return that table."""
    return write_table(
        filter_time_range(index, start, end).select(*DOCUMENT.fieldNames(), "event_ms"),
        output_path,
    )


def write_compacted(index: DataFrame, output_path: str) -> DataFrame:
    """Compact all documents into a new index of large files, range-partitioned by event time.

    A streaming index accumulates small files from every micro-batch, and late messages widen each file's
    time range. After compaction, a time range query skips all files outside the range.
    """
    partitioned = with_event_time(index).repartitionByRange("event_ms", "doc_seq")
    return write_new_index(partitioned.select(*DOCUMENT.fieldNames()), output_path)


def deduplicate(index: DataFrame) -> DataFrame:
    """Keep the latest document per message and all null-key documents, with the original row count as ``copies``."""
    # Give each null-key document its own group, so they aren't all shuffled to one task.
    surrogate_key = when(~has_message_key(), col("doc_seq"))
    documents = index.select(*DOCUMENT.fieldNames(), surrogate_key.alias("_alone"))
    deduplicated = latest_per_key(
        documents, [*MESSAGE_KEY, "_alone"], ["doc_seq"], F.count("*").alias("copies")
    )
    return deduplicated.select(*DOCUMENT.fieldNames(), "copies")


def write_deduplicated(index: DataFrame, output_path: str) -> DataFrame:
    """Write the result of :func:`deduplicate` as a new index and return it."""
    return write_new_index(deduplicate(index), output_path)


def resummarize(index: DataFrame, summarizer: Summarizer = lead_summary) -> DataFrame:
    """Recompute each document's summary and summary length, and flag whether the summary ``changed``."""
    resummarized = summarize(
        index.withColumnRenamed("summary", "_stored"), summarizer=summarizer
    )
    with_length = resummarized.withColumn("summary_length", length("summary"))
    changed = ~col("summary").eqNullSafe(col("_stored"))
    return with_length.select(*DOCUMENT.fieldNames(), changed.alias("changed"))


def write_resummarized(
    index: DataFrame, output_path: str, summarizer: Summarizer = lead_summary
) -> DataFrame:
    """Write the result of :func:`resummarize` as a new index and return it. The source index is not modified."""
    return write_new_index(resummarize(index, summarizer), output_path)


class MergedIndex:
    """An upsert-based index with one document per message, where a replayed record replaces the document.

    ``<path>/documents`` holds the documents, and ``<path>/keyless`` holds the rows without a message key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.documents = KeyedTable(spark, f"{path}/documents", DOCUMENT, MESSAGE_KEY)
        self.keyless_path = f"{path}/keyless"

    def seed(self, index: DataFrame) -> None:
        """Initialize from the latest document for each message in ``index``. No-op if already initialized."""
        if self.documents.is_new():
            self._apply(
                index.select(*DOCUMENT.fieldNames()),
                "seed",
                lambda documents: documents,
            )

    def merge(
        self,
        records: DataFrame,
        summarizer: Summarizer = lead_summary,
        zone: str = DEFAULT_ZONE,
    ) -> int:
        """Upsert each message's document from its latest record, and return the merge's version.

        The load ID is a fingerprint of all offsets and payloads, so replaying the same batch is a no-op, while any
        other batch is merged. Records are deduplicated first, so each message is summarized only once.
        """
        with scratch_scope(records.sparkSession):
            hashed = records.withColumn(
                "hash", xxhash64("record_offset", "value").cast("decimal(38, 0)")
            )
            decoded = materialize(
                decode_messages(hashed, keep=("record_offset", "hash"))
            )
            count, fingerprint = decoded.agg(F.count("*"), F.sum("hash")).first()
            messages = decoded.drop("hash").withColumnRenamed(
                "record_offset", "doc_seq"
            )
            enrich = partial(enrich_messages, summarizer=summarizer, zone=zone)
            return self._apply(messages, f"{count}-records-{fingerprint}", enrich)

    def changes_since(self, version: int) -> DataFrame:
        """Return every document with its ``action`` since ``version`` (inclusive): kept, inserted or updated."""
        action = (
            when(col(CHANGED_IN) < version, "kept")
            .when(col(CREATED_IN) >= version, "inserted")
            .otherwise("updated")
        )
        return (
            self.documents.read(versions=True)
            .withColumn("action", action)
            .drop(CREATED_IN, CHANGED_IN)
        )

    def _apply(
        self,
        df: DataFrame,
        load_id: str,
        to_documents: Callable[[DataFrame], DataFrame],
    ) -> int:
        append_load(
            to_documents(df.filter(~has_message_key())), self.keyless_path, load_id
        )
        latest = latest_per_key(df.filter(has_message_key()), MESSAGE_KEY, ["doc_seq"])
        return self.documents.upsert(to_documents(latest), load_id)
