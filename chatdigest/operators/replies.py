"""Build replies from documents, paginate them with a cursor, and track their delivery."""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.functions.times import to_millis
from chatdigest.operators.documents import (
    Instant,
    filter_time_range_millis,
    has_message_key,
    with_event_time,
)
from chatdigest.operators.enrich import summarize
from chatdigest.operators.ingest import message_versions
from chatdigest.operators.ordered import row_index_in_partition, with_sorted_row_number
from chatdigest.operators.rows import earliest_per_key, latest_per_key, top_rows
from chatdigest.schemas import MESSAGE_KEY, REPLY
from chatdigest.sources import files
from chatdigest.sources.scratch import materialize, scratch_scope
from chatdigest.sources.tables import append_load, load_path, read_table

PAGE_SIZE = 10
REPLY_KEY = ("chat_id", "reply_to_message_id")

# Status codes of the chat service.
STATUS_DELIVERED = 200
STATUS_BOT_REMOVED = 403
STATUS_RATE_LIMITED = 429

_DOCUMENT_ORDER = ("event_ms", "id_chat", "id_message", "doc_seq")
_REPLY_ORDER = ("event_ms", *REPLY_KEY, "doc_seq")
_CURSOR_TYPES = ("bigint", "bigint", "int", "bigint")


class Cursor(NamedTuple):
    """A keyset pagination cursor over replies. Defaults to the Unix epoch.

    A timestamp-only cursor skips every document with that timestamp, so a page that ends partway
    through them would lose the rest. The remaining fields act as tie-breakers.
    """

    event_ms: int = 0
    id_chat: int | None = None
    id_message: int | None = None
    doc_seq: int | None = None

    @classmethod
    def at(
        cls, time: Instant, id_chat: int | None = None, id_message: int | None = None
    ) -> "Cursor":
        """Create a cursor at a timestamp, or at a specific message with that timestamp."""
        return cls(to_millis(time), id_chat, id_message)

    def columns(self) -> list[Column]:
        """Return the cursor's fields as typed, aliased literal columns."""
        fields = zip(self, _CURSOR_TYPES, self._fields)
        return [
            lit(value).cast(data_type).alias(name) for value, data_type, name in fields
        ]


def filter_answerable(index: DataFrame) -> DataFrame:
    """Keep the documents that have a message key, a summary and an event time after the epoch."""
    candidates = index.filter(has_message_key() & col("summary").isNotNull())
    return with_event_time(candidates).filter(col("event_ms") > 0)


def build_replies(index: DataFrame) -> DataFrame:
    """Build one reply per answerable document, addressed to its message, with the summary as the text."""
    return filter_answerable(index).select(
        "doc_seq",
        col("id_chat").alias("chat_id"),
        col("id_message").alias("reply_to_message_id"),
        col("summary").alias("text"),
        "event_ms",
    )


def filter_after_cursor(index: DataFrame, cursor: Cursor = Cursor()) -> DataFrame:
    """Keep the documents strictly after the cursor, comparing only its leading non-null fields."""
    prefix_length = cursor.index(None) if None in cursor else len(cursor)
    is_after_cursor = struct(*_DOCUMENT_ORDER[:prefix_length]) > struct(
        *cursor.columns()[:prefix_length]
    )
    return filter_time_range_millis(index, cursor.event_ms, None).filter(
        is_after_cursor
    )


def reply_page(
    index: DataFrame, cursor: Cursor = Cursor(), size: int = PAGE_SIZE
) -> DataFrame:
    """Return the oldest answerable documents after the cursor, with their position on the page as ``place``."""
    pending = filter_after_cursor(filter_answerable(index), cursor).select(
        *_DOCUMENT_ORDER, "summary"
    )
    page = top_rows(pending, _DOCUMENT_ORDER, size, "place")
    return page.select(
        "place", "doc_seq", "event_ms", "id_chat", "id_message", "summary"
    )


def next_cursor(
    index: DataFrame, cursor: Cursor = Cursor(), size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row with the pending document count (``waiting``) and the cursor advanced by one page.

    An empty page leaves the cursor unchanged.
    """
    pending = filter_after_cursor(filter_answerable(index), cursor).select(
        *_DOCUMENT_ORDER
    )
    # Compute both results in one scan: each partition emits its row count and its local first page.
    ranked = pending.sortWithinPartitions(*_DOCUMENT_ORDER).withColumn(
        "place", row_index_in_partition()
    )
    candidates = collect_list(when(col("place") < size, struct(*_DOCUMENT_ORDER)))
    last_key = try_element_at(F.slice(sort_array(candidates), 1, size), lit(-1))
    result = ranked.agg(
        count("*").alias("waiting"),
        coalesce(last_key, struct(*cursor.columns())).alias("last"),
    )
    return result.select("waiting", "last.*")


def append_to_outbox(
    replies: DataFrame, outbox: str, load_id: str | None = None
) -> bool:
    """Append replies to an outbox table, idempotently if ``load_id`` is given. Return whether they were written."""
    return append_load(replies, outbox, load_id or uuid.uuid4().hex)


def paginate_replies(
    index: DataFrame,
    cursor: Cursor = Cursor(),
    first_page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return all replies after the cursor, each with its ``page`` number and position on that page (``place``)."""
    replies = with_sorted_row_number(
        build_replies(filter_after_cursor(index, cursor)), _REPLY_ORDER, "position"
    )
    page = expr(f"position div {int(size)}") + first_page
    position_in_page = (col("position") % size + 1).cast("int")
    return replies.withColumns({"page": page, "place": position_in_page}).drop(
        "position"
    )


def read_pages(spark: SparkSession, outbox: str) -> DataFrame:
    """Read an outbox's replies, with the ``page`` and ``place`` assigned by :func:`catch_up`."""
    return read_table(spark, outbox, f"{REPLY.toDDL()}, page bigint, place int")


def read_saved_cursor(spark: SparkSession, outbox: str) -> tuple[Cursor, int]:
    """Return the cursor and page of the last reply written by :func:`catch_up`, or the epoch and 0 if none."""
    load_paths = files.glob_paths(spark, f"{outbox}/load=pages-*")
    if not load_paths:
        return Cursor(), 0
    last_reply = spark.read.parquet(
        *files.glob_paths(spark, f"{load_paths[-1]}/_cursor/*.parquet")
    ).first()
    return Cursor(*(last_reply[name] for name in _REPLY_ORDER)), last_reply.page


def catch_up(index: DataFrame, outbox: str, size: int = PAGE_SIZE) -> bool:
    """Paginate and append the replies after the outbox's saved cursor. Return whether there were any.

    The new cursor is committed in the same load, so replies and cursor stay consistent. Late-arriving
    documents behind the cursor are skipped; the reply stream and the backlog pick those up.
    """
    spark = index.sparkSession
    files.make_folder(spark, outbox)
    cursor, last_page = read_saved_cursor(spark, outbox)
    target = load_path(outbox, f"pages-{last_page + 1:015d}")
    with scratch_scope(spark):
        replies = paginate_replies(index, cursor, last_page + 1, size)
        return not replies.isEmpty() and files.write_once(
            spark, target, partial(_write_with_cursor, replies)
        )


def reply_backlog(index: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one reply per message with no successful delivery receipt, with its attempt count and last status.

    Both sides are reduced to one row per message first, so duplicates and retries don't fan out the join.
    """
    replies = latest_per_key(build_replies(index), REPLY_KEY, ["doc_seq"])
    attempt_stats = receipts.groupBy(*REPLY_KEY).agg(
        count_distinct("receipt_id").alias("attempts"),
        max_by("status_code", "receipt_id").alias("last_status"),
        bool_or(col("status_code") == STATUS_DELIVERED).alias("delivered"),
    )
    undelivered = replies.join(attempt_stats, list(REPLY_KEY), "left").filter(
        ~col("delivered").eqNullSafe(True)
    )
    return undelivered.select(
        *REPLY.fieldNames(), zeroifnull("attempts").alias("attempts"), "last_status"
    )


def delivery_health(receipts: DataFrame) -> DataFrame:
    """Compute reply delivery metrics per chat.

    Counts the messages that were answered ``repeatedly`` or ``never`` despite attempts, the
    ``throttled`` attempts, and the maximum attempts for one message. ``bot_removed`` is true when
    the chat's last response was a ban, so further replies to it would fail.
    """
    status = col("status_code")
    attempts = (
        receipts.dropna(subset=list(REPLY_KEY))
        .select("receipt_id", *REPLY_KEY, status)
        .distinct()
    )
    message_stats = attempts.groupBy(*REPLY_KEY).agg(
        count("*").alias("attempts"),
        count_if(status == STATUS_DELIVERED).alias("deliveries"),
        count_if(status == STATUS_RATE_LIMITED).alias("throttled"),
        F.max(when(status.isNotNull(), col("receipt_id"))).alias("last_response"),
        F.max(when(status == STATUS_BOT_REMOVED, col("receipt_id"))).alias("last_ban"),
    )
    return message_stats.groupBy("chat_id").agg(
        count("*").alias("messages"),
        count_if(col("deliveries") > 1).alias("repeatedly"),
        count_if(col("deliveries") == 0).alias("never"),
        F.sum("attempts").alias("attempts"),
        F.sum("throttled").alias("throttled"),
        F.max("attempts").alias("most_attempts"),
        coalesce(F.max("last_ban") == F.max("last_response"), lit(False)).alias(
            "bot_removed"
        ),
    )


def stale_replies(
    updates: DataFrame, summarizer: Summarizer = lead_summary
) -> DataFrame:
    """Find replies invalidated by an edit, with the original summary (``answered``) and the corrected ``text``.

    The bot replies to a message's original version. Edits that don't change the summary are ignored.
    """
    versions = message_versions(updates)
    originals = earliest_per_key(
        versions.filter(~col("edited")), MESSAGE_KEY, ["update_id"]
    )
    edits = latest_per_key(
        versions.filter("edited"), MESSAGE_KEY, ["edit_us", "update_id"]
    )
    joined = edits.join(
        originals.select(*MESSAGE_KEY, col("text").alias("original")), list(MESSAGE_KEY)
    )
    changed = joined.filter(col("text") != col("original"))
    summaries = summarize(
        summarize(changed, "original", summarizer, "answered"), "text", summarizer
    )
    # Materialize first, since a filter on a model's output would make Spark run the model twice.
    materialized = materialize(summaries.select(*MESSAGE_KEY, "answered", "summary"))
    stale = materialized.filter(col("summary") != col("answered"))
    return stale.toDF(*REPLY_KEY, "answered", "text")


def _write_with_cursor(pages: DataFrame, folder: str) -> None:
    pages.write.parquet(folder)
    # Outbox readers ignore directories whose names start with an underscore.
    pages.drop("text").orderBy(desc("page"), desc("place")).limit(1).write.parquet(
        f"{folder}/_cursor"
    )
