"""Tables maintained incrementally by streaming queries.

Messages can arrive days late and must still be counted, so no job here uses a watermark. Each class has
``start``, which starts its streaming query, and ``read``, which returns the current table snapshot.

Per-batch cost scales with batch size rather than total history: aggregation state is kept in RocksDB, and
tables that serve as their own state are partitioned by week, so a batch reads only the affected partitions.
"""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.functions.times import DEFAULT_ZONE, local_date, truncate_to_seconds
from chatdigest.operators.conversations import (
    MAX_PAUSE_SECONDS,
    time_slot,
    with_conversation_start,
)
from chatdigest.operators.enrich import summarize
from chatdigest.operators.ingest import decode_messages, message_versions
from chatdigest.operators.joins import having_keys
from chatdigest.operators.matching import (
    ONE_HOUR_MS,
    match_receipts,
    build_reply_events,
)
from chatdigest.operators.panels import TERM_PANEL_SIZE, with_share_percent
from chatdigest.operators.rows import latest_per_key, top_per_group
from chatdigest.operators.terms import count_summary_terms
from chatdigest.schemas import DOCUMENT, MESSAGE, MESSAGE_KEY, RECEIPT, UPDATE
from chatdigest.sources.keyed import DELETED, KeyedTable
from chatdigest.sources.scratch import cached, materialize, scratch_scope
from chatdigest.sources.tables import append_to_partitions, load_path, read_folders
from chatdigest.streaming.runner import CATCH_UP, Pace, start_foreach_batch
from chatdigest.streaming.sinks import upsert_sink

_WEEK_SECONDS = 7 * 86_400


class LiveTable:
    """A keyed table at ``path`` that a streaming job upserts into."""

    columns: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    precedence: ClassVar[Sequence[str]] = ()
    part: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = StructType.fromDDL(self.columns)
        self.table = KeyedTable(
            spark, path, schema, self.keys, self.precedence, part=self.part
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.table.read()


class CurrentMessages(LiveTable):
    """The latest text and summary of each message, including edits.

    The table resolves versions by precedence, so a batch needs no lookup and can't overwrite a newer edit.
    """

    columns = "id_chat bigint, id_message int, update_id bigint, edited boolean, edit_us bigint, text string, summary string"
    keys = MESSAGE_KEY
    precedence = ("edited", "edit_us", "update_id")

    def start(
        self,
        updates: str,
        checkpoint: str,
        summarizer: Summarizer = lead_summary,
        pace: Pace = CATCH_UP,
    ) -> StreamingQuery:
        """Start streaming from a table of raw updates."""

        def upsert_batch(versions_df: DataFrame, load_id: str) -> None:
            latest_df = latest_per_key(versions_df, self.keys, self.precedence)
            self.table.upsert(summarize(latest_df, summarizer=summarizer), load_id)

        return start_foreach_batch(
            pace.writer(
                message_versions(pace.table(self.spark, updates, UPDATE)), checkpoint
            ),
            upsert_batch,
        )

    def read(self) -> DataFrame:
        return super().read().drop("edit_us")


class ChatDirectory(LiveTable):
    """Each chat's current name, message count, and first and last activity times."""

    columns = (
        "id_chat bigint, chat string, messages bigint, first_s bigint, last_s bigint"
    )
    keys = ("id_chat",)

    def start(
        self, messages: str, checkpoint: str, pace: Pace = CATCH_UP
    ) -> StreamingQuery:
        """Start streaming from a table of message records."""
        latest_name = F.max(when(col("chat").isNotNull(), struct("timestamp", "chat")))[
            "chat"
        ]
        chat_stats_df = (
            _prepare_valid_messages(pace.table(self.spark, messages, MESSAGE))
            .groupBy("id_chat")
            .agg(
                latest_name.alias("chat"),
                count("*").alias("messages"),
                F.min("seconds").alias("first_s"),
                F.max("seconds").alias("last_s"),
            )
        )
        return upsert_sink(chat_stats_df, self.table, checkpoint, pace)


class SlidingActivity(LiveTable):
    """Each chat's message count and mean text length over sliding windows."""

    columns = (
        "id_chat bigint, window_start_s bigint, messages bigint, avg_text_length double"
    )
    keys = ("id_chat", "window_start_s")

    def start(
        self,
        messages: str,
        checkpoint: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
        pace: Pace = CATCH_UP,
    ) -> StreamingQuery:
        """Start streaming from a table of message records."""
        window = F.window(timestamp_seconds("seconds"), length, slide)
        windowed_df = (
            _prepare_valid_messages(pace.table(self.spark, messages, MESSAGE))
            .groupBy("id_chat", window)
            .agg(
                count("*").alias("messages"),
                avg("text_length").alias("avg_text_length"),
            )
        )
        activity_df = windowed_df.withColumn(
            "window_start_s", unix_seconds("window.start")
        )
        return upsert_sink(activity_df, self.table, checkpoint, pace)


class GroupActivityPanel(LiveTable):
    """The top chat names by message count and their percentage shares, computed directly from the topic."""

    columns = "chat string, rank int, doc_count bigint, share_percent double"
    keys = ("rank",)

    def start(
        self, topic: str, checkpoint: str, size: int = 10, pace: Pace = CATCH_UP
    ) -> StreamingQuery:
        """Start streaming from the topic."""

        def upsert_top_chats(changed_df: DataFrame, load_id: str) -> None:
            self.table.upsert(
                with_share_percent(
                    _update_top_n(self.read(), changed_df, [], "chat", size)
                ),
                load_id,
            )

        messages_df = decode_messages(pace.topic(self.spark, topic)).filter(
            col("chat").isNotNull()
        )
        counts_df = messages_df.groupBy("chat").agg(count("*").alias("doc_count"))
        return upsert_sink(counts_df, self.table, checkpoint, pace, upsert_top_chats)


class DailyTerms(LiveTable):
    """The most frequent summary terms for each local date."""

    columns = "week bigint, day date, term string, rank int, doc_count bigint"
    keys = ("week", "day", "rank")
    part = "week"

    def start(
        self,
        messages: str,
        checkpoint: str,
        size: int = TERM_PANEL_SIZE,
        summarizer: Summarizer = lead_summary,
        zone: str = DEFAULT_ZONE,
        stop_words: StopWords = ENGLISH_STOP_WORDS,
        pace: Pace = CATCH_UP,
    ) -> StreamingQuery:
        """Start streaming from a table of message records."""

        def upsert_top_terms(changed_df: DataFrame, load_id: str) -> None:
            with scratch_scope(self.spark):
                changed_df = materialize(
                    changed_df.withColumn("week", floor(unix_date("day") / 7))
                )
                existing_df = self.table.read(_collect_distinct_weeks(changed_df)).join(
                    changed_df.select("day").distinct(), "day", "left_semi"
                )
                self.table.upsert(
                    _update_top_n(
                        existing_df, changed_df, ["week", "day"], "term", size
                    ),
                    load_id,
                )

        day = local_date(1000 * truncate_to_seconds(col("timestamp")), zone)
        dated_df = (
            pace.table(self.spark, messages, MESSAGE)
            .withColumn("day", day)
            .filter(col("day").isNotNull())
        )
        counts_df = count_summary_terms(
            summarize(dated_df, summarizer=summarizer), ["day"], stop_words
        )
        return upsert_sink(counts_df, self.table, checkpoint, pace, upsert_top_terms)

    def read(self) -> DataFrame:
        return super().read().drop("week")


class Conversations(LiveTable):
    """Each chat's messages sessionized into conversations, which a late message can extend or merge.

    Spark's session windows need a watermark to emit results, so the state is kept in the table instead. A
    conversation is replicated to every week partition in which a new message could affect it.
    """

    columns = "week bigint, id_chat bigint, start_s bigint, end_s bigint, messages bigint, text_chars bigint"
    keys = ("week", "id_chat", "start_s")
    part = "week"

    def start(
        self,
        messages: str,
        checkpoint: str,
        max_pause_seconds: int = MAX_PAUSE_SECONDS,
        pace: Pace = CATCH_UP,
    ) -> StreamingQuery:
        """Start streaming from a table of message records."""
        intervals_df = _prepare_valid_messages(
            pace.table(self.spark, messages, MESSAGE)
        ).select(
            "id_chat",
            col("seconds").alias("start_s"),
            col("seconds").alias("end_s"),
            lit(1).alias("messages"),
            zeroifnull("text_length").alias("text_chars"),
        )
        writer = pace.writer(intervals_df, checkpoint)
        return start_foreach_batch(
            writer,
            lambda batch_df, load_id: self._fold_in(
                batch_df, load_id, max_pause_seconds
            ),
        )

    def read(self) -> DataFrame:
        return super().read().filter(col("week") == _week(col("start_s"))).drop("week")

    def _fold_in(
        self, batch_df: DataFrame, load_id: str, max_pause_seconds: int
    ) -> None:
        start = col("start_s")
        join_keys = ["id_chat", "start_s"]
        with cached(
            self._merged(
                batch_df, struct(time_slot(start, max_pause_seconds), _week(start))
            )
        ) as slots_df:
            candidates_df = self.table.read(
                _collect_distinct_weeks(slots_df.withColumn("week", _week(start)))
            ).drop("week")
            existing_df = having_keys(
                candidates_df, slots_df.select("id_chat")
            ).distinct()
            intervals_df = with_conversation_start(
                existing_df.unionByName(slots_df), "start_s", "end_s", max_pause_seconds
            )
            merged_df = self._merged(intervals_df, col("conversation"))
            changed_df = merged_df.join(
                existing_df, [*join_keys, "messages"], "left_anti"
            ).withColumn(DELETED, lit(False))
            tombstones_df = existing_df.join(
                merged_df, join_keys, "left_anti"
            ).withColumn(DELETED, lit(True))
            weeks = sequence(
                _week(start - max_pause_seconds),
                _week(col("end_s") + max_pause_seconds),
            )
            self.table.upsert(
                changed_df.unionByName(tombstones_df).withColumn(
                    "week", explode(weeks)
                ),
                load_id,
            )

    @staticmethod
    def _merged(intervals_df: DataFrame, group_key: Column) -> DataFrame:
        totals_df = intervals_df.groupBy("id_chat", group_key.alias("together")).agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("messages").alias("messages"),
            F.sum("text_chars").alias("text_chars"),
        )
        return totals_df.drop("together")


class ReplyMatches(LiveTable):
    """Each reply-eligible document matched to the first receipt confirming delivery within the time limit.

    Documents and receipts may arrive in either order, with unbounded delay. Both are stored as narrow event
    rows under ``<path>/events``, and a batch recomputes matches only for the affected messages and weeks.
    """

    columns = "doc_seq bigint, id_chat bigint, id_message int, receipt_id bigint, latency_ms bigint"
    keys = ("doc_seq",)

    def start(
        self,
        index: str,
        receipts: str,
        checkpoint: str,
        within_ms: int = ONE_HOUR_MS,
        pace: Pace = CATCH_UP,
    ) -> StreamingQuery:
        """Start streaming from an index and a table of receipts."""
        events_df = build_reply_events(
            pace.table(self.spark, index, DOCUMENT),
            pace.table(self.spark, receipts, RECEIPT),
        )
        return start_foreach_batch(
            pace.writer(events_df, checkpoint),
            lambda batch_df, load_id: self._rematch(batch_df, load_id, within_ms),
        )

    def _rematch(self, batch_df: DataFrame, load_id: str, within_ms: int) -> None:
        # Replicate each receipt to every week that could hold a matching document, so partitions are self-contained.
        lookback_ms = when(col("receipt_id").isNotNull(), within_ms).otherwise(0)
        weeks = sequence(
            _week((col("event_ms") - lookback_ms) / 1000), _week(col("event_ms") / 1000)
        )
        partition_paths = append_to_partitions(
            batch_df.withColumn("week", explode(weeks)),
            f"{self.table.path}/events",
            load_id,
            "week",
        )
        events_df = read_folders(self.spark, partition_paths, batch_df.schema)
        if not self.table.is_new():
            new_events_df = read_folders(
                self.spark,
                (load_path(path, load_id) for path in partition_paths),
                batch_df.schema,
            )
            events_df = having_keys(events_df, new_events_df.select(*MESSAGE_KEY))
        self.table.upsert(match_receipts(events_df, within_ms), load_id)


def _week(seconds: Column) -> Column:
    return floor(seconds / _WEEK_SECONDS)


def _collect_distinct_weeks(df: DataFrame) -> list[int]:
    """Collect the distinct ``week`` values to the driver. The result is small: at most one per calendar week."""
    return [row.week for row in df.select("week").distinct().collect()]


def _prepare_valid_messages(messages: DataFrame) -> DataFrame:
    """Add ``seconds`` and ``text_length``, and drop messages without a chat ID or a valid timestamp."""
    enriched_df = messages.withColumns(
        {
            "seconds": truncate_to_seconds(col("timestamp")),
            "text_length": F.length("text"),
        }
    )
    return enriched_df.filter(col("id_chat").isNotNull() & col("seconds").isNotNull())


def _update_top_n(
    previous_top_df: DataFrame,
    changed_df: DataFrame,
    group_cols: list[str],
    item_col: str,
    size: int,
) -> DataFrame:
    """Recompute the top N from the previous top N and the changed counts. Counts only grow, so no other row can qualify."""
    columns = [*group_cols, item_col, "doc_count"]
    candidates_df = changed_df.select(columns).unionByName(
        previous_top_df.select(columns)
    )
    counts_df = candidates_df.groupBy(*group_cols, item_col).agg(
        F.max("doc_count").alias("doc_count")
    )
    return top_per_group(counts_df, group_cols, [desc("doc_count"), item_col], size)
