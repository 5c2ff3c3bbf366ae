"""Select index documents by time, term and message."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit

from chatdigest.functions.text import StopWords, is_stop_word, tokens
from chatdigest.functions.times import UNIX_EPOCH, index_millis, to_millis
from chatdigest.operators.rows import latest_per_key, with_column_once
from chatdigest.schemas import MESSAGE_KEY
from chatdigest.sources.index import MONTH

Instant = str | datetime

_MAX_UTC_OFFSET = timedelta(hours=18)
_FOUR_DIGIT_YEARS = range(to_millis("1000-01-02"), to_millis("9999-12-30"))


def has_message_key() -> Column:
    """Return whether both the chat ID and the message ID are non-null."""
    return col("id_chat").isNotNull() & col("id_message").isNotNull()


def with_event_time(index: DataFrame) -> DataFrame:
    """Add ``event_ms``, parsed from ``timestamp``. UTC offsets vary, so the strings don't sort chronologically."""
    if "event_ms" in index.columns:
        return index
    return with_column_once(index, "event_ms", index_millis(col("timestamp")))


def timed(index: DataFrame) -> DataFrame:
    """Add ``event_ms`` and drop documents without an event time."""
    return with_event_time(index).filter(col("event_ms").isNotNull())


def filter_time_range(
    index: DataFrame, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Return the documents between ``start`` and ``end`` inclusive, with ``event_ms`` added."""
    return filter_time_range_millis(
        index, *(None if bound is None else to_millis(bound) for bound in (start, end))
    )


def filter_time_range_millis(
    index: DataFrame, start_ms: int | None, end_ms: int | None
) -> DataFrame:
    """Like :func:`filter_time_range`, but with bounds in Unix milliseconds."""
    documents = timed(index).filter(_time_pushdown_predicate(index, start_ms, end_ms))
    if start_ms is not None:
        documents = documents.filter(col("event_ms") >= start_ms)
    if end_ms is not None:
        documents = documents.filter(col("event_ms") <= end_ms)
    return documents


def filter_at_instants(index: DataFrame, instants_ms: Sequence[int]) -> DataFrame:
    """Return the documents whose event time is in a short list of instants, with ``event_ms`` added."""
    pushdown = reduce(
        or_, (_time_pushdown_predicate(index, ms, ms) for ms in instants_ms), lit(False)
    )
    return with_event_time(index).filter(
        pushdown & col("event_ms").isin(list(instants_ms))
    )


def explode_terms(
    df: DataFrame, column: str, stop_words: StopWords, name: str = "term"
) -> DataFrame:
    """Explode a text column into one row per distinct term. Rows without terms are dropped."""
    # Filter stop words after the explode to reuse one shared set; array_except builds a set per row.
    exploded = df.withColumn(name, explode(array_distinct(tokens(col(column)))))
    return exploded.filter(~is_stop_word(col(name), stop_words))


def current_messages(index: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest indexed document for each message, dropping it if it has no event time.

    Each row holds the message key and that document's ``doc_seq``, ``event_ms`` and ``columns``.
    """
    event_ms = index_millis(col("timestamp")).alias("event_ms")
    documents = index.filter(has_message_key()).select(
        *MESSAGE_KEY, "doc_seq", event_ms, *columns
    )
    return latest_per_key(documents, MESSAGE_KEY, ["doc_seq"]).filter(
        col("event_ms").isNotNull()
    )


def _time_pushdown_predicate(
    index: DataFrame, start_ms: int | None, end_ms: int | None
) -> Column:
    """Build a coarse time range predicate on the raw timestamp string and the month partition column.

    A filter on the parsed time can't be pushed down to the scan. This one can, and prunes partitions and row groups.
    """
    start = _as_datetime(start_ms)
    end = _as_datetime(end_ms)
    timestamp_str = col("timestamp")
    month = col(MONTH)
    hour_filter = month_filter = lit(True)
    if start:
        # Years after 9999 have a leading plus sign, which sorts before the digits.
        hour_filter = (
            timestamp_str >= f"{start - _MAX_UTC_OFFSET:%Y-%m-%dT%H}"
        ) | timestamp_str.startswith("+")
        month_filter = month >= int(f"{start:%Y%m}")
    if end:
        hour_filter &= (
            timestamp_str < f"{end + _MAX_UTC_OFFSET + timedelta(hours=1):%Y-%m-%dT%H}"
        )
        month_filter &= month <= int(f"{end:%Y%m}")
    return (
        hour_filter & (month_filter | month.isNull())
        if MONTH in index.columns
        else hour_filter
    )


def _as_datetime(millis: int | None) -> datetime | None:
    """Convert a bound to a datetime, or return None if it is missing or its year wouldn't sort lexicographically."""
    if millis is None or millis not in _FOUR_DIGIT_YEARS:
        return None
    return UNIX_EPOCH + timedelta(milliseconds=millis)
