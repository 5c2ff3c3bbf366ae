"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the input row count."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    unix_millis,
    when,
)

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.functions.times import DEFAULT_ZONE, local_date, local_week
from chatdigest.operators.documents import current_messages, explode_terms, timed
from chatdigest.operators.replies import STATUS_DELIVERED
from chatdigest.operators.rows import top_rows
from chatdigest.schemas import MESSAGE_KEY

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error within a group is at most 1 / 2,000.
_QUANTILE_ACCURACY = 2_000


def approx_top_terms(
    index: DataFrame,
    field: str = "text",
    size: int = 200,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
    max_counters: int = 20_000,
) -> DataFrame:
    """Estimate a field's most frequent terms. Each ``estimate`` undercounts by less than total count / ``max_counters``.

    Each task maintains a Misra-Gries sketch: on overflow, the largest evicted count is subtracted from all
    retained counters. Sketches merge by addition, so only they are shuffled, never the full vocabulary.
    Counters that reach 0 are retained, so the ranking is filled even when term frequencies are uniform.
    """
    max_counters = max(max_counters, size)

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = []
        for batch in batches:
            occurrences = pa.table(
                {"term": batch["term"], "count": pa.repeat(1, len(batch))}
            )
            counts = (
                pa.concat_tables([*sketch, occurrences])
                .group_by("term", use_threads=False)
                .aggregate([("count", "sum")])
            )
            ranked = counts.sort_by(
                [("count_sum", "descending"), ("term", "ascending")]
            )
            decrement = (
                ranked["count_sum"][max_counters] if len(ranked) > max_counters else 0
            )
            sketch = [
                pa.table(
                    {
                        "term": ranked["term"],
                        "count": pc.subtract(ranked["count_sum"], decrement),
                    }
                )[:max_counters]
            ]
        for table in sketch:
            yield from table.to_batches()

    terms = explode_terms(index, field, stop_words).select("term")
    sketches = terms.mapInArrow(build_sketch, "term string, count bigint")
    estimates = sketches.groupBy("term").agg(
        F.sum(greatest("count", lit(1))).alias("estimate")
    )
    return top_rows(estimates, [desc("estimate"), "term"], size).select(
        "term", "rank", "estimate"
    )


def approx_active_senders(
    index: DataFrame, spans: Sequence[int] = (1, 7, 30), zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate distinct senders over trailing windows of ``spans`` days, ending on each local day.

    The documents are scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """
    documents = timed(index.filter(col("sender.id_sender").isNotNull()))
    daily_sketches = documents.groupBy(
        local_date(col("event_ms"), zone).alias("seen")
    ).agg(
        count("*").alias("doc_count"),
        hll_sketch_agg("sender.id_sender", _HLL_BITS).alias("sketch"),
    )
    age = col("age")
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(spans) - 1)))
    )

    def estimate_senders(span: int) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(age < span, col("sketch"))))

    merged = exploded.groupBy(date_add("seen", age).alias("day")).agg(
        F.max(when(age == 0, col("doc_count"))).alias("doc_count"),
        *(estimate_senders(span).alias(f"senders_{span}d") for span in spans),
    )
    return merged.filter(col("doc_count").isNotNull())


def approx_length_percentiles(
    index: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate text length and summary length percentiles for each chat name."""
    measures = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            *_percentiles(name, percents),
        )
        for name in ("text_length", "summary_length")
    ]
    chat_stats = (
        index.filter(col("chat").isNotNull())
        .groupBy("chat")
        .agg(array(*measures).alias("measures"))
    )
    return chat_stats.select("chat", inline("measures")).filter(col("value_count") > 0)


def approx_reply_latency(
    index: DataFrame,
    receipts: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Estimate latency percentiles per local week, measured from a message to the first delivery of its summary."""
    first_deliveries = (
        receipts.filter(col("status_code") == STATUS_DELIVERED)
        .groupBy(
            col("chat_id").alias("id_chat"),
            col("reply_to_message_id").alias("id_message"),
        )
        .agg(unix_millis(F.min("sent_at")).alias("sent_ms"))
    )
    messages = current_messages(index).join(first_deliveries, list(MESSAGE_KEY), "left")
    latencies = messages.select(
        local_week(col("event_ms"), zone).alias("week"),
        (col("sent_ms") - col("event_ms")).alias("wait"),
    )
    return latencies.groupBy("week").agg(
        count("*").alias("messages"),
        count("wait").alias("answered"),
        *_percentiles("wait", percents, "_ms"),
    )


def _percentiles(
    column: str, percents: Sequence[int], suffix: str = ""
) -> list[Column]:
    """Return a ``p<percent>`` column for each percentile, all computed from a single sketch."""
    values = percentile_approx(
        column, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return [
        values[i].alias(f"p{percent}{suffix}") for i, percent in enumerate(percents)
    ]
