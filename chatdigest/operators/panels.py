"""The dashboard's five panels, and the job that writes them."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, try_divide

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.operators.buckets import Field, nested_top_terms, top_paths, top_terms
from chatdigest.operators.documents import (
    Instant,
    filter_at_instants,
    filter_time_range,
    with_event_time,
)
from chatdigest.sources.index import scan_indexes
from chatdigest.sources.scratch import materialize, scratch_scope
from chatdigest.sources.tables import write_table

MIN_FONT_SIZE = 18
MAX_FONT_SIZE = 72
TERM_PANEL_SIZE = 20
DASHBOARD_CLOUD_SIZE = 40
SAVED_CLOUD_SIZE = 200

# The columns that the panels need, apart from the text and summary.
_NARROW_COLUMNS = ["event_ms", "chat", "id_message", "text_length", "summary_length"]


def summary_table(
    index: DataFrame, size: int = 10, times: DataFrame | None = None
) -> DataFrame:
    """Return messages and their summaries for the timestamps with the most documents.

    The top timestamps are computed first, so that texts are read only around them. ``times``
    can supply the same documents with their event times already parsed.
    """
    path = ["event_ms", "chat", "id_message", "text", "summary"]
    top_timestamps = top_terms(
        with_event_time(index if times is None else times),
        Field.exact("event_ms", size),
    ).collect()
    return top_paths(
        filter_at_instants(index, [row.event_ms for row in top_timestamps]), path, size
    )


def term_frequency(
    index: DataFrame,
    field: str = "summary",
    size: int = TERM_PANEL_SIZE,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return a field's top terms by document frequency."""
    return top_terms(index, Field.analysed(field, size, stop_words))


def word_cloud(
    index: DataFrame,
    size: int = DASHBOARD_CLOUD_SIZE,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return the most frequent summary terms, with font sizes scaled linearly by document count."""
    window = Window.partitionBy()
    min_count = F.min("doc_count").over(window)
    max_count = F.max("doc_count").over(window)
    increment = try_divide(
        (MAX_FONT_SIZE - MIN_FONT_SIZE) * (col("doc_count") - min_count),
        max_count - min_count,
    )
    font_size = coalesce(MIN_FONT_SIZE + increment, lit(float(MAX_FONT_SIZE)))
    return term_frequency(index, size=size, stop_words=stop_words).withColumn(
        "font_size", font_size
    )


def length_comparison(index: DataFrame, size: int = 10) -> DataFrame:
    """Return the average text and summary length by chat, for the message IDs with the longest texts."""
    metrics = {
        "avg_text_length": avg("text_length"),
        "avg_summary_length": avg("summary_length"),
    }
    buckets = nested_top_terms(
        index, [Field.exact("id_message", size), Field.exact("chat", size)], metrics
    )
    return buckets.select(
        "id_message",
        "chat",
        "rank",
        *(col(f"chat_{name}").alias(name) for name in metrics),
    )


def group_activity(index: DataFrame, size: int = 10) -> DataFrame:
    """Return the top chat names by document count, each with its percentage of their combined count."""
    return with_share_percent(top_terms(index, Field.exact("chat", size)))


def with_share_percent(panel: DataFrame) -> DataFrame:
    """Add each row's percentage of the panel's total ``doc_count``, rounded half up to two decimals."""
    with_total = panel.withColumn(
        "_total", F.sum("doc_count").over(Window.partitionBy())
    )
    # Use integer arithmetic, since floating-point error could round an exact half down.
    basis_points = expr("(20000 * doc_count + _total) div (2 * _total)")
    return with_total.withColumn("share_percent", basis_points / 100).drop("_total")


def dashboard(
    index: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> dict[str, DataFrame]:
    """Build all panels, keyed by name, over the documents from ``start`` to ``end`` inclusive.

    The index's files are immutable and were listed when it was opened, so all panels see the same
    snapshot without caching. The range is scanned once for the summaries, once for a narrow table
    that feeds all counts and averages, and again only around the summary table's timestamps.
    """
    documents = filter_time_range(index, start, end)
    cloud = word_cloud(documents, stop_words=stop_words)
    aggregate_panels = {
        name: compute() for name, compute in _build_aggregate_panels(documents).items()
    }
    return {
        **aggregate_panels,
        "word_cloud": cloud,
        "term_frequency": _top_terms_from_cloud(cloud),
    }


def write_dashboard(
    spark: SparkSession,
    pattern: str,
    start: Instant | None,
    end: Instant | None,
    output: str,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> dict[str, DataFrame]:
    """Compute each panel over the indexes matching ``pattern`` and write it to a new table ``<output>/<panel>``.

    Returns the written tables, keyed by name.
    """
    documents = filter_time_range(scan_indexes(spark, pattern), start, end)

    def write_panel(
        name: str, compute: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        with scratch_scope(spark):
            return {name: write_table(compute(), f"{output}/{name}")}

    def write_term_panels() -> dict[str, DataFrame]:
        cloud = write_panel(
            "word_cloud", partial(word_cloud, documents, stop_words=stop_words)
        )
        return cloud | write_panel(
            "term_frequency", partial(_top_terms_from_cloud, cloud["word_cloud"])
        )

    # Write the panels concurrently, since each ends in small stages that would leave the cluster idle.
    with scratch_scope(spark), ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(write_term_panels))]
        for name, compute in _build_aggregate_panels(documents).items():
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(write_panel), name, compute
                )
            )
    return {
        name: table for future in futures for name, table in future.result().items()
    }


def _build_aggregate_panels(documents: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the panels that share one narrow table, so that each timestamp is parsed once."""
    narrow = materialize(documents.select(_NARROW_COLUMNS))
    return {
        "summary_table": partial(summary_table, documents, times=narrow),
        "length_comparison": partial(length_comparison, narrow),
        "group_activity": partial(group_activity, narrow),
    }


def _top_terms_from_cloud(cloud: DataFrame) -> DataFrame:
    return cloud.filter(col("rank") <= TERM_PANEL_SIZE).drop("font_size")
