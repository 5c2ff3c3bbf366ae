"""Term statistics for message texts and summaries. Each document is counted once per distinct term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    log,
    when,
)

from chatdigest.functions.literals import literal
from chatdigest.functions.text import (
    ENGLISH_STOP_WORDS,
    StopWords,
    analyze_text,
    distinct_terms,
)
from chatdigest.functions.times import DEFAULT_ZONE, local_week
from chatdigest.operators.documents import explode_terms, timed
from chatdigest.operators.joins import with_group_size
from chatdigest.operators.panels import SAVED_CLOUD_SIZE, term_frequency
from chatdigest.operators.rows import top_per_group, with_column_once
from chatdigest.sources.scratch import materialize

ANALYSED_FIELDS = ("text", "summary")


def analysed_fields(
    index: DataFrame, stop_words: StopWords = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Return each document's ``text_terms`` and ``summary_terms`` as space-separated strings in token order."""
    term_cols = {
        f"{name}_terms": array_join(analyze_text(col(name), stop_words), " ")
        for name in ANALYSED_FIELDS
    }
    return index.withColumns(term_cols).select("doc_seq", *term_cols)


def count_summary_terms(
    df: DataFrame, group_cols: Sequence[str], stop_words: StopWords
) -> DataFrame:
    """Count the summaries containing each ``term`` per group, as ``doc_count``. Supports streaming input."""
    return (
        explode_terms(df, "summary", stop_words)
        .groupBy(*group_cols, "term")
        .agg(count("*").alias("doc_count"))
    )


def chat_keywords(
    index: DataFrame, size: int = 5, stop_words: StopWords = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Return each chat's top summary terms by TF-IDF, treating each chat as one document."""
    documents = index.filter(col("id_chat").isNotNull())
    num_chats = documents.select("id_chat").distinct().count()
    term_counts = materialize(count_summary_terms(documents, ["id_chat"], stop_words))
    candidates = with_group_size(term_counts, ["term"], ["id_chat"], "chats").filter(
        col("chats") < num_chats
    )
    scored = candidates.withColumn(
        "score", col("doc_count") * log(num_chats / col("chats"))
    )
    top_terms = top_per_group(
        scored, ["id_chat"], [F.round("score", 6).desc(), "term"], size
    )
    return top_terms.select("id_chat", "term", "rank", "doc_count", "score")


def trending_terms(
    index: DataFrame,
    size: int = 10,
    min_count: int = 3,
    zone: str = DEFAULT_ZONE,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return each week's top summary terms by week-over-week growth ratio."""
    documents = timed(index).withColumn("week", local_week(col("event_ms"), zone))
    term_counts = count_summary_terms(documents, ["week"], stop_words)
    # Each term has at most one row per week, so frequent terms don't skew the window partitions.
    term_window = Window.partitionBy("term").orderBy("week")
    has_previous_week = lag("week").over(term_window) == date_sub("week", 7)
    with_previous = term_counts.withColumn(
        "previous_count",
        when(has_previous_week, lag("doc_count").over(term_window)).otherwise(0),
    )
    with_growth = with_previous.withColumn(
        "growth", (col("doc_count") + 1) / (col("previous_count") + 1)
    )
    trending = with_growth.filter((col("doc_count") >= min_count) & (col("growth") > 1))
    top_terms = top_per_group(
        trending, ["week"], [desc("growth"), desc("doc_count"), "term"], size
    )
    return top_terms.select(
        "week", "term", "rank", "doc_count", "previous_count", "growth"
    )


def related_terms(
    index: DataFrame,
    cloud_size: int = SAVED_CLOUD_SIZE,
    size: int = 5,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return the top co-occurring summary terms for each word cloud term.

    A summary's terms are paired only with its word cloud terms to avoid generating all pairs, and
    each task partially aggregates its counts before the shuffle.
    """
    cloud_counts = {
        row.term: row.doc_count
        for row in term_frequency(index, "summary", cloud_size, stop_words).collect()
    }
    summaries = with_column_once(
        index, "terms", distinct_terms(col("summary"), stop_words)
    )
    occurrences = summaries.withColumn("term", explode("terms")).filter(
        col("term").isin(list(cloud_counts))
    )
    term_pairs = occurrences.select("term", explode("terms").alias("related")).filter(
        col("related") != col("term")
    )
    pair_counts = term_pairs.groupBy("term", "related").agg(
        count("*").alias("together")
    )
    top_pairs = top_per_group(
        pair_counts, ["term"], [desc("together"), "related"], size
    )
    share = col("together") / literal(cloud_counts, "map<string, bigint>")[col("term")]
    return top_pairs.select("term", "related", "rank", "together", share.alias("share"))
