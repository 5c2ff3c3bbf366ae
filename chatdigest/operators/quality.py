"""Quality metrics for the stored summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    size,
    sort_array,
    try_divide,
    when,
)

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords, distinct_terms


def summary_compression(
    index: DataFrame, medium_threshold: int = 100, long_threshold: int = 1000
) -> DataFrame:
    """Compute the ratio of summary length to text length per chat and text length band."""
    text_length = col("text_length")
    summary_length = col("summary_length")
    band = (
        when(text_length < medium_threshold, "short")
        .when(text_length < long_threshold, "medium")
        .otherwise("long")
    )
    eligible = index.filter(
        col("id_chat").isNotNull() & (text_length > 0) & summary_length.isNotNull()
    )
    return eligible.groupBy("id_chat", band.alias("band")).agg(
        count("*").alias("doc_count"),
        F.sum(text_length).alias("text_chars"),
        F.sum(summary_length).alias("summary_chars"),
        (F.sum(summary_length) / F.sum(text_length)).alias("ratio"),
        count_if(summary_length > text_length).alias("longer_summaries"),
    )


def summary_fidelity(
    index: DataFrame, stop_words: StopWords = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Measure the term overlap between each document's summary and its text.

    ``grounded`` is the fraction of summary terms found in the text (precision), ``coverage`` is the
    fraction of text terms found in the summary (recall), and ``added`` lists the summary-only terms.
    """
    terms = index.filter((col("text") != "") & col("summary").isNotNull()).select(
        "doc_seq",
        distinct_terms(col("text"), stop_words).alias("in_text"),
        distinct_terms(col("summary"), stop_words).alias("in_summary"),
    )
    shared_count = size("in_summary") - size("added")
    return terms.withColumn("added", array_except("in_summary", "in_text")).select(
        "doc_seq",
        shared_count.alias("shared"),
        try_divide(shared_count, size("in_summary")).alias("grounded"),
        try_divide(shared_count, size("in_text")).alias("coverage"),
        array_join(sort_array("added"), " ").alias("added"),
    )
