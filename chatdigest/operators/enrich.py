"""Transform messages into index documents. All functions support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, length, lit, size

from chatdigest.functions.summaries import (
    MAX_PROMPT_TOKENS,
    Summarizer,
    empty_text_fallback,
    lead_summary,
    summary_prompt_from_words,
)
from chatdigest.functions.text import words
from chatdigest.functions.times import DEFAULT_ZONE, local_iso_time
from chatdigest.operators.ingest import decode_messages
from chatdigest.schemas import MESSAGE, MESSAGE_KEY


def summarize(
    df: DataFrame,
    column: str = "text",
    summarizer: Summarizer = lead_summary,
    name: str = "summary",
) -> DataFrame:
    """Add the summary of a text column, or ``No text`` where the text is null or empty."""
    text = col(column)
    return df.withColumn(name, empty_text_fallback(text, summarizer(text)))


def with_message_lengths(df: DataFrame) -> DataFrame:
    """Add ``text_length`` and ``summary_length``, in code points."""
    return df.withColumns(
        {"text_length": length("text"), "summary_length": length("summary")}
    )


def enrich_messages(
    messages: DataFrame, summarizer: Summarizer = lead_summary, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Add the summary and length columns, and format the timestamp as local time. No rows are dropped."""
    localized = messages.withColumn("timestamp", local_iso_time(col("timestamp"), zone))
    return with_message_lengths(summarize(localized, summarizer=summarizer))


def records_to_documents(
    records: DataFrame,
    summarizer: Summarizer = lead_summary,
    zone: str = DEFAULT_ZONE,
    first_seq: int = 0,
) -> DataFrame:
    """Convert each topic record to an index document whose ``doc_seq`` is the record offset plus ``first_seq``."""
    sequenced = records.withColumn("doc_seq", col("record_offset") + first_seq)
    return enrich_messages(
        decode_messages(sequenced, keep=("doc_seq",)), summarizer, zone
    )


def to_search_documents(documents: DataFrame) -> DataFrame:
    """Project documents to the external search index mapping: drop ``doc_seq`` and alias the summary as ``Summary``."""
    return documents.select(
        *MESSAGE.fieldNames(),
        col("summary").alias("Summary"),
        "text_length",
        "summary_length",
    )


def summary_prompts(
    messages: DataFrame, max_tokens: int = MAX_PROMPT_TOKENS
) -> DataFrame:
    """Build the model prompt for each non-empty message, and count the words truncated by the token limit."""
    tokenized = messages.filter(col("text") != "").select(
        *MESSAGE_KEY, words(col("text")).alias("words")
    )
    required_tokens = size("words") + 1
    return tokenized.select(
        *MESSAGE_KEY,
        summary_prompt_from_words(col("words"), max_tokens).alias("prompt"),
        least(required_tokens, lit(max_tokens)).alias("tokens"),
        greatest(required_tokens - max_tokens, lit(0)).alias("dropped_words"),
    )
