"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    length,
    lit,
    log2,
    replace,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from chatdigest.functions.literals import let
from chatdigest.operators.joins import MAX_BROADCAST_KEYS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def document_key(*extra_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, so joins work even with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("content"))


def exclude_documents(
    documents: DataFrame,
    excluded_keys: DataFrame,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Anti-join documents against ``excluded_keys``, which has one column: ``doc_id`` or the full ``document`` key.

    The keys are counted eagerly and broadcast if there are at most ``max_broadcast``, to avoid shuffling the text.
    """
    keyed_df = documents.select(
        "doc_id", document_key().alias("document"), struct("*").alias("row")
    )
    exclusions_df = (
        broadcast(excluded_keys)
        if excluded_keys.count() <= max_broadcast
        else excluded_keys
    )
    return keyed_df.join(exclusions_df, excluded_keys.columns, "left_anti").select(
        "row.*"
    )


def entropy(text: Column) -> Column:
    """Compute a string's Shannon entropy in bits per character. The empty string returns 0."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    return when(
        text != "",
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term),
    ).otherwise(0.0)
