"""Built-in summarisers, plus the limits and helpers shared by all summarisers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    concat,
    flatten,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from chatdigest.functions.literals import let
from chatdigest.functions.text import (
    ENGLISH_STOP_WORDS,
    StopWords,
    distinct_terms,
    sentences,
    normalize_whitespace,
    words,
)

# A summariser maps a column of texts to a column of summaries, so it works on batches and streams.
Summarizer = Callable[[Column], Column]

EMPTY_SUMMARY = "No text"
PROMPT_PREFIX = "summarize: "
MAX_PROMPT_TOKENS = 512
MIN_SUMMARY_TOKENS = 10
MAX_SUMMARY_TOKENS = 150


def lead_pattern(min_words: int, max_words: int) -> str:
    """Build a regular expression whose first match in a text is its lead summary."""
    if not 1 <= min_words <= max_words:
        raise ValueError(f"A lead can't have from {min_words} to {max_words} words")
    required_words = rf"\S+(?:\s+\S+){{0,{min_words - 1}}}+"
    to_sentence_end = rf"(?:(?<![.!?])\s+\S+){{0,{max_words - min_words}}}+"
    return required_words + to_sentence_end


def lead_summary(
    text: Column,
    min_words: int = MIN_SUMMARY_TOKENS,
    max_words: int = MAX_SUMMARY_TOKENS,
) -> Column:
    """Summarise a text by extracting its leading sentences. No model is required.

    The summary ends at the first sentence boundary at or after word ``min_words``, or at the end
    of the text, and is truncated to ``max_words`` words.
    """
    return normalize_whitespace(
        regexp_extract(text, lead_pattern(min_words, max_words), 0)
    )


def key_sentences(
    text: Column,
    min_words: int = MIN_SUMMARY_TOKENS,
    max_words: int = MAX_SUMMARY_TOKENS,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> Column:
    """Summarise a text by extracting the sentences with its most frequent terms. No model is required.

    Top-ranked sentences are selected until they total ``min_words`` words, then restored to their
    original order and truncated to ``max_words`` words.
    """

    def rank_sentences(terms_by_sentence: Column) -> Column:
        def build_sort_key(sentence_terms: Column, position: Column) -> Column:
            frequency = size(
                F.filter(
                    flatten(terms_by_sentence),
                    lambda term: array_contains(sentence_terms, term),
                )
            )
            return struct(
                -frequency / (size(sentence_terms) + 1), position.alias("place")
            )

        return sort_array(transform(terms_by_sentence, build_sort_key))["place"]

    def extract_summary(text_sentences: Column) -> Column:
        def get_words(positions: Column) -> Column:
            return words(
                array_join(
                    transform(
                        sort_array(positions), lambda position: text_sentences[position]
                    ),
                    " ",
                )
            )

        def append_if_short(acc: Column, position: Column) -> Column:
            return when(
                size(get_words(acc)) < min_words, array_append(acc, position)
            ).otherwise(acc)

        ranked_positions = let(
            transform(
                text_sentences, lambda sentence: distinct_terms(sentence, stop_words)
            ),
            rank_sentences,
        )
        selected_positions = aggregate(
            ranked_positions, array().cast("array<int>"), append_if_short
        )
        return array_join(F.slice(get_words(selected_positions), 1, max_words), " ")

    return let(sentences(text), extract_summary)


def empty_text_fallback(text: Column, summary: Column) -> Column:
    """Return ``summary``, or ``No text`` if the text is null or empty. Whitespace-only text is not empty."""
    return when(text != "", summary).otherwise(EMPTY_SUMMARY)


def summary_prompt(text: Column, max_tokens: int = MAX_PROMPT_TOKENS) -> Column:
    """Build the model prompt for a text, approximating tokens by words. The prefix counts as one token."""
    return summary_prompt_from_words(words(text), max_tokens)


def summary_prompt_from_words(
    text_words: Column, max_tokens: int = MAX_PROMPT_TOKENS
) -> Column:
    """Build the :func:`summary_prompt` for a text that is already split into words."""
    return concat(
        lit(PROMPT_PREFIX), array_join(F.slice(text_words, 1, max_tokens - 1), " ")
    )
