"""Tokenisation of text into terms, words and sentences."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

from chatdigest.functions.literals import literal

StopWords = Sequence[str]

# The standard English stop words that search indexes exclude from analysed fields.
ENGLISH_STOP_WORDS = tuple("""
    a an and are as at be but by for if in into is it no not of on or such
    that the their then there these they this to was will with
    """.split())

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}_]"

# A term is one or more runs of term characters joined by single apostrophes or full stops. The
# first branch adds no matches: it is a fast path that skips Unicode lookups for plain ASCII words,
# halving the run time. Possessive quantifiers prevent a JVM stack overflow on long chains of runs.
_TERM = rf"[a-z]++(?= )|{_TERM_CHARACTER}+(?:['’.]{_TERM_CHARACTER}+)*+"


def tokens(text: Column) -> Column:
    """Tokenise a text into lower-case terms, preserving order and stop words."""
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def analyze_text(text: Column, stop_words: StopWords = ENGLISH_STOP_WORDS) -> Column:
    """Return a text's index terms without stop words, preserving order and duplicates. Null input returns null."""
    return F.filter(tokens(text), lambda term: ~is_stop_word(term, stop_words))


def distinct_terms(text: Column, stop_words: StopWords = ENGLISH_STOP_WORDS) -> Column:
    """Return a text's distinct terms without stop words, in order of first appearance."""
    return array_except(tokens(text), literal(list(stop_words), "array<string>"))


def is_stop_word(term: Column, stop_words: StopWords = ENGLISH_STOP_WORDS) -> Column:
    """Check whether a lower-case term is a stop word."""
    return term.isin(list(stop_words))


def words(text: Column) -> Column:
    """Split a text on ASCII whitespace. Non-breaking spaces are not delimiters."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def sentences(text: Column) -> Column:
    """Normalise whitespace and split the text after each word that ends in ``.``, ``!`` or ``?``."""
    return array_remove(split(normalize_whitespace(text), " (?<=[.!?] )"), "")
