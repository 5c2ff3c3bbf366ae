"""Tests for term extraction, word and sentence tokenization, and lead summaries, using synthetic texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from chatdigest.functions.summaries import (
    empty_text_fallback,
    lead_summary,
    summary_prompt,
)
from chatdigest.functions.text import (
    ENGLISH_STOP_WORDS,
    analyze_text,
    distinct_terms,
    sentences,
    words,
)
from tests import naive
from tests.support import evaluate, read_rows

TEXT_FRAGMENTS = [
    *"abZé́星_7²😀.!?'’,-",
    "the",
    "is",
    *" " * 8,
    *"\t\n\r\f\x0b\xa0　\x85 \x1c",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=120).map("".join)


def summary(text):
    return empty_text_fallback(text, lead_summary(text))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=30, max_size=30))
def test_expressions_match_python_reference(spark, texts):
    texts = [*texts, *(" ".join(texts[start:]) for start in range(len(texts)))]
    actual = evaluate(
        spark,
        lambda t: array(words(t), analyze_text(t), sentences(t), array(summary(t))),
        texts,
    )
    assert actual == [
        [naive.words(t), naive.terms(t), naive.sentences(t), [naive.summary(t)]]
        for t in texts
    ]


def test_analyze_text_preserves_order_and_duplicates_and_drops_stop_words_and_emoji(
    spark,
):
    texts = [
        "The build isn't ready: v2.1 e-mail Café 1,000 foo_bar 😀 the BUILD",
        "the",
        None,
    ]
    expected_terms = [
        "build",
        "isn't",
        "ready",
        "v2.1",
        "e",
        "mail",
        "café",
        "1",
        "000",
        "foo_bar",
    ]
    assert evaluate(spark, analyze_text, texts) == [
        [*expected_terms, "build"],
        [],
        None,
    ]
    assert evaluate(spark, distinct_terms, texts) == [expected_terms, [], None]


@pytest.mark.parametrize("analyse", [analyze_text, distinct_terms])
@pytest.mark.parametrize(
    "stop_words, expected", [([], ["the", "l'été"]), (["l'été", '"\\'], ["the"])]
)
def test_custom_stop_words_override_defaults(spark, analyse, stop_words, expected):
    assert evaluate(spark, lambda text: analyse(text, stop_words), ["The L'été"]) == [
        expected
    ]


def test_default_stop_words_match_stop_words_table(sample_dir):
    assert sorted(row["word"] for row in read_rows(sample_dir, "stop_words")) == list(
        ENGLISH_STOP_WORDS
    )


def test_very_long_texts_are_processed_in_full(spark):
    long_token = "a." * 200_000 + "z"
    assert evaluate(spark, analyze_text, [long_token + " " * 200_000 + "end"]) == [
        [long_token, "end"]
    ]
    assert evaluate(spark, summary, [" " * 200_000 + long_token]) == [long_token]


def test_lead_summary_ends_at_first_sentence_boundary_from_tenth_word(spark):
    lead = "Please review the release notes before we ship on Friday."
    cases = {
        f"{lead} Thanks all": lead,
        "Done. 2 3 4 5 6 7 8 nine! ten eleven? twelve.": "Done. 2 3 4 5 6 7 8 nine! ten eleven?",
        "w " * 151 + "end.": " ".join("w" * 150),
        " \t\n": "",
        "": "No text",
        None: "No text",
    }
    assert evaluate(spark, summary, list(cases)) == list(cases.values())


def test_lead_summary_applies_and_validates_word_limits(spark):
    assert evaluate(
        spark, lambda text: lead_summary(text, 1, 3), ["Hi. There", "a b c d"]
    ) == ["Hi.", "a b c"]
    with pytest.raises(ValueError):
        lead_summary(col("text"), 5, 4)


def test_prompt_prefix_counts_toward_token_limit(spark):
    prompts = evaluate(
        spark, lambda text: summary_prompt(text, 3), ["one\ttwo three", " "]
    )
    assert prompts == ["summarize: one two", "summarize: "]
