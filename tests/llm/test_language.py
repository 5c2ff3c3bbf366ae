"""Tests for language identification, using two synthetic languages."""

import random
import zlib
from statistics import mean

import pytest

from chatdigest.llm import queries
from chatdigest.llm.language import fit_language_filters, identify_languages
from tests.llm.corpus import documents, generate_text
from tests.support import read_rows, sorted_rows

SYLLABLES = {
    "soft": "la mi no ve su ri ea".split(),
    "hard": "krt zg ßt rüp tsk öx жщ".split(),
}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    languages = ["soft"] * 30 + ["hard"] * 10
    texts = [generate_text(rng, 80, SYLLABLES[language]) for language in languages]
    return documents(
        spark,
        [*texts, None, "123", "lami"],
        lang=[*languages, "silent", "digits", None],
    )


def test_classifies_held_out_documents_using_full_text(spark, training):
    rng = random.Random(2)
    filters = fit_language_filters(training)
    soft_text, hard_text = (
        generate_text(rng, 3000, syllables) for syllables in SYLLABLES.values()
    )
    texts = [soft_text[:20], hard_text[:20].upper(), soft_text[:4000] + hard_text]
    predicted = sorted_rows(identify_languages(documents(spark, texts), filters))
    assert filters.languages == ["soft", "hard"]
    assert [language for _, language, _ in predicted] == ["soft", "hard", "hard"]


def test_filter_false_positives_do_not_inflate_score(spark, training):
    filters = fit_language_filters(training, slots=512, hashes=1)
    unknown_text = generate_text(
        random.Random(3), 4000, [chr(code) for code in range(0x4E00, 0x4F00)]
    )
    assert filters.false_positive_rates.min() > 0.3
    assert (
        identify_languages(documents(spark, [unknown_text]), filters).first().score
        < 0.05
    )


def test_handles_edge_case_rows(odd, training):
    predicted = sorted_rows(identify_languages(odd, fit_language_filters(training)))
    assert [doc_id for doc_id, _, _ in predicted] == [None, *range(7), 90, 90]
    assert predicted[1:5] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "hard", pytest.approx(1 / 3)),
    ]
    assert all(0 <= score <= 1 for _, _, score in predicted)


def test_tie_break_prefers_language_with_more_training_text(spark, training):
    assert sorted_rows(
        identify_languages(documents(spark, ["語"]), fit_language_filters(training))
    ) == [(0, "soft", 0)]


def test_handles_unlabelled_and_empty_input(odd):
    filters = fit_language_filters(odd)
    assert set(sorted_rows(identify_languages(odd, filters), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert identify_languages(
        odd.limit(0), fit_language_filters(odd.limit(0))
    ).isEmpty()


def test_accuracy_on_sample_holdout(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predicted = sorted_rows(queries.language_id(spark, sample_dir))
    assert [row[:2] for row in predicted] == [
        (key, zlib.crc32(str(key).encode()) % 4 == 2) for key in sorted(labels)
    ]
    assert (
        mean(
            language == labels[key]
            for key, held_out, language, _ in predicted
            if held_out
        )
        > 0.98
    )
