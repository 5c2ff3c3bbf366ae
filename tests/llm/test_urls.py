"""Tests for URL rules, lexical features and the tree-based classifier, using synthetic URLs."""

import random
from statistics import mean

import pytest

from chatdigest.llm.queries import URL_RULES
from chatdigest.llm.urls import (
    apply_rules,
    label_by_spam_words,
    filter_urls,
    lexical_features,
)
from tests.llm.corpus import generate_text, table
from tests.support import sorted_rows

URL_RULE_CASES = {
    "https://WWW.Example.ORG/en/12?x=/es/": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/21#/": ("example.org", "/en/21", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
    "http://a.com/DE/": ("a.com", "/DE/", None, None),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "://É.net?u=http://b.org/": ("É.net", "", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls, **columns):
    return table(spark, **{"page_id": range(len(urls)), "url": urls, **columns})


def test_longest_matching_rule_takes_precedence(spark):
    result = apply_rules(pages(spark, list(URL_RULE_CASES)), URL_RULES)
    assert {
        row[0]: row[1:]
        for row in sorted_rows(result, "url", "host", "path", "rule", "verdict")
    } == URL_RULE_CASES


def test_lexical_features_match_hand_computed_values(spark):
    parsed = apply_rules(pages(spark, ["h://a-1.a/b/%20?x=1&y"]), [])
    features = parsed.withColumns(lexical_features()).first().asDict()
    expected = {
        "length": 21,
        "host_depth": 2,
        "path_depth": 2,
        "digit_ratio": 4 / 21,
        "parameters": 2,
        "escapes": 1,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert features["host_entropy"] == pytest.approx(1.921928)


def test_spam_label_requires_whole_word_match_in_host(spark):
    urls = [
        "http://m.Casino24.test/",
        "http://alphabets.test/",
        "http://a.test/casino",
        None,
    ]
    assert sorted_rows(label_by_spam_words(pages(spark, urls))) == [(urls[0], "block")]


def test_classifier_generalizes_to_unseen_urls(spark):
    rng = random.Random(1)

    def generate_url(is_spam):
        if is_spam:
            suffix = rng.choice(["test", "invalid"])
            return f"http://{rng.getrandbits(40):x}-win.{suffix}/go.php?a=1&b={rng.random()}"
        return f"https://{generate_text(rng, 1)}.test/{generate_text(rng, rng.randint(1, 9)).replace(' ', '/')}"

    labels = ["block" if i % 3 == 0 else "allow" for i in range(600)]
    examples = table(
        spark, url=[generate_url(label == "block") for label in labels], verdict=labels
    )
    unseen = pages(spark, [generate_url(label == "block") for label in labels])
    predicted = sorted_rows(
        filter_urls(unseen, [], examples, max_training_rows=300, trees=5),
        "page_id",
        "verdict",
    )
    assert mean(verdict == labels[page_id] for page_id, verdict in predicted) > 0.98


def test_learns_from_examples_despite_class_imbalance_and_conflicting_allow_rule(spark):
    spam_urls = [f"http://win-a-prize{i}.org/{i}" for i in range(30)]
    allowed_urls = [f"http://site{i}.org/{i}" for i in range(6000)]
    crawl = pages(
        spark,
        [
            "http://win-a-prize77.net/77",
            "http://site77.net/77",
            *spam_urls,
            *allowed_urls,
        ],
    )
    examples = table(spark, url=spam_urls, verdict=["block"] * len(spam_urls))
    result = filter_urls(crawl, URL_RULES, examples, max_training_rows=200, trees=2)
    assert sorted_rows(result.filter("verdict = 'block'"), "page_id") == [(0,)]


def test_edge_case_rows_get_rule_or_fallback_verdict(spark):
    urls = [*URL_RULE_CASES, *URL_RULE_CASES, "http://long.test/" + "ab/9" * 50_000]
    df = pages(
        spark,
        urls,
        page_id=[None] * len(urls),
        **dict.fromkeys(["host", "features", "label"], urls),
    )
    result = sorted_rows(
        filter_urls(df, URL_RULES, trees=2), "host", "path", "rule", "verdict"
    )
    assert len(result) == len(urls)
    assert {row for row in result if row[2]} == {
        row for row in URL_RULE_CASES.values() if row[2]
    }
    assert {verdict for _, _, rule, verdict in result if not rule} == {"allow"}


def test_allows_unmatched_urls_when_training_data_is_insufficient(spark):
    single_class_df = pages(spark, ["http://a.com/de/1", "http://a.net/de/1"])
    assert sorted_rows(
        filter_urls(single_class_df, URL_RULES), "page_id", "verdict"
    ) == [(0, "block"), (1, "allow")]
    assert filter_urls(single_class_df.limit(0), URL_RULES).isEmpty()
