"""Tests for text statistics and calibrated quality thresholds, using synthetic high- and low-quality texts."""

import math
import random

import numpy as np
import pytest

from chatdigest.llm import quality, queries
from chatdigest.llm.binomial import binomial_cdf
from tests.llm.brute_force import text_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import read_rows, sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#😀  \n\n\r\x0b\u00a0", k=rng.randrange(90)))
        for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS
    metrics = quality.measure(documents(spark, texts, lang=[None] * len(texts))).select(
        "document.doc_id", *COUNT_COLUMNS
    )
    assert sorted_rows(metrics) == [
        (doc_id, *text_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rules_fail_just_beyond_thresholds(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    df = documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
        lang=["en"] * 4,
    )
    assert [
        failed
        for _, failed in sorted_rows(quality.measure(df), "document", "base_failed")
    ] == [1, 0, 0, 1]


@pytest.mark.parametrize("trials", [0, 1, 40, 500])
def test_binomial_cdf_matches_cumulative_pmf(trials):
    pmf = [
        math.comb(trials, k) * 0.3**k * 0.7 ** (trials - k) for k in range(trials + 1)
    ]
    cdf = [binomial_cdf(k, trials, 0.3) for k in range(-1, trials + 1)]
    assert cdf == pytest.approx([0, *np.cumsum(pmf)], rel=1e-9, abs=0)


def test_false_certification_rate_is_within_significance_level():
    probabilities = [0, *[0.006] * quality.LEVELS, 1 - 0.006 * quality.LEVELS]
    holdouts = np.random.default_rng(1).multinomial(400, probabilities, size=2000)
    true_risks = np.array(
        [
            0.006 * quality.certified_level(holdout.tolist(), 0.05, 0.1)
            for holdout in holdouts
        ]
    )
    assert (true_risks > 0.05).mean() <= 0.1
    assert true_risks.mean() > 0.02


def test_calibrates_thresholds_per_stratum_and_skips_uncertified_strata(
    spark, stored_plans
):
    rng = random.Random(2)
    cases = {
        ("plain", 1, True): [generate_text(rng, 60) for _ in range(150)],
        ("plain", 0, False): [
            generate_text(rng, 60).replace(" ", " | ", 30) for _ in range(20)
        ],
        ("code", 1, True): [
            generate_text(rng, 60).replace(" ", " | ", 30) for _ in range(150)
        ],
        ("code", 0, False): [
            generate_text(rng, 60).replace(" ", "$$$ ") for _ in range(20)
        ],
        ("rare", 0, True): [
            generate_text(rng, 60).replace(" ", "$$$ ") for _ in range(20)
        ],
        ("rare", 1, True): [generate_text(rng, 60)] * 200,
    }
    strata, label_values, expected_kept, texts = zip(
        *((*case, text) for case, texts in cases.items() for text in texts)
    )
    labels = table(spark, doc_id=range(len(texts)), quality=label_values)
    verdicts = quality.quality_verdicts(documents(spark, texts, lang=strata), labels)
    assert (
        tuple(verdict for _, verdict in sorted_rows(verdicts, "document", "kept"))
        == expected_kept
    )
    assert not any("Python" in plan or "Arrow" in plan for plan in stored_plans)


def test_handles_edge_case_rows_and_empty_input(spark, odd):
    labels = table(spark, doc_id=[None, 3, 3, 4], quality=[1, 0, 1, None])
    assert (
        sorted_rows(quality.quality_verdicts(odd, labels), "base_failed", "kept")
        == [(True, False)] * odd.count()
    )
    df = odd.replace(
        "this row is here twice over", generate_text(random.Random(3), 70), "text"
    )
    assert sorted_rows(quality.filter_by_quality(df, labels)) == sorted_rows(
        df.filter("doc_id = 90")
    )
    assert quality.filter_by_quality(odd.limit(0), labels.limit(0)).isEmpty()


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    result = queries.quality_rules(spark, sample_dir).toArrow()
    assert sorted_rows(result, "doc_id", *COUNT_COLUMNS) == [
        (key, *text_counts(texts[key])) for key in sorted(texts)
    ]
    verdicts = sorted_rows(result, "doc_id", "base_failed", "kept")
    labelled_verdicts = [
        (labels.get(key), kept) for key, failed, kept in verdicts if not failed
    ]
    assert np.mean([kept for label, kept in labelled_verdicts if label == 1]) > 0.99
    assert np.mean([kept for label, kept in labelled_verdicts if label == 0]) < 0.1
