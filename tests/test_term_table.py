"""Tests for searching the persisted term table (inverted index), using synthetic messages."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from chatdigest.operators.search import (
    search_messages,
    search_term_table,
    write_term_postings,
)
from chatdigest.sources.dataset import Dataset
from tests.support import assert_results_equal, document, make_df, sorted_rows

SEARCH_QUERIES = [
    "build deploy hotfix",
    "Invoice approval",
    "the CAFÉ",
    "the",
    "nowhere_to_be_found",
]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_term_table_search_matches_direct_message_search(spark, work, request, tables):
    index_df = Dataset(spark, request.getfixturevalue(tables)).index()
    write_term_postings(index_df, f"{work}/terms")
    results_df = search_term_table(
        index_df.select("doc_seq", "summary"), f"{work}/terms", SEARCH_QUERIES
    )
    assert_results_equal(results_df, search_messages(index_df, SEARCH_QUERIES))


def test_bm25_score_ignores_stop_words_and_texts_without_terms(
    spark, work, stored_plans
):
    texts = ["the build build broke", "lunch", "the", None]
    index_df = make_df(
        spark,
        "message_index",
        [document(doc_seq, text=text) for doc_seq, text in enumerate(texts)],
    )
    write_term_postings(index_df, f"{work}/terms")
    results_df = search_term_table(index_df, f"{work}/terms", ["BUILD absent"])
    expected_score = math.log(2) * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    assert sorted_rows(results_df, "rank", "doc_seq", "score") == [
        (1, 0, pytest.approx(expected_score))
    ]
    assert "In(term_hash" in stored_plans[-1]
    assert search_term_table(index_df, f"{work}/terms", ["the"]).isEmpty()


@pytest.mark.parametrize("large_vocabulary", [False, True])
def test_postings_per_task_are_bounded(
    spark, work, request, monkeypatch, large_vocabulary
):
    if large_vocabulary:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(
        "chatdigest.operators.search._POSTINGS_PER_TASK", 100, raising=False
    )
    texts = [
        " ".join(f"word{(doc_seq + position) % 800}" for position in range(5))
        for doc_seq in range(800)
    ]
    rows = [
        document(doc_seq, text=text, summary=None) for doc_seq, text in enumerate(texts)
    ]
    postings_df = write_term_postings(
        make_df(spark, "message_index", rows).coalesce(1), f"{work}/terms"
    )
    expected = [
        ("text", term, doc_seq, 1, 5)
        for doc_seq, text in enumerate(texts)
        for term in text.split()
    ]
    assert sorted(sorted_rows(postings_df)) == sorted(expected)
    rows_per_file_df = (
        spark.read.parquet(f"{work}/terms").groupBy(input_file_name()).count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 250
