"""Tests for dashboard panels on inputs small enough to verify by hand. The messages are synthetic."""

import os

import pytest
from pyspark.errors import AnalysisException

from chatdigest.operators import panels
from chatdigest.operators.buckets import Field, nested_top_terms
from chatdigest.operators.documents import filter_time_range
from chatdigest.operators.search import search_messages
from tests.support import (
    NOON,
    write_stream_input,
    assert_results_equal,
    document,
    make_df,
    physical_plan,
    sorted_rows,
    format_index_time,
)


def build_message_index(spark, *rows):
    return make_df(
        spark,
        "message_index",
        [document(doc_seq, **row) for doc_seq, row in enumerate(rows)],
    )


def test_word_cloud_counts_each_term_once_per_summary(spark):
    index_df = build_message_index(
        spark,
        {"summary": "The build is red, the BUILD"},
        {"summary": "Build fixed"},
        {"summary": None},
    )
    assert sorted_rows(panels.word_cloud(index_df)) == [
        ("build", 1, 2, 72.0),
        ("fixed", 2, 1, 18.0),
        ("red", 3, 1, 18.0),
    ]
    assert sorted_rows(panels.word_cloud(index_df, size=1), "font_size") == [(72.0,)]


def test_group_activity_percentages_use_top_chats_total_and_round_half_up(spark):
    index_df = build_message_index(
        spark,
        *[{"chat": "ops"}] * 31,
        {"chat": "Ops"},
        {"chat": "dev"},
        *[{"chat": None}] * 40,
    )
    assert sorted_rows(panels.group_activity(index_df, size=2)) == [
        ("Ops", 2, 1, 3.13),
        ("ops", 1, 31, 96.88),
    ]


def test_parent_bucket_ranks_by_all_rows_and_counts_toward_limit_without_children(
    spark,
):
    index_df = build_message_index(
        spark,
        {"id_message": 1, "chat": None, "text_length": 900},
        {"id_message": 2, "chat": None, "text_length": 500},
        {"id_message": 2, "chat": "dev", "text_length": 10},
        {"id_message": 3, "chat": "ops", "text_length": 100},
    )
    assert sorted_rows(panels.length_comparison(index_df, size=2)) == [
        (2, "dev", 1, 10.0, 5.0)
    ]


def test_summary_table_runs_in_parallel_with_timestamp_skew(spark):
    index_df = build_message_index(
        spark, *({"id_message": n % 4000} for n in range(12_001))
    )
    summary_df = panels.summary_table(index_df, size=2)
    assert "Coalesce" not in physical_plan(summary_df)
    assert sorted_rows(summary_df, "rank", "id_message", "doc_count") == [
        (1, 0, 4),
        (2, 1, 3),
    ]


def test_nested_top_terms_supports_analysed_field_as_parent(spark):
    index_df = build_message_index(
        spark,
        {"summary": "x y"},
        {"summary": "x x", "chat": "dev"},
        {"summary": "x z y", "chat": "dev"},
    )
    buckets_df = nested_top_terms(
        index_df, [Field.analysed("summary", 2), Field.exact("chat", 1)]
    )
    assert sorted_rows(
        buckets_df, "rank", "term", "term_doc_count", "chat", "chat_doc_count"
    ) == [
        (1, "x", 3, "dev", 2),
        (2, "y", 2, "dev", 1),
    ]


def test_time_range_bounds_are_inclusive_for_any_utc_offset(spark):
    times = [
        (seconds, offset)
        for seconds in (-0.001, 0, 60, 60.001)
        for offset in (-18, 0, 18)
    ]
    index_df = build_message_index(
        spark,
        *(
            {"timestamp": format_index_time(NOON + seconds, offset)}
            for seconds, offset in times
        ),
    )
    filtered_df = filter_time_range(index_df, "2024-03-01T12:00Z", "2024-03-01T12:01Z")
    assert sorted_rows(filtered_df, "doc_seq") == [(n,) for n in range(3, 9)]
    assert (
        filter_time_range(index_df, "0001-01-01", "9999-12-31T23:59").count()
        == filter_time_range(index_df).count()
        == 12
    )


def test_dashboard_reads_all_matching_indexes_and_writes_one_table_per_panel(
    spark, work
):
    expected_docs = [document(1), document(2, chat="dev", summary="red build")]
    write_stream_input(f"{work}/messages_a", "message_index", expected_docs[:1])
    write_stream_input(
        f"{work}/messages_b",
        "message_index",
        [expected_docs[1], document(3, NOON + 86400)],
    )
    write_stream_input(f"{work}/other", "message_index", [document(4)])
    args = (spark, f"{work}/messages*", "2024-03-01", "2024-03-02", f"{work}/panels")
    written_panels = panels.write_dashboard(*args)
    expected_panels = panels.dashboard(make_df(spark, "message_index", expected_docs))
    assert sorted(os.listdir(f"{work}/panels")) == sorted(expected_panels)
    with pytest.raises(AnalysisException, match="already exists"):
        panels.write_dashboard(*args)
    for name, panel_df in expected_panels.items():
        assert_results_equal(written_panels[name], panel_df)


def test_search_ranks_rare_terms_and_short_texts_higher_and_allows_empty_results(spark):
    index_df = build_message_index(
        spark,
        {"text": "build slow again"},
        {"text": "Build"},
        {"text": "hotfix"},
        {"text": "lunch"},
    )
    results_df = search_messages(index_df, ["build HOTFIX build", "the", "absent"])
    assert sorted_rows(results_df, "rank", "doc_seq") == [(1, 2), (2, 1), (3, 0)]
    assert search_messages(index_df, ["the"]).count() == 0
