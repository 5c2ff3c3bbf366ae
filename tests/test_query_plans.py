"""Tests that the operators' physical plans push down filters and avoid redundant computation."""

import re

import pytest

from chatdigest.functions.summaries import key_sentences
from chatdigest.models.discovery import discover_themes
from chatdigest.operators import (
    audits,
    conversations,
    enrich,
    estimates,
    panels,
    quality,
    replies,
    search,
    terms,
)
from chatdigest.operators.documents import has_message_key, filter_time_range
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.index import append_to_index, read_index
from tests.support import NOON, document, make_df, physical_plan, sorted_rows


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", physical_plan(df))
    ]


def test_time_range_prunes_month_partitions_and_row_groups(spark, work):
    append_to_index(
        make_df(
            spark,
            "message_index",
            [document(n, NOON + n * 40 * 86400) for n in range(4)],
        ),
        work,
        "all",
    )
    filtered_df = filter_time_range(read_index(spark, work), "2024-04-01", "2024-05-31")
    plan = physical_plan(filtered_df)
    assert re.search(r"PartitionFilters: .*>= 202404.*<= 202405", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp,2024-03-31.*LessThan\(timestamp,2024-05-31",
        plan,
    )
    assert sorted_rows(filtered_df, "doc_seq") == [(1,), (2,)]


def test_reply_page_avoids_shuffle_and_parses_timestamps_once(data):
    plan = physical_plan(
        replies.reply_page(data.index(), replies.Cursor.at("2024-05-06T07:00:00Z"))
    )
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(timestamp" in plan
    assert plan.count("gettimestamp") == 1


def test_term_lookup_filter_is_pushed_down(spark, work):
    index_df = make_df(
        spark,
        "message_index",
        [document(1, text="Fixed, fixed"), document(2, text="red")],
    )
    search.write_term_postings(index_df, f"{work}/terms")
    postings_df = search.lookup_term(spark, f"{work}/terms", "text", "fixed")
    assert "EqualTo(term_hash" in physical_plan(postings_df)
    assert sorted_rows(postings_df) == [("text", "fixed", 1, 2, 1)]


def test_enrichment_avoids_python_udfs_and_parses_each_payload_once(data):
    plan = physical_plan(
        enrich.records_to_documents(data.topic()).filter(has_message_key())
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_reports_prune_unused_columns(data):
    assert get_scanned_columns(panels.group_activity(data.index())) == [{"chat"}]
    assert get_scanned_columns(panels.word_cloud(data.index())) == [{"summary"}]
    assert all(
        "text" not in columns
        for columns in get_scanned_columns(
            conversations.chat_daily_digest(data.index())
        )
    )
    assert get_scanned_columns(
        audits.topic_index_reconciliation(data.topic(), data.index())
    ) == [
        {"record_offset", "value"},
        {"doc_seq", "id_chat", "id_message", "text"},
    ]


def test_texts_are_tokenized_once(data):
    assert (
        physical_plan(panels.term_frequency(data.index())).count("regexp_extract_all")
        == 1
    )
    assert (
        physical_plan(terms.related_terms(data.index())).count("regexp_extract_all")
        == 1
    )
    assert (
        physical_plan(quality.summary_fidelity(data.index())).count(
            "regexp_extract_all"
        )
        == 2
    )


def test_stop_word_list_is_constant_folded(data):
    assert "from_json" not in physical_plan(quality.summary_fidelity(data.index()))


def test_rankings_apply_window_group_limit_before_shuffle(data):
    for ranking_fn in (
        terms.trending_terms,
        terms.chat_keywords,
        terms.related_terms,
        conversations.chat_daily_digest,
    ):
        assert re.search(
            r"row_number\(\), \d+, Partial", physical_plan(ranking_fn(data.index()))
        )


def test_dashboard_scans_timestamp_three_times_and_text_once(data, stored_plans):
    panel_dfs = panels.dashboard(data.index(), "2024-01-01")
    plans = stored_plans + [
        physical_plan(df) for name, df in panel_dfs.items() if name != "term_frequency"
    ]
    scans = [
        schema
        for plan in plans
        for schema in re.findall(r"ReadSchema: (.*timestamp:.*)", plan)
    ]
    assert len(scans) == 3
    assert sum("text:" in schema for schema in scans) == 1


def test_theme_discovery_tokenizes_and_predicts_once(data, stored_plans):
    result = discover_themes(data.index(), data.theme_labels())
    plans = [*stored_plans, physical_plan(result.documents)]
    assert (
        sum("regexp_extract_all" in plan for plan in plans)
        == sum("likeliest" in plan for plan in plans)
        == 1
    )


def test_approx_top_terms_and_next_cursor_each_scan_once(data):
    assert len(get_scanned_columns(estimates.approx_top_terms(data.index()))) == 1
    assert len(get_scanned_columns(replies.next_cursor(data.index()))) == 1


def test_extractive_summarizer_avoids_python_udfs(data):
    assert "Python" not in physical_plan(
        enrich.summarize(data.messages(), summarizer=key_sentences)
    )
