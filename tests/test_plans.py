"""Each plan against the DuckDB query beside it, on sample, awkward and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chatdigest.plans import (
    chats,
    dashboard,
    index,
    ingest,
    live,
    models,
    replies,
    stages,
    summaries,
    terms,
    threads,
)
from tests.support import assert_results_equal, physical_plan, run_sql

EXPECTED_SQL_BY_JOB = {
    ingest.ingest_updates_to_topic: ingest.PRODUCED_MESSAGES_SQL,
    ingest.decode_messages: ingest.DECODED_MESSAGES_SQL,
    ingest.payload_quarantine: ingest.PAYLOAD_VALIDATION_SQL,
    ingest.update_intake_report: ingest.UPDATE_INTAKE_SQL,
    ingest.ingest_lag_daily: ingest.INGEST_LAG_SQL,
    summaries.summary_stream: summaries.INDEXED_TOPIC_SQL,
    summaries.summary_stream_fan_out: summaries.SINK_LINES_SQL,
    summaries.stream_unique_index: summaries.FIRST_RECORDS_SQL,
    summaries.summarize_messages: summaries.MESSAGE_SUMMARIES_SQL,
    summaries.summary_prompts: summaries.SUMMARY_PROMPTS_SQL,
    summaries.enrich_backfill: summaries.ENRICHED_MESSAGES_SQL,
    summaries.text_log: summaries.LOG_LINES_SQL,
    summaries.summary_compression: summaries.SUMMARY_COMPRESSION_SQL,
    summaries.summary_fidelity: summaries.SUMMARY_FIDELITY_SQL,
    dashboard.dashboard: dashboard.DASHBOARD_SQL,
    dashboard.summary_table: dashboard.SUMMARY_TABLE_SQL,
    dashboard.term_frequency: dashboard.TERM_FREQUENCY_SQL,
    dashboard.topic_to_term_panel: dashboard.TOPIC_TERM_FREQUENCY_SQL,
    dashboard.word_cloud: dashboard.WORD_CLOUD_SQL,
    dashboard.length_comparison: dashboard.LENGTH_COMPARISON_SQL,
    dashboard.group_activity: dashboard.GROUP_ACTIVITY_SQL,
    dashboard.top_terms: dashboard.TOP_TERMS_SQL,
    dashboard.nested_top_terms: dashboard.NESTED_TOP_TERMS_SQL,
    dashboard.dashboard_rollup_refresh: dashboard.DAILY_ROLLUP_SQL,
    index.time_range_export: index.TIME_RANGE_SQL,
    index.index_pattern_scan: index.MONTHLY_INDEXES_SQL,
    index.index_upsert: index.MERGED_INDEX_SQL,
    index.index_deduplicate: index.DEDUPLICATED_INDEX_SQL,
    index.resummarize_index: index.NEW_SUMMARIES_SQL,
    index.topic_index_reconciliation: index.RECONCILIATION_SQL,
    index.late_documents: index.LATE_DOCUMENTS_SQL,
    replies.reply_bot_stream: replies.REPLIES_SQL,
    replies.updates_to_replies: replies.UPDATE_REPLIES_SQL,
    replies.reply_bot_paged: replies.PAGED_REPLIES_SQL,
    replies.reply_page: replies.REPLY_PAGES_SQL,
    replies.next_cursor: replies.NEXT_CURSORS_SQL,
    replies.reply_backlog: replies.REPLY_BACKLOG_SQL,
    replies.delivery_health: replies.DELIVERY_HEALTH_SQL,
    replies.stale_replies: replies.STALE_REPLIES_SQL,
    terms.analyze_text: terms.ANALYSED_FIELDS_SQL,
    terms.term_postings: terms.TERM_POSTINGS_SQL,
    terms.search_messages: terms.SEARCH_RESULTS_SQL,
    terms.chat_keywords: terms.CHAT_KEYWORDS_SQL,
    terms.trending_terms: terms.TRENDING_TERMS_SQL,
    terms.related_terms: terms.RELATED_TERMS_SQL,
    chats.chat_name_history: chats.CHAT_NAME_HISTORY_SQL,
    chats.activity_heatmap: chats.ACTIVITY_HEATMAP_SQL,
    chats.sender_activity: chats.SENDER_ACTIVITY_SQL,
    chats.chat_daily_digest: chats.DAILY_DIGESTS_SQL,
    chats.conversation_digests: chats.CONVERSATION_DIGESTS_SQL,
    threads.reply_threads: threads.REPLY_THREADS_SQL,
    threads.thread_digests: threads.THREAD_DIGESTS_SQL,
    threads.sender_circles: threads.SENDER_CIRCLES_SQL,
    live.stream_apply_edits: live.CURRENT_VERSIONS_SQL,
    live.stream_chat_directory: live.CHAT_DIRECTORY_SQL,
    live.live_group_activity: live.TOPIC_GROUP_ACTIVITY_SQL,
    live.live_daily_terms: live.DAILY_TERMS_SQL,
    live.stream_sliding_activity: live.SLIDING_ACTIVITY_SQL,
    live.stream_conversations: live.CONVERSATIONS_SQL,
    live.stream_reply_matching: live.REPLY_MATCHES_SQL,
    models.summary_length_fit: models.LENGTH_FIT_SQL,
    stages.text_only: stages.TEXT_UPDATES_SQL,
    stages.chat_name: stages.CHAT_NAMES_SQL,
    stages.updates_to_messages: stages.UPDATE_MESSAGES_SQL,
    stages.topic_source: stages.TOPIC_RECORDS_SQL,
    stages.local_iso_time: stages.LOCAL_TIMES_SQL,
    stages.enrich_messages: stages.ENRICHED_RECORDS_SQL,
    stages.message_lengths: stages.MEASURED_LENGTHS_SQL,
    stages.index_time: stages.DOCUMENT_TIMES_SQL,
    stages.text_log_sink: stages.STREAMED_LOG_LINES_SQL,
    stages.after_cursor: stages.PENDING_DOCUMENTS_SQL,
    stages.reply_rows: stages.DUE_REPLIES_SQL,
    summaries.console_sink: summaries.CONSOLE_TOTALS_SQL,
    index.topic_retention: index.RETENTION_STATUS_SQL,
    index.erase_removed_chats: index.ERASED_ROWS_SQL,
    chats.member_catch_up: chats.MISSED_MESSAGES_SQL,
}


@pytest.mark.parametrize("plan", EXPECTED_SQL_BY_JOB, ids=lambda plan: plan.__name__)
def test_plan_agrees_with_its_sql(spark, sample_dir, awkward_dir, empty_dir, plan):
    def check(data_dir):
        result = plan(spark, data_dir)
        assert_results_equal(result, run_sql(data_dir, EXPECTED_SQL_BY_JOB[plan]))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
        )

    # Side by side, since jobs this small leave most cores idle.
    with ThreadPoolExecutor() as pool:
        sample, awkward, empty = (
            pool.submit(check, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        )
    sample.result()
    awkward.result()
    empty.result()
