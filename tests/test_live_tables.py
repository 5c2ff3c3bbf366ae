"""Live tables reach the result of one batch, whatever the order of arrival and wherever a job stops.

The messages are made up.
"""

from pathlib import Path

import pytest

from chatdigest.plans import live as plans
from chatdigest.streaming import live
from chatdigest.streaming.runner import Pace, await_queries
from tests.support import (
    NOON,
    write_stream_input,
    assert_results_equal,
    crash_after_load,
    document,
    message,
    read_rows,
    receipt,
    sorted_rows,
    run_sql,
    unreadable,
    write_dataset,
)

WEEK_SECONDS = 7 * 86_400

LIVE_TABLE_CASES = {
    live.CurrentMessages: (["bot_updates"], plans.CURRENT_VERSIONS_SQL),
    live.ChatDirectory: (["chat_messages"], plans.CHAT_DIRECTORY_SQL),
    live.SlidingActivity: (["chat_messages"], plans.SLIDING_ACTIVITY_SQL),
    live.GroupActivityPanel: (["topic_records"], plans.TOPIC_GROUP_ACTIVITY_SQL),
    live.DailyTerms: (["chat_messages"], plans.DAILY_TERMS_SQL),
    live.Conversations: (["chat_messages"], plans.CONVERSATIONS_SQL),
    live.ReplyMatches: (["message_index", "send_receipts"], plans.REPLY_MATCHES_SQL),
}


@pytest.mark.parametrize("kind", LIVE_TABLE_CASES, ids=lambda kind: kind.__name__)
def test_shuffled_batches_with_a_crash_give_the_same_table(
    spark, awkward_dir, work, kind
):
    inputs, expected = LIVE_TABLE_CASES[kind]

    def run(*parts):
        for name in inputs:
            for part in parts:
                write_stream_input(
                    f"{work}/{name}", name, read_rows(awkward_dir, name)[part::3]
                )
        sources = [f"{work}/{name}" for name in inputs]
        await_queries(
            kind(spark, f"{work}/table").start(
                *sources, f"{work}/checkpoint", pace=Pace(files_per_batch=1)
            )
        )

    with crash_after_load():
        run(2)
    run(0, 1)
    assert_results_equal(
        kind(spark, f"{work}/table").read(), run_sql(awkward_dir, expected)
    )


@pytest.mark.parametrize(
    "kind",
    [live.Conversations, live.ReplyMatches, live.DailyTerms, live.SlidingActivity],
)
def test_a_small_batch_reads_no_week_of_the_history_that_it_does_not_touch(
    spark, work, kind
):
    def tables(times):
        return {
            "chat_messages": [message(timestamp=float(time)) for time in times],
            "message_index": [document(time, time + 1, id_message=1) for time in times],
            "send_receipts": [receipt(time, 1, seconds=time + 5) for time in times],
        }

    def run(times):
        sources = [
            write_stream_input(f"{work}/{name}", name, tables(times)[name])
            for name in inputs
        ]
        query = kind(spark, f"{work}/table").start(*sources, f"{work}/checkpoint")
        await_queries(query)
        assert all(
            "rocksdbGetCount" in state.customMetrics
            for state in query.lastProgress.stateOperators
        )

    inputs, expected = LIVE_TABLE_CASES[kind]
    history = [NOON - weeks * WEEK_SECONDS for weeks in range(1, 12)]
    batch = [0, NOON]
    run(history)
    with unreadable(Path(work, "table").rglob("*.parquet")):
        run(batch)
    assert_results_equal(
        kind(spark, f"{work}/table").read(),
        run_sql(write_dataset(work, **tables(history + batch)), expected),
    )


def test_a_conversation_that_runs_into_the_next_week_is_one_row(spark, work):
    table = live.Conversations(spark, f"{work}/table")
    turn = NOON // WEEK_SECONDS * WEEK_SECONDS
    for offsets in ([-2000, 900], [-800], [2700, -3800]):
        write_stream_input(
            f"{work}/in",
            "chat_messages",
            [message(timestamp=float(turn + offset)) for offset in offsets],
        )
        await_queries(table.start(f"{work}/in", f"{work}/checkpoint"))
    assert sorted_rows(table.read()) == [(-1001, turn - 3800, turn + 2700, 5, 55)]


def test_a_late_message_joins_two_conversations(spark, work):
    table = live.Conversations(spark, f"{work}/table")

    def after(*offsets):
        write_stream_input(
            f"{work}/in",
            "chat_messages",
            [message(timestamp=NOON + offset) for offset in offsets],
        )
        await_queries(table.start(f"{work}/in", f"{work}/checkpoint"))
        return [
            (start - NOON, end - NOON, count)
            for _, start, end, count, _ in sorted_rows(table.read())
        ]

    assert after(0.0, 3600.0, 5401.0) == [(0, 0, 1), (3600, 3600, 1), (5401, 5401, 1)]
    assert after(1800.9) == [(0, 3600, 3), (5401, 5401, 1)]
    assert after() == [(0, 3600, 3), (5401, 5401, 1)]
    assert after(5400.0) == [(0, 5401, 5)]


def test_a_match_is_found_whichever_side_comes_first_and_an_earlier_receipt_replaces_it(
    spark, work
):
    table = live.ReplyMatches(spark, f"{work}/table")

    def after(documents, receipts):
        sources = write_stream_input(
            f"{work}/index", "message_index", documents
        ), write_stream_input(f"{work}/sent", "send_receipts", receipts)
        await_queries(table.start(*sources, f"{work}/checkpoint"))
        return sorted_rows(table.read(), "doc_seq", "receipt_id", "latency_ms")

    assert after([document(1)], [receipt(20, 2, seconds=NOON + 3600.0009)]) == [
        (1, None, None)
    ]
    assert after([], [receipt(21, 1, seconds=NOON + 3600)]) == [(1, 21, 3_600_000)]
    assert after([document(2)], [receipt(22, 1, seconds=NOON)]) == [
        (1, 22, 0),
        (2, 20, 3_600_000),
    ]
