"""Tests for reply pagination and delivery, using synthetic messages and fake senders."""

import os

import pytest

from chatdigest.operators import replies
from chatdigest.operators.delivery import (
    deliver_replies,
    read_deliveries,
    retry_failed_replies,
)
from chatdigest.operators.replies import Cursor
from chatdigest.streaming.jobs import delivery_stream
from chatdigest.streaming.runner import await_queries
from tests.support import (
    NOON,
    crash_after_load,
    document,
    make_df,
    sorted_rows,
    unreadable,
)


def test_pagination_returns_each_document_once_with_tied_timestamps(spark):
    rows = [
        document(1, NOON + 1),
        document(2),
        document(3),
        document(4, id_message=3),
        document(5, 0),
    ]
    index_df = make_df(spark, "message_index", rows)
    cursor, pages, pending_counts = Cursor(), [], []
    for _ in range(3):
        pages.append(
            [
                doc_seq
                for _, doc_seq in sorted_rows(
                    replies.reply_page(index_df, cursor, 2), "place", "doc_seq"
                )
            ]
        )
        count, *cursor_fields = replies.next_cursor(index_df, cursor, 2).first()
        cursor = Cursor(*cursor_fields)
        pending_counts.append(count)
    assert pages == [[2, 3], [4, 1], []]
    assert pending_counts == [4, 2, 0]
    assert cursor == Cursor(1000 * (NOON + 1), -1001, 1, 1)


def test_timestamp_only_cursor_skips_all_documents_at_that_timestamp(spark):
    index_df = make_df(spark, "message_index", [document(1), document(2, NOON + 0.001)])
    assert sorted_rows(
        replies.filter_after_cursor(index_df, Cursor(1000 * NOON)), "doc_seq"
    ) == [(2,)]


def test_catch_up_resumes_from_saved_cursor(spark, work):
    rows = [document(n) for n in range(1, 6)]
    assert replies.read_saved_cursor(spark, work) == (Cursor(), 0)
    assert replies.catch_up(make_df(spark, "message_index", rows[:3]), work, size=2)
    assert replies.read_saved_cursor(spark, work) == (
        Cursor(1000 * NOON, -1001, 3, 3),
        2,
    )
    assert not replies.catch_up(make_df(spark, "message_index", rows[:3]), work, size=2)
    assert replies.catch_up(make_df(spark, "message_index", rows), work, size=2)
    pages = sorted_rows(replies.read_pages(spark, work), "doc_seq", "page", "place")
    assert pages == [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 1), (5, 3, 2)]


def make_recording_sender(log_path):
    """Return a factory for a fake sender that logs attempts to a file and accepts, rejects or raises by reply text."""

    def send(reply, attempt):
        with open(log_path, "a") as log_file:
            log_file.write(
                f"{reply.chat_id} {reply.reply_to_message_id} {os.getpid()}\n"
            )
        if reply.text == "broken":
            raise ConnectionError("made-up outage")
        return reply.text == "fixed" or attempt == 2

    return lambda: send


def read_send_attempts(log_path, chat_id):
    return [
        int(line.split()[1])
        for line in log_path.read_text().splitlines()
        if int(line.split()[0]) == chat_id
    ]


@pytest.mark.parametrize("wave_size", [2, 100])
def test_replies_are_sent_oldest_first_and_failures_do_not_block_others(
    spark, tmp_path, wave_size
):
    summaries = {2: "broken", 4: "flaky"}
    rows = [
        document(n, NOON - n, summary=summaries.get(n, "fixed")) for n in range(1, 6)
    ] + [document(6, id_chat=8)]
    replies_df = replies.build_replies(make_df(spark, "message_index", rows))
    log_path = tmp_path / "journal"
    outbox = f"{tmp_path}/outbox"
    deliver_replies(
        replies_df,
        outbox,
        make_recording_sender(log_path),
        retry_pause=0,
        wave_size=wave_size,
    )
    assert read_send_attempts(log_path, -1001) == [5, 4, 4, 3, 2, 2, 2, 1]
    assert sorted_rows(
        read_deliveries(spark, outbox), "doc_seq", "send_order", "attempts", "status"
    ) == [
        (1, 5, 1, "sent"),
        (2, 4, 3, "failed"),
        (3, 3, 1, "sent"),
        (4, 2, 2, "sent"),
        (5, 1, 1, "sent"),
        (6, 1, 1, "sent"),
    ]


def test_banned_chat_does_not_delay_first_attempts_with_default_retry_pause(
    spark, tmp_path
):
    rows = [document(n, NOON + n, summary="broken") for n in range(40)]
    rows += [document(n, id_chat=n) for n in range(40, 90)]
    log_path = tmp_path / "journal"
    deliver_replies(
        replies.build_replies(make_df(spark, "message_index", rows)),
        f"{tmp_path}/outbox",
        make_recording_sender(log_path),
    )
    attempts = [line.split() for line in log_path.read_text().splitlines()]
    (worker_pid,) = {pid for chat_id, _, pid in attempts if chat_id == "-1001"}
    worker_message_ids = [
        int(message_id) for _, message_id, pid in attempts if pid == worker_pid
    ]
    assert read_send_attempts(log_path, -1001) == [*range(40)] * 3
    assert (
        max(
            worker_message_ids[
                worker_message_ids.index(0) : worker_message_ids.index(1)
            ]
        )
        >= 40
    )


def test_retry_resends_only_failed_replies(spark, tmp_path):
    log_path = tmp_path / "journal"
    outbox = f"{tmp_path}/outbox"
    rows = [document(1), document(2, id_chat=8), document(3, summary="broken")]
    replies_df = replies.build_replies(make_df(spark, "message_index", rows))
    deliver_replies(
        replies_df,
        outbox,
        lambda: lambda reply, attempt: reply.chat_id == 8,
        retry_pause=0,
    )
    retry_failed_replies(spark, outbox, make_recording_sender(log_path), retry_pause=0)
    assert read_send_attempts(log_path, 8) == []
    outcomes = sorted_rows(
        read_deliveries(spark, outbox), "doc_seq", "send_order", "attempts", "status"
    )
    assert outcomes == [(1, 1, 4, "sent"), (2, 1, 1, "sent"), (3, 2, 6, "failed")]


def test_replies_to_different_messages_with_same_doc_seq_are_both_sent(spark, tmp_path):
    for message_id in (1, 2):
        replies_df = replies.build_replies(
            make_df(spark, "message_index", [document(0, id_message=message_id)])
        )
        deliver_replies(
            replies_df,
            f"{tmp_path}/outbox",
            make_recording_sender(tmp_path / "journal"),
        )
    assert read_send_attempts(tmp_path / "journal", -1001) == [1, 2]


def test_incremental_delivery_sends_only_new_replies(spark, tmp_path):
    log_path = tmp_path / "journal"
    outbox = f"{tmp_path}/outbox"
    for max_doc_seq in (2, 3, 3):
        replies_df = replies.build_replies(
            make_df(
                spark, "message_index", [document(n) for n in range(1, max_doc_seq + 1)]
            )
        )
        deliver_replies(replies_df, outbox, make_recording_sender(log_path))
    assert read_send_attempts(log_path, -1001) == [1, 2, 3]
    assert sorted_rows(read_deliveries(spark, outbox), "doc_seq", "send_order") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_delivery_reads_only_affected_week_partitions_and_continues_send_order(
    spark, tmp_path
):
    def deliver(*rows):
        replies_df = replies.build_replies(make_df(spark, "message_index", rows))
        deliver_replies(
            replies_df,
            f"{tmp_path}/outbox",
            make_recording_sender(tmp_path / "journal"),
        )

    deliver(document(1, NOON - 30 * 86400), document(2, NOON - 20 * 86400))
    with unreadable(tmp_path.glob("outbox/week=*/*/*.parquet")):
        deliver(document(3), document(4, 1))
    send_orders = sorted_rows(
        read_deliveries(spark, f"{tmp_path}/outbox"), "doc_seq", "send_order"
    )
    assert send_orders == [(1, 1), (2, 2), (3, 4), (4, 3)]


def test_delivery_stream_sends_no_duplicates_after_restart(spark, tmp_path):
    log_path = tmp_path / "journal"
    paths = [f"{tmp_path}/{name}" for name in ("outbox", "sent", "checkpoint")]

    def enqueue_and_deliver(doc_seq):
        replies.append_to_outbox(
            replies.build_replies(make_df(spark, "message_index", [document(doc_seq)])),
            paths[0],
        )
        await_queries(delivery_stream(spark, *paths, make_recording_sender(log_path)))

    with crash_after_load(path_part="/sent/"):
        enqueue_and_deliver(1)
    enqueue_and_deliver(2)
    assert read_send_attempts(log_path, -1001) == [1, 2]
