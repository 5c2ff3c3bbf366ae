"""Test reports against hand-computed results on small synthetic datasets, covering ties, nulls and boundaries."""

import math
from datetime import date

import pytest

from chatdigest.plans import chats, index, ingest, replies, summaries, terms, threads
from tests.support import (
    NOON,
    document,
    to_datetime,
    message,
    post,
    receipt,
    sorted_rows,
    format_index_time,
    make_topic_record,
    write_dataset,
)

DAY_SECONDS = 86_400
NOON_MS = 1000 * NOON
FRIDAY = date(2024, 3, 1)


@pytest.fixture
def report(spark, work):
    return lambda plan, **tables: sorted_rows(
        plan(spark, write_dataset(work, **tables))
    )


def make_sender_fields(id_sender, username=None):
    return {"username": username, "id_sender": id_sender}


def edit(update_id, message_id, text, epoch_seconds):
    return {
        "update_id": update_id,
        "edited_message": post(message_id, text, edit_date=to_datetime(epoch_seconds)),
    }


def test_update_intake_report(report):
    updates = [
        *[{"update_id": 1, "message": post(1, "", chat=5)}] * 2,
        {
            "update_id": 2,
            "message": post(2, None, chat=5),
            "edited_message": post(2, chat=6),
        },
        {"update_id": 3, "edited_message": post(1, chat=6)},
        {"update_id": 4, "message": post(3, chat=None)},
        {"update_id": 5},
    ]
    expected = [
        (None, "other", 1, 1),
        (None, "text", 1, 1),
        (5, "no_text", 1, 1),
        (5, "text", 2, 1),
        (6, "edit", 1, 1),
    ]
    assert report(ingest.update_intake_report, bot_updates=updates) == expected


def test_ingest_lag_daily(report):
    event_times = [NOON + 2.0, NOON - 0.1, NOON - 60.0, NOON - 61.0, 0.9, NOON * 1000.0]
    records = [
        make_topic_record(offset, message(timestamp=time))
        for offset, time in enumerate(event_times)
    ]
    records.append(make_topic_record(9, "not json", NOON + DAY_SECONDS // 2))
    assert report(ingest.ingest_lag_daily, topic_records=records) == [
        (FRIDAY, 6, 4, 1000, 61_000, 61_000, 1),
        (date(2024, 3, 2), 1, 0, None, None, None, 0),
    ]


def test_summary_compression(report):
    lengths = [(1, 101), (99, 99), (100, 25), (999, None), (1000, 0), (0, 7), (None, 7)]
    rows = [
        document(n, text_length=text_len, summary_length=summary_len)
        for n, (text_len, summary_len) in enumerate(lengths)
    ]
    assert report(
        summaries.summary_compression, message_index=[*rows, document(9, id_chat=None)]
    ) == [
        (-1001, "long", 1, 1000, 0, 0.0, 0),
        (-1001, "medium", 1, 100, 25, 0.25, 0),
        (-1001, "short", 2, 100, 200, 2.0, 1),
    ]


def test_summary_fidelity(report):
    pairs = [
        ("Disk FULL, disk", "éte the disk zoo a1"),
        ("it is", "red"),
        ("red", ""),
        ("", "red"),
        ("red", None),
    ]
    rows = [
        document(n, text=text, summary=summary)
        for n, (text, summary) in enumerate(pairs)
    ]
    expected = [
        (0, 1, 0.25, 0.5, "a1 zoo éte"),
        (1, 0, 0.0, None, "red"),
        (2, 0, None, 0.0, ""),
    ]
    assert report(summaries.summary_fidelity, message_index=rows) == expected


def test_topic_index_reconciliation(report):
    payloads = [
        message(1, "old"),
        message(1),
        message(2, None),
        message(3, ""),
        message(4),
        message(4),
        message(None),
    ]
    index_rows = [
        document(1),
        document(2, text=None),
        document(3, text=None),
        document(9),
        document(10, id_chat=5),
    ]
    records = [
        make_topic_record(offset, payload) for offset, payload in enumerate(payloads)
    ]
    expected = [(-1001, 1, 1, 3, 1, 4), (5, 0, 1, 0, 0, None)]
    assert (
        report(
            index.topic_index_reconciliation,
            topic_records=records,
            message_index=index_rows,
        )
        == expected
    )


def test_late_documents(report):
    rows = [
        document(1),
        document(2, timestamp=format_index_time(NOON, 5), id_chat=None),
        document(3, timestamp="later"),
        document(4, NOON + 0.001),
        document(5, NOON - 2, id_chat=5),
    ]
    assert report(index.late_documents, message_index=rows) == [
        (2, None, 2, NOON_MS, 0),
        (5, 5, 5, NOON_MS - 2000, 2001),
    ]


def test_reply_backlog(report):
    rows = [
        document(1),
        document(2),
        document(3),
        document(4, id_message=3, summary="newer"),
        document(5, 0),
    ]
    rows.append(document(6, id_message=3, summary=None))
    receipts = [
        receipt(1, 1),
        receipt(2, 1, 502),
        *[receipt(3, 2, 429)] * 2,
        receipt(4, 2, None),
    ]
    receipts.append(receipt(5, 3, chat=5))
    expected = [(-1001, 2, "fixed", 2, None), (-1001, 3, "newer", 0, None)]
    assert (
        report(replies.reply_backlog, message_index=rows, send_receipts=receipts)
        == expected
    )


def test_delivery_health(report):
    receipts = [
        receipt(1, 1, 429),
        receipt(2, 1),
        receipt(3, 1),
        receipt(4, 2, 403),
        receipt(5, 2, None),
    ]
    receipts += [
        receipt(6, 1, 403, chat=5),
        *[receipt(7, 1, chat=5)] * 2,
        receipt(8, None),
    ]
    expected = [(-1001, 2, 1, 1, 5, 1, 3, True), (5, 1, 0, 0, 2, 0, 2, False)]
    assert report(replies.delivery_health, send_receipts=receipts) == expected


def test_stale_replies(report):
    updates = [
        {"update_id": 10 + message_id, "message": post(message_id, "as written")}
        for message_id in (1, 2, 3)
    ]
    updates += [
        edit(1, 1, "latest", NOON + 9),
        edit(2, 1, "earlier", NOON + 1),
        edit(3, 2, "as\nwritten", NOON),
    ]
    updates += [
        edit(4, 3, "changed", NOON),
        edit(5, 3, "as written", NOON),
        edit(6, 4, "no original", NOON),
    ]
    assert report(replies.stale_replies, bot_updates=updates) == [
        (-1001, 1, "as written", "latest")
    ]


def test_chat_keywords(report):
    samples = [
        (1, "all pair f e d c b"),
        (1, "f F"),
        (2, "all pair"),
        (3, "all"),
        (None, "b"),
    ]
    rows = [
        document(n, id_chat=chat_id, summary=summary)
        for n, (chat_id, summary) in enumerate(samples)
    ]
    tied_rows = [
        (1, term, rank, 1, pytest.approx(math.log(3)))
        for rank, term in enumerate("bcde", 2)
    ]
    expected = [
        *tied_rows,
        (1, "f", 1, 2, pytest.approx(math.log(9))),
        (2, "pair", 1, 1, pytest.approx(math.log(1.5))),
    ]
    assert report(terms.chat_keywords, message_index=rows) == expected


def test_trending_terms(report):
    monday_in_rome = NOON + 2 * DAY_SECONDS + 11 * 3600
    samples = (
        [(-1, "flat up")]
        + [(-1, "flat")] * 2
        + [(0, "flat up new")] * 3
        + [(0, "few")] * 2
        + [(14 * DAY_SECONDS, "up")] * 3
    )
    rows = [
        document(n, monday_in_rome + offset_seconds, summary=summary)
        for n, (offset_seconds, summary) in enumerate(samples)
    ]
    assert report(terms.trending_terms, message_index=rows) == [
        (date(2024, 2, 26), "flat", 1, 3, 0, 4.0),
        (date(2024, 3, 4), "new", 1, 3, 0, 4.0),
        (date(2024, 3, 4), "up", 2, 3, 1, 2.0),
        (date(2024, 3, 18), "up", 1, 3, 0, 4.0),
    ]


def test_related_terms(report):
    summary_texts = ["hub g f e d c b", "G the HUB hub", "hub", "alone"]
    rows = [document(n, summary=summary) for n, summary in enumerate(summary_texts)]
    related = report(terms.related_terms, message_index=rows)
    tied_rows = [("hub", term, rank, 1, 1 / 3) for rank, term in enumerate("bcde", 2)]
    assert [row for row in related if row[0] in ("hub", "alone")] == [
        *tied_rows,
        ("hub", "g", 1, 2, 2 / 3),
    ]


def test_chat_name_history(report):
    rows = [
        document(1, NOON + 9),
        document(2),
        document(3, chat="Ops"),
        document(4, NOON + 5, chat=None),
    ]
    rows += [
        document(5, NOON + 7, chat="Ops"),
        document(6, id_chat=5),
        document(7, id_chat=6, timestamp=None),
    ]
    assert report(chats.chat_name_history, message_index=rows) == [
        (-1001, 1, "ops", NOON_MS, NOON_MS, 1, 1),
        (-1001, 2, "Ops", NOON_MS, NOON_MS + 9000, 2, 0),
        (-1001, 3, "ops", NOON_MS + 9000, None, 1, 1),
        (5, 1, "ops", NOON_MS, None, 1, 1),
    ]


def test_activity_heatmap(report):
    times = [
        "2023-10-29T02:30:00.000+02",
        "2023-10-29T02:30:00.000+01",
        "2023-10-29T22:59:59.999Z",
    ]
    rows = [
        document(n, timestamp=time)
        for n, time in enumerate([*times, "2023-10-29T23:00:00.000Z", None])
    ]
    expected = [("ops", 1, 0, 1, 0.25), ("ops", 7, 2, 2, 0.5), ("ops", 7, 23, 1, 0.25)]
    assert (
        report(chats.activity_heatmap, message_index=[*rows, document(9, chat=None)])
        == expected
    )


def test_sender_activity(report):
    midnight_in_rome = NOON + 11 * 3600
    rows = [
        document(1, id_chat=5),
        document(2, midnight_in_rome, id_chat=5, text=None),
        document(3, id_chat=4),
    ]
    rows += [
        document(4, midnight_in_rome, id_chat=4, sender=make_sender_fields(7)),
        document(5, sender=make_sender_fields(8, "bo")),
    ]
    rows += [
        document(6, id_message=5, sender=make_sender_fields(8, "bo"), timestamp=None),
        document(7, sender=None),
    ]
    assert report(chats.sender_activity, message_index=rows) == [
        (7, None, 4, 2, 2, 33, 4)
    ]


def test_chat_daily_digest(report):
    samples = [
        (3, 5, "tie won"),
        (2, 5, "tie lost"),
        (1, 9, "second"),
        (0, 9, "first"),
        (0, 99, ""),
        (DAY_SECONDS, 0, "No text"),
    ]
    rows = [
        document(
            n,
            NOON + offset_seconds,
            text_length=length,
            summary=summary,
            sender=make_sender_fields(n % 3 or None),
        )
        for n, (offset_seconds, length, summary) in enumerate(samples, 1)
    ]
    expected = [
        (-1001, FRIDAY, 5, 2, "first | second | tie won"),
        (-1001, date(2024, 3, 2), 1, 0, None),
    ]
    assert report(chats.chat_daily_digest, message_index=rows) == expected


def test_conversation_digests(report):
    rows = [
        document(1, text=None, summary="d c"),
        document(3, summary="d b"),
        document(2, NOON + 1800, summary="e D"),
    ]
    rows.append(document(4, NOON + 3600.001, summary="it is"))
    expected = [
        (-1001, NOON_MS, NOON_MS + 1_800_000, 3, "e D", "d b c"),
        (-1001, NOON_MS + 3_600_001, NOON_MS + 3_600_001, 1, "it is", ""),
    ]
    assert report(chats.conversation_digests, message_index=rows) == expected


def test_thread_digests(report):
    posts = [
        post(1, None),
        post(2, "opens", reply_to=1, sender=8),
        post(3, "", reply_to=2, sender=None),
    ]
    posts += [
        post(4, None, reply_to=1),
        post(5, reply_to=6),
        post(6, None, reply_to=0),
        post(7, None, reply_to=6),
    ]
    updates = [
        {"update_id": update_id, "message": row}
        for update_id, row in enumerate([*posts, post(2, "later copy")])
    ]
    expected = [
        (-1001, 1, 4, 2, 2, "opens", "No text"),
        (-1001, 6, 2, 1, 1, None, None),
    ]
    assert report(threads.thread_digests, bot_updates=updates) == expected


def test_member_catch_up_across_range_partitions(report, as_if_large):
    samples = [(1, 50), (2, 5), (None, 9), (3, 5), (2, 5), (4, 7), (None, 0), (5, None)]
    rows = [
        document(
            n,
            NOON + n // 2,
            sender=make_sender_fields(sender_id),
            text_length=length,
            summary=f"s{n}",
        )
        for n, (sender_id, length) in enumerate(samples)
    ]
    assert report(chats.member_catch_up, message_index=rows) == [
        (-1001, 1, NOON_MS, 7, 4, "s1 | s2 | s5"),
        (-1001, 2, NOON_MS + 2000, 3, 2, "s5"),
        (-1001, 3, NOON_MS + 1000, 4, 3, "s4 | s5"),
        (-1001, 4, NOON_MS + 2000, 2, 1, None),
    ]
