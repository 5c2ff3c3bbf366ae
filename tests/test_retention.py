"""Tests for topic record expiration and chat erasure, using synthetic messages and malformed payloads."""

import pytest

from chatdigest.operators import retention
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.topic import read_topic
from tests.support import (
    NOON,
    assert_results_equal,
    document,
    make_df,
    message,
    post,
    receipt,
    sorted_rows,
    make_topic_record,
    write_dataset,
)

WEEK_AGO = NOON - 168 * 3600


def test_expired_records_are_deleted_only_if_indexed_with_matching_text(spark, work):
    payloads = [
        message(1),
        message(1, "reworded"),
        message(2, None),
        message(2, ""),
        message(None),
        "{cut",
        None,
    ]
    rows = [
        make_topic_record(offset, payload, WEEK_AGO - 1e-6)
        for offset, payload in enumerate(payloads)
    ]
    rows += [
        make_topic_record(7, message(1), WEEK_AGO),
        make_topic_record(-1, "new", NOON),
    ]
    records_df = make_df(spark, "topic_records", rows)
    output_paths = (f"{work}/topic", f"{work}/archive")
    index_df = make_df(
        spark,
        "message_index",
        [document(1), document(2, text=None), document(3, id_message=None)],
    )
    for _ in range(2):
        retention.expire_records(
            records_df,
            index_df,
            *output_paths,
            retention.get_last_append_time(records_df),
        )
    assert_results_equal(
        read_topic(spark, output_paths[0]), make_df(spark, "topic_records", rows[7:])
    )
    assert_results_equal(
        read_topic(spark, output_paths[1]),
        make_df(spark, "topic_records", [rows[1], *rows[3:7]]),
    )
    statuses = sorted_rows(
        retention.get_retention_status(records_df, *output_paths).filter(
            "record_offset IN (-1, 0, 5, 6)"
        )
    )
    assert statuses == [
        (-1, "kept", 3),
        (0, "deleted", None),
        (5, "archived", 4),
        (6, "archived", None),
    ]


def test_chat_is_removed_if_latest_conclusive_receipt_is_403(spark):
    codes_by_chat = {1: [200, 403, 429, None], 2: [403, 200], 3: [400], None: [403]}
    rows = [
        receipt(n, 1, code, chat=chat_id)
        for chat_id, codes in codes_by_chat.items()
        for n, code in enumerate(codes)
    ]
    assert sorted_rows(
        retention.find_removed_chats(make_df(spark, "send_receipts", rows))
    ) == [(1,)]


def test_erase_chats_preserves_other_rows_and_refuses_to_overwrite(spark, work):
    retained_rows = {
        "bot_updates": [{"update_id": 1}, {"update_id": 2, "message": post(1)}],
        "chat_messages": [message(id_chat=None), message(), message()],
        "topic_records": [
            make_topic_record(1, '{"id_chat": 5, '),
            make_topic_record(2, message()),
        ],
        "message_index": [document(1), document(2, id_chat=None)],
        "theme_labels": [
            {"doc_seq": 1, "theme": "social"},
            {"doc_seq": 77, "theme": "travel"},
        ],
    }
    rows_to_erase = {
        "bot_updates": [{"update_id": 3, "edited_message": post(1, chat=5)}],
        "chat_messages": [message(id_chat=5)],
        "topic_records": [make_topic_record(3, message(id_chat=5))],
        "message_index": [document(3, id_chat=5)],
        "theme_labels": [{"doc_seq": 3, "theme": "social"}],
    }
    dataset = Dataset(
        spark,
        write_dataset(
            work,
            **{
                name: retained_rows[name] + rows_to_erase[name]
                for name in retained_rows
            },
        ),
    )
    chats_df = spark.range(5, 6).toDF("id_chat")
    output_dataset = retention.erase_chats(dataset, chats_df, f"{work}/erased")
    for name, rows in retained_rows.items():
        assert_results_equal(
            spark.read.parquet(output_dataset.path(name)), make_df(spark, name, rows)
        )
    with pytest.raises(FileExistsError):
        retention.erase_chats(dataset, chats_df, work)
