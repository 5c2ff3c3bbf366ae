"""Tests for payload encoding, decoding and logging. All messages, including malformed ones, are synthetic."""

import json

import pytest

from chatdigest.functions.payloads import format_log_line, parse_message
from chatdigest.operators.ingest import updates_to_messages
from chatdigest.plans import sql
from chatdigest.plans.ingest import collect_messages_to_topic
from chatdigest.schemas import MESSAGE
from tests.support import (
    assert_results_equal,
    document,
    evaluate,
    make_df,
    message,
    post,
    sorted_rows,
    run_sql,
)


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = {
        '{"id_message":"7","text":"hi","id_chat":-1001}': {
            "text": "hi",
            "id_chat": -1001,
        },
        '{"id_message":3000000000,"text":"hi"}': {"text": "hi"},
        '{"id_message":1,"sender":"bob","Text":"hi"}': {"id_message": 1},
        '{"text":42,"chat":true,"extra":[1],"timestamp":17}': {
            "text": "42",
            "chat": "true",
            "timestamp": 17.0,
        },
        '{"sender":{"id_sender":"x","username":"ada"}}': {
            "sender": {"username": "ada", "id_sender": None}
        },
        "{}": {},
    }
    expected = [
        {**dict.fromkeys(MESSAGE.fieldNames()), **fields} for fields in cases.values()
    ]
    assert evaluate(spark, parse_message, list(cases)) == expected


def test_truncated_or_non_object_payload_parses_to_null(spark):
    full_payload = json.dumps(message())
    payloads = [
        *(full_payload[:end] for end in range(len(full_payload))),
        None,
        "not json",
        "null",
        "42",
        f"[{full_payload}]",
    ]
    assert evaluate(spark, parse_message, payloads) == [None] * len(payloads)


def test_parser_does_not_raise_on_malformed_bytes(spark):
    payloads = [
        b"\xff\xfe\x00",
        b"\x00\x00\x00{",
        b'{"text":"\xc3"}',
        b"[" * 5000,
        b'{"a":' * 5000,
        b"{" + b"9" * 5000,
    ]
    assert len(evaluate(spark, parse_message, payloads, "binary")) == len(payloads)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_published_messages_round_trip(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records = collect_messages_to_topic(spark, data_dir).toArrow()
    assert_results_equal(
        records.drop_columns("value"),
        run_sql(data_dir, f"SELECT {sql.MESSAGE_COLUMNS} FROM {sql.MESSAGES}"),
    )
    for row in records.to_pylist():
        fields = json.loads(row["value"])
        assert "\n" not in row["value"]
        assert list(fields) == MESSAGE.fieldNames()
        assert fields["text"] == row["text"]
        assert fields["sender"] is None or list(fields["sender"]) == [
            "username",
            "id_sender",
        ]


def test_chat_name_uses_title_and_falls_back_to_person_name(spark):
    chats = [
        {"title": "ops", "first_name": "Ada"},
        {"title": "", "first_name": "Ada"},
        {"first_name": "Ada", "last_name": "Byron"},
        {"last_name": "Byron"},
        {},
    ]
    updates_df = make_df(
        spark,
        "bot_updates",
        [{"message": post(n, chat=chat)} for n, chat in enumerate(chats)],
    )
    names = [
        name
        for _, name in sorted_rows(
            updates_to_messages(updates_df), "id_message", "chat"
        )
    ]
    assert names == ["ops", "", "Ada Byron", "Byron", None]


def test_log_line_renders_nulls_and_escapes_only_line_breaks(spark):
    row = document(
        3, text="a\r\nb\t\\", chat=None, sender={"username": None, "id_sender": 7}
    )
    assert make_df(spark, "message_index", [row]).select(format_log_line()).first()[
        0
    ] == (
        'id_message: 3, text: a\\r\\nb\t\\, sender: {"username":null,"id_sender":7}, chat: null, '
        "id_chat: -1001, timestamp: 2024-03-01T13:00:00.000+01, Summary: fixed"
    )
