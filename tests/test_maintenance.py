"""Tests for the output and idempotency of batch write jobs.

The messages and malformed payloads are synthetic.
"""

from datetime import date

import pytest
from pyspark.sql.functions import upper

from chatdigest.operators import audits, maintenance
from chatdigest.operators.rollup import DailyRollup
from chatdigest.schemas import DOCUMENT, MESSAGE
from chatdigest.sources.index import read_index
from chatdigest.sources.tables import read_table
from chatdigest.streaming.jobs import rollup_stream
from chatdigest.streaming.runner import await_queries
from tests.support import (
    write_stream_input,
    assert_results_equal,
    document,
    make_df,
    message,
    sorted_rows,
    make_topic_record,
)


def test_backfill_is_idempotent_and_later_backfills_get_higher_doc_seq(spark, work):
    index_path = f"{work}/index"
    assert maintenance.backfill(
        make_df(spark, "chat_messages", [message(1), message(1)]), index_path
    )
    assert not maintenance.backfill(
        make_df(spark, "chat_messages", [message(1), message(1)]), index_path
    )
    assert maintenance.backfill(
        make_df(spark, "chat_messages", [message(2)]), index_path, "more", upper, "UTC"
    )
    rows = sorted_rows(
        read_index(spark, index_path), "doc_seq", "id_message", "summary", "timestamp"
    )
    assert rows[0][0] < rows[1][0] < rows[2][0] < 0
    assert [row[1:] for row in rows] == [
        *[(1, "Build fixed", "2024-03-01T13:00:00.000+01")] * 2,
        (2, "BUILD FIXED", "2024-03-01T12:00:00.000Z"),
    ]


def test_compaction_keeps_every_document_in_fewer_files(spark, work):
    for n in range(3):
        write_stream_input(
            f"{work}/old",
            "message_index",
            [document(n, id_message=1), document(9 - n, timestamp=None)],
        )
    compacted_df = maintenance.write_compacted(
        read_index(spark, f"{work}/old"), f"{work}/new"
    )
    assert_results_equal(
        read_index(spark, f"{work}/new").drop("month"),
        read_index(spark, f"{work}/old").drop("month"),
    )
    assert len(compacted_df.inputFiles()) == 2


def test_deduplication_keeps_entire_latest_row_and_all_null_key_rows(spark, work):
    rows = [
        document(1),
        document(2, id_message=1, text=None),
        *(document(n, id_message=None) for n in (3, 4)),
    ]
    deduplicated_df = maintenance.write_deduplicated(
        make_df(spark, "message_index", rows), f"{work}/clean"
    )
    assert sorted_rows(deduplicated_df, "doc_seq", "copies") == [(2, 2), (3, 1), (4, 1)]
    rerun_df = maintenance.deduplicate(read_index(spark, f"{work}/clean"))
    assert_results_equal(
        rerun_df.drop("copies"), make_df(spark, "message_index", rows[1:])
    )


def test_resummarize_changes_only_summaries_and_does_not_overwrite_existing_index(
    spark, work
):
    rows = [
        document(1),
        document(2, summary="BUILD FIXED"),
        document(3, text="", summary=None),
    ]
    original_df = make_df(spark, "message_index", rows)
    updated_df = maintenance.write_resummarized(original_df, f"{work}/new", upper)
    assert sorted_rows(
        updated_df, "doc_seq", "summary", "summary_length", "changed"
    ) == [
        (1, "BUILD FIXED", 11, True),
        (2, "BUILD FIXED", 11, False),
        (3, "No text", 7, True),
    ]
    assert_results_equal(
        updated_df.drop("summary", "summary_length", "changed"),
        original_df.drop("summary", "summary_length"),
    )
    assert (
        maintenance.resummarize(read_index(spark, f"{work}/new"), upper)
        .filter("changed")
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        maintenance.write_resummarized(original_df, f"{work}/new")


def test_merge_upserts_entire_rows_and_stores_null_key_rows_separately(spark, work):
    merged_index = maintenance.MergedIndex(spark, work)
    merged_index.seed(
        make_df(
            spark,
            "message_index",
            [document(1), document(2), document(3, id_chat=None)],
        )
    )
    payloads = [message(2, "old"), message(2, None), message(4, "new"), "not json"]
    records_df = make_df(
        spark,
        "topic_records",
        [make_topic_record(10 + n, payload) for n, payload in enumerate(payloads)],
    )
    changes = sorted_rows(
        merged_index.changes_since(merged_index.merge(records_df)),
        "id_message",
        "action",
        "text",
    )
    assert changes == [
        (1, "kept", "Build fixed"),
        (2, "updated", None),
        (4, "inserted", "new"),
    ]
    keyless_df = read_table(spark, merged_index.keyless_path, DOCUMENT)
    assert sorted_rows(keyless_df, "doc_seq", "summary") == [
        (3, "fixed"),
        (13, "No text"),
    ]
    snapshot_df = merged_index.documents.read()
    merged_index.merge(records_df)
    assert_results_equal(merged_index.documents.read(), snapshot_df)
    assert read_table(spark, merged_index.keyless_path, DOCUMENT).count() == 2
    merged_index.merge(records_df.filter("record_offset > 10"))
    assert_results_equal(merged_index.documents.read(), snapshot_df)


def test_merge_is_skipped_only_for_identical_offsets_and_payloads(spark, work):
    merged_index = maintenance.MergedIndex(spark, work)
    for offsets, text in [
        ((1, 2, 9), "first"),
        ((1, 5, 9), "first"),
        ((1, 5, 9), "repaired"),
    ]:
        merged_index.merge(
            make_df(
                spark,
                "topic_records",
                [make_topic_record(n, message(n, text)) for n in offsets],
            )
        )
    texts = sorted_rows(merged_index.documents.read(), "id_message", "text")
    assert texts == [(1, "repaired"), (2, "first"), (5, "repaired"), (9, "repaired")]


def test_rollup_counts_each_record_once_with_out_of_order_offsets(spark, work):
    rollup = DailyRollup(spark, f"{work}/rollup")
    for offsets in ([6, 2], [1], []):
        rollup.seed(
            make_df(
                spark,
                "message_index",
                [document(1), document(2, text=None, summary_length=1)],
            )
        )
        topic_path = write_stream_input(
            f"{work}/topic",
            "topic_records",
            [make_topic_record(n, message(n, "x" * n)) for n in offsets],
        )
        await_queries(rollup_stream(spark, topic_path, rollup, f"{work}/checkpoint"))
    assert sorted_rows(rollup.read()) == [
        (date(2024, 3, 1), "ops", 5, (11 + 1 + 2 + 6) / 4, (5 + 1 + 1 + 2 + 6) / 5)
    ]


def test_validation_parses_valid_records_and_quarantines_invalid_payloads_unchanged(
    spark, work
):
    malformed_record = {**make_topic_record(2, ""), "value": b"\xff\x00{"}
    records_df = make_df(
        spark,
        "topic_records",
        [
            make_topic_record(1, message()),
            malformed_record,
            make_topic_record(3, "{ }"),
        ],
    )
    for _ in range(2):
        audits.validate_topic(records_df, work)
    valid_df, quarantine_df = audits.read_validated(spark, work)
    assert_results_equal(
        valid_df.select(MESSAGE.fieldNames()),
        make_df(spark, "chat_messages", [message()]),
    )
    assert sorted_rows(quarantine_df) == [
        (2, "unreadable", 3, b"\xff\x00{"),
        (3, "no_key", 3, b"{ }"),
    ]
