"""Tests for restarts, failures and late data in the bot's streaming jobs, using synthetic messages."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from chatdigest.functions.payloads import format_log_line
from chatdigest.operators.delivery import read_deliveries
from chatdigest.plans import summaries
from chatdigest.schemas import DOCUMENT, REPLY
from chatdigest.sources.index import read_index
from chatdigest.sources.tables import read_table
from chatdigest.sources.text_log import read_log
from chatdigest.sources.topic import read_topic
from chatdigest.streaming import jobs, sinks
from chatdigest.streaming.runner import (
    CONTINUOUS,
    Pace,
    start_foreach_batch,
    await_queries,
)
from tests.support import (
    NOON,
    write_stream_input,
    assert_results_equal,
    crash_after_load,
    document,
    message,
    post,
    sorted_rows,
    run_sql,
    make_topic_record,
    unreadable,
)


def publish(base_dir, *payloads, first=0):
    records = [
        make_topic_record(offset, payload)
        for offset, payload in enumerate(payloads, first)
    ]
    return write_stream_input(f"{base_dir}/topic", "topic_records", records)


def read_outbox(spark, outbox):
    return read_table(spark, outbox, REPLY)


def test_restart_reads_only_new_records_and_preserves_existing_index(spark, work):
    index_path = write_stream_input(f"{work}/index", "message_index", [document(-1)])

    def run_and_get_batch_sizes():
        query = jobs.summary_stream(
            spark,
            f"{work}/topic",
            index_path,
            f"{work}/checkpoint",
            pace=Pace(files_per_batch=1),
        )
        await_queries(query)
        return [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    publish(work, message(1), "not json")
    publish(work, message(1), message(2), first=2)
    assert run_and_get_batch_sizes() == [2, 2]
    publish(work, message(1), first=4)
    assert run_and_get_batch_sizes() == [1]
    assert run_and_get_batch_sizes() == []
    assert sorted_rows(read_index(spark, index_path), "doc_seq") == [
        (n,) for n in range(-1, 5)
    ]


@pytest.mark.parametrize(
    "job, table, rows, read",
    [
        (
            jobs.producer_stream,
            "bot_updates",
            [{"message": post(n)} for n in (1, 2)],
            read_topic,
        ),
        (jobs.collector_stream, "chat_messages", [message(1), message(1)], read_topic),
        (
            jobs.summary_stream,
            "topic_records",
            [make_topic_record(n, message(1)) for n in (1, 2)],
            read_index,
        ),
        (
            jobs.unique_summary_stream,
            "topic_records",
            [make_topic_record(n, message(n)) for n in (1, 2)],
            read_index,
        ),
        (
            jobs.reply_stream,
            "message_index",
            [document(1), document(2, NOON - 86400)],
            read_outbox,
        ),
    ],
    ids=["producer", "collector", "summary", "unique", "reply"],
)
def test_replaying_uncommitted_batch_does_not_duplicate_output(
    spark, work, job, table, rows, read
):
    paths = (
        write_stream_input(f"{work}/in", table, rows[:1]),
        f"{work}/out",
        f"{work}/checkpoint",
    )
    with crash_after_load():
        await_queries(job(spark, *paths))
    write_stream_input(f"{work}/in", table, rows[1:])
    await_queries(job(spark, *paths))
    output_ids = [row[0] for row in read(spark, f"{work}/out").collect()]
    assert len(output_ids) == len(set(output_ids)) == 2


def test_all_sinks_get_same_summary_after_failure_between_writes(spark, work, capsys):
    paths = (
        publish(work, message(1), message(2)),
        f"{work}/index",
        f"{work}/checkpoint",
    )
    with crash_after_load():
        jobs.resume_stream(
            spark,
            *paths,
            summarizer=lambda text: lit("first wording"),
            log=f"{work}/log",
        )
    assert read_log(spark, f"{work}/log").isEmpty()
    jobs.resume_stream(
        spark, *paths, summarizer=lambda text: lit("other wording"), log=f"{work}/log"
    )
    index_df = read_index(spark, f"{work}/index")
    assert sorted_rows(index_df, "summary") == [("first wording",)] * 2
    assert sorted_rows(read_log(spark, f"{work}/log")) == sorted_rows(
        index_df.select(format_log_line())
    )
    assert capsys.readouterr().out.count("first wording") == 2


def test_unique_stream_deduplicates_across_restarts_and_against_existing_index(
    spark, work
):
    index_path = write_stream_input(
        f"{work}/index", "message_index", [document(9, text="stored")]
    )
    paths = (f"{work}/topic", index_path, f"{work}/checkpoint")
    publish(
        work,
        message(1, "first"),
        message(1, "second"),
        message(None),
        message(9, "resent"),
    )
    await_queries(jobs.unique_summary_stream(spark, *paths))
    publish(
        work,
        message(1, "third", timestamp=NOON + 1e8),
        message(1, "other", id_chat=5, timestamp=None),
        first=4,
    )
    await_queries(jobs.unique_summary_stream(spark, *paths))
    assert [
        text
        for _, text in sorted_rows(read_index(spark, index_path), "doc_seq", "text")
    ] == ["stored", "first", "other"]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_deduplication_keeps_lowest_offset_when_files_arrive_out_of_order(
    spark, work, files_per_batch
):
    publish(work, message(1, "resent"), first=9)
    time.sleep(0.01)
    paths = (
        publish(work, message(1, "original"), first=1),
        f"{work}/index",
        f"{work}/checkpoint",
    )
    await_queries(
        jobs.unique_summary_stream(
            spark, *paths, pace=Pace(files_per_batch=files_per_batch)
        )
    )
    assert sorted_rows(jobs.read_unique_index(spark, paths[1]), "doc_seq", "text") == [
        (1, "original")
    ]


def test_unique_stream_uses_state_store_without_rescanning_index(spark, work):
    paths = (
        publish(work, message(1), message(2)),
        f"{work}/index",
        f"{work}/checkpoint",
    )
    await_queries(jobs.unique_summary_stream(spark, *paths))
    publish(work, message(2), message(3), first=2)
    with unreadable(Path(paths[1]).rglob("*.parquet")):
        query = jobs.unique_summary_stream(spark, *paths)
        await_queries(query)
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert sorted_rows(read_index(spark, paths[1]), "doc_seq", "id_message") == [
        (0, 1),
        (1, 2),
        (3, 3),
    ]


def test_single_file_batch_is_repartitioned_before_summarization(spark, work):
    paths = (
        publish(work, *map(message, range(9))),
        f"{work}/index",
        f"{work}/checkpoint",
    )
    partition_id = spark_partition_id().cast("string")
    jobs.resume_stream(
        spark, *paths, summarizer=lambda text: partition_id, pace=Pace(partitions=3)
    )
    assert set(sorted_rows(read_index(spark, paths[1]), "summary")) == {
        ("0",),
        ("1",),
        ("2",),
    }


def test_every_document_gets_reply_when_two_topics_share_existing_index(spark, work):
    index_path = write_stream_input(f"{work}/index", "message_index", [document(0)])
    for topic_id in (1, 2, 1):
        topic_path = publish(
            f"{work}/{topic_id}",
            message(topic_id),
            first=len(list(Path(work).glob(f"{topic_id}/topic/*"))),
        )
        jobs.resume_stream(
            spark, topic_path, index_path, f"{work}/{topic_id}/checkpoint"
        )
    await_queries(
        jobs.reply_stream(spark, index_path, f"{work}/outbox", f"{work}/replying")
    )
    await_queries(
        jobs.delivery_stream(
            spark,
            f"{work}/outbox",
            f"{work}/sent",
            f"{work}/sending",
            lambda: lambda *_: True,
        )
    )
    doc_seqs, reply_to_ids = zip(
        *sorted_rows(
            read_deliveries(spark, f"{work}/sent"), "doc_seq", "reply_to_message_id"
        )
    )
    assert reply_to_ids == (0, 1, 1, 2)
    assert len(set(doc_seqs)) == 4


def test_bot_replies_to_new_updates_when_running_continuously(spark, work):
    def wait_for_replies(expected_count):
        deadline = time.monotonic() + 120
        while (
            not Path(paths[3]).exists()
            or read_outbox(spark, paths[3]).count() < expected_count
        ):
            assert time.monotonic() < deadline and not bot_future.done()
            time.sleep(0.5)

    paths = [
        f"{work}/{name}"
        for name in ("updates", "topic", "index", "outbox", "checkpoint")
    ]
    write_stream_input(paths[0], "bot_updates", [{"message": post(1, "first")}])
    with ThreadPoolExecutor(1) as pool:
        bot_future = pool.submit(jobs.run_bot, spark, *paths, pace=CONTINUOUS)
        try:
            wait_for_replies(1)
            write_stream_input(
                paths[0],
                "bot_updates",
                [{"message": post(2, "late", seconds=NOON - 86400)}],
            )
            wait_for_replies(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    bot_future.result()
    assert sorted_rows(read_outbox(spark, paths[3]), "reply_to_message_id", "text") == [
        (1, "first"),
        (2, "late"),
    ]


def test_query_failure_stops_other_queries(spark, work):
    documents_df = CONTINUOUS.table(
        spark,
        write_stream_input(f"{work}/index", "message_index", [document(1)]),
        DOCUMENT,
    )
    healthy_query = sinks.connector_sink(
        documents_df, "noop", {}, f"{work}/healthy", CONTINUOUS
    )
    failing_query = start_foreach_batch(
        CONTINUOUS.writer(documents_df, f"{work}/failing"),
        lambda batch_df, load_id: 1 / 0,
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_console_prints_only_current_batch_and_counts_omitted_rows(spark, work, capsys):
    def capture_console_output(display_options):
        await_queries(
            jobs.console_stream(
                spark, f"{work}/topic", f"{work}/checkpoint", display=display_options
            )
        )
        return capsys.readouterr().out

    text = "longer than the twenty characters shown"
    publish(work, message(1, text), message(2, ""), "not json")
    first_output = capture_console_output(sinks.Display(rows=1))
    publish(work, message(3, text.upper()), first=3)
    second_output = capture_console_output(sinks.Display(cut=False))
    assert (
        ": 3 rows" in first_output
        and text[:17] in first_output
        and text not in first_output
        and "No text" not in first_output
    )
    assert text.upper() in second_output and text[:17] not in second_output
    assert sorted_rows(sinks.read_console_totals(spark, f"{work}/checkpoint")) == [
        (4, 2, 1, 78, 92)
    ]


def test_main_job_resumes_with_connector_sink_and_fails_on_unknown_connector(
    spark, work
):
    paths = (f"{work}/topic", f"{work}/documents", f"{work}/checkpoint")
    for offset, payload in enumerate([message(1, 'a "quoted"\nline'), "not json"]):
        publish(work, payload, first=offset)
        jobs.resume_stream(
            spark,
            *paths,
            connector="json",
            connector_options={"ignoreNullFields": "false"},
        )
    valid_doc, malformed_doc = (
        json.loads(line) for (line,) in sorted_rows(spark.read.text(paths[1]))
    )
    derived_fields = {
        "timestamp": "2024-03-01T13:00:00.000+01",
        "Summary": 'a "quoted" line',
    }
    assert (
        valid_doc
        == message(1, 'a "quoted"\nline', text_length=15, summary_length=15)
        | derived_fields
    )
    assert malformed_doc == dict.fromkeys(valid_doc) | {
        "Summary": "No text",
        "summary_length": 7,
    }
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        jobs.resume_stream(spark, *paths, connector="made.up.connector")


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_connector_round_trip_matches_indexed_documents(spark, request, data):
    data_dir = request.getfixturevalue(data)
    stored_df = summaries.connector_index_stream(spark, data_dir)
    assert_results_equal(
        stored_df.drop("document"), run_sql(data_dir, summaries.INDEXED_TOPIC_SQL)
    )
