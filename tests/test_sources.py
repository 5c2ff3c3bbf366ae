"""Tests for table loads, indexes, the topic, the text log and scratch storage, using synthetic messages."""

import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from chatdigest.schemas import DOCUMENT
from chatdigest.sources import dataset, files, scratch, topic
from chatdigest.sources.index import (
    append_monthly,
    append_to_index,
    create_index,
    scan_indexes,
    read_index,
)
from chatdigest.sources.tables import append_load, read_table, stream_table
from chatdigest.sources.text_log import append_log, read_log
from chatdigest.streaming.runner import CATCH_UP, start_foreach_batch, await_queries
from tests.support import NOON, write_stream_input, document, make_df, sorted_rows


def test_append_load_is_idempotent(spark, work):
    assert append_load(spark.range(2), work, "first")
    assert not append_load(spark.range(9), work, "first")
    assert append_load(spark.range(1), work, "second")
    assert sorted_rows(read_table(spark, work, "id bigint")) == [(0,), (0,), (1,)]
    with pytest.raises(ValueError):
        append_load(spark.range(1), work, "../elsewhere")


def test_resumed_stream_reads_new_files_with_old_modification_times(spark, work):
    table_path, processed_rows = f"{work}/table", []

    def run_stream():
        writer = CATCH_UP.writer(
            CATCH_UP.table(spark, table_path, spark.range(0).schema),
            f"{work}/checkpoint",
        )
        await_queries(
            start_foreach_batch(
                writer, lambda batch_df, _: processed_rows.extend(sorted_rows(batch_df))
            )
        )

    append_load(spark.range(1), table_path, "recent")
    run_stream()
    append_load(spark.range(1, 3), table_path, "archive")
    for path in Path(table_path, "load=archive").iterdir():
        os.utime(path, (1, 1))
    run_stream()
    run_stream()
    assert processed_rows == [(0,), (1,), (2,)]


def test_stream_warns_when_max_file_age_is_set(spark, work, caplog):
    stream_table(spark, work, DOCUMENT)
    assert "will not be read" not in caplog.text
    stream_table(spark, work, DOCUMENT, max_file_age="30d")
    assert "over 30d before its newest will not be read" in caplog.text


def test_failed_write_is_invisible_to_readers_and_cleaned_up(spark, work):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        assert read_table(spark, work, "id bigint").count() == 0
        raise ConnectionError

    with pytest.raises(ConnectionError):
        files.write_once(spark, f"{work}/load=first", write_then_fail)
    assert os.listdir(work) == []


def test_new_index_is_empty_with_document_schema(spark, work):
    assert create_index(spark, f"{work}/new/index")
    assert not create_index(spark, f"{work}/new/index")
    assert spark.read.parquet(f"{work}/new/index").schema == DOCUMENT
    assert read_index(spark, f"{work}/new/index").count() == 0


def test_append_to_unpartitioned_index_preserves_existing_rows(spark, work):
    index_path = write_stream_input(f"{work}/an index", "message_index", [document(1)])
    assert not create_index(spark, index_path)
    append_to_index(make_df(spark, "message_index", []), index_path, "empty")
    assert sorted_rows(read_index(spark, index_path), "doc_seq") == [(1,)]
    append_to_index(
        make_df(spark, "message_index", [document(2, timestamp=None)]),
        index_path,
        "undated",
    )
    assert sorted_rows(read_index(spark, index_path), "doc_seq") == [(1,), (2,)]
    append_to_index(make_df(spark, "message_index", [document(3)]), index_path, "dated")
    assert sorted_rows(read_index(spark, index_path), "doc_seq", "month") == [
        (1, None),
        (2, None),
        (3, 202403),
    ]


def test_scan_indexes_matches_glob_against_full_index_name(spark, work):
    rows = [
        document(1),
        document(2, NOON - 12 * 3600 - 1),
        document(3, timestamp="soon"),
    ]
    for _ in range(2):
        append_monthly(make_df(spark, "message_index", rows), work, "first")

    def scan(pattern):
        return sorted_rows(
            scan_indexes(spark, f"{work}/{pattern}"), "doc_seq", "index_name"
        )

    assert scan("*") == [
        (1, "messages_2024_03"),
        (2, "messages_2024_02"),
        (3, "undated_messages"),
    ]
    assert scan("messages*") == scan("*")[:2]
    assert scan("messages") == scan("replies*") == []


def test_append_log_is_idempotent_and_preserves_existing_lines(spark, work):
    Path(work, "old.txt").write_text("an earlier line\n")
    for load_id in ("first", "first", "second"):
        append_log(
            make_df(spark, "message_index", [document(1, text="two\nlines")]),
            work,
            load_id,
        )
    lines = [line for (line,) in sorted_rows(read_log(spark, work))]
    assert lines[0] == "an earlier line"
    assert len(lines) == 3


def test_topic_offsets_are_contiguous_across_loads_and_writers(spark, work):
    def make_payloads(start, end):
        return spark.range(start, end, numPartitions=2).select(
            col("id").cast("string").cast("binary").alias("value")
        )

    first_writer = topic.TopicWriter(spark, work)
    first_writer.append(make_payloads(0, 4), "a")
    first_writer.append(make_payloads(0, 0), "b")
    first_writer.append(make_payloads(4, 6), "c")
    second_writer = topic.TopicWriter(spark, work)
    second_writer.append(make_payloads(4, 6), "c")
    second_writer.append(make_payloads(6, 9), "d")
    offsets, values = zip(
        *sorted_rows(topic.read_topic(spark, work), "record_offset", "value")
    )
    assert list(map(int, values)) == list(range(9))
    assert offsets == tuple(range(9))


def test_kafka_url_is_parsed_into_connector_options():
    url = "kafka://a:9092,b:9092/chat"
    server_options = {"kafka.bootstrap.servers": "a:9092,b:9092"}
    assert topic.kafka_options(url) == {
        **server_options,
        "subscribe": "chat",
        "startingOffsets": "earliest",
    }
    assert topic.kafka_options(url, writing=True) == {**server_options, "topic": "chat"}
    assert (
        topic.kafka_options(url, records_per_batch=500)["maxOffsetsPerTrigger"] == "500"
    )
    with pytest.raises(ValueError):
        topic.kafka_options("kafka://a:9092")


def test_kafka_rows_get_unique_offsets_in_partition_order(spark):
    columns = [
        "id div 2 AS offset",
        "int(id % 2) AS partition",
        "now() AS timestamp",
        "id AS value",
    ]
    kafka_df = spark.range(6).selectExpr(columns)
    offsets, values = zip(
        *sorted_rows(topic.from_kafka(kafka_df), "record_offset", "value")
    )
    assert len(set(offsets)) == 6
    assert values == tuple(range(6))


def test_read_stop_words_rejects_list_over_size_limit(spark, work):
    write_stream_input(
        work,
        "stop_words",
        [{"word": f"w{n}"} for n in range(dataset.MAX_STOP_WORDS + 1)],
    )
    with pytest.raises(ValueError):
        dataset.read_stop_words(spark, work)


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    before_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(2))
        assert scoped_df.count() == 2
    after_df = scratch.materialize(spark.range(3))
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert (before_df.count(), after_df.count()) == (1, 3)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_must_be_configured_on_cluster(master):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_shared_folder(session) == "hdfs:///shared"
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
