"""Smoke tests for every CLI command, using a small synthetic dataset."""

import pytest

from chatdigest import cli
from chatdigest.operators.delivery import read_deliveries
from chatdigest.operators.maintenance import MergedIndex
from chatdigest.operators.rollup import DailyRollup
from chatdigest.sources.index import read_index
from tests.support import (
    NOON,
    document,
    message,
    post,
    sorted_rows,
    make_topic_record,
    write_dataset,
)


def make_accepting_connection():
    """Return a stub connection factory as a closure, so it is serialized to the workers by value."""
    return lambda: lambda reply, attempt: True


connect = make_accepting_connection()


@pytest.fixture
def run(spark, work):
    """Return a CLI runner that expands ``@`` to a directory of small input tables."""
    text = "Hello there. Build fixed."
    write_dataset(
        work,
        message_index=[
            document(1, text=text),
            document(2, NOON + 86400, id_message=1, text=text),
        ],
        topic_records=[
            make_topic_record(3, message(5)),
            make_topic_record(4, message(5)),
            make_topic_record(5, "not json"),
        ],
        chat_messages=[message(7)],
        bot_updates=[{"message": post(8, text)}, {"message": post(9, None)}],
        theme_labels=[{"doc_seq": 1, "theme": "release"}],
    )
    return lambda line: cli.main([arg.replace("@", f"{work}/") for arg in line.split()])


INDEX = "--index @message_index.parquet"
TOPIC = "--topic @topic_records.parquet"
MESSAGES = "@chat_messages.parquet"
RUN_ONCE_ARGS = "--checkpoint @checkpoint --once"
EXPECTED_ROW_COUNTS = {
    f"produce --updates @bot_updates.parquet --topic @out {RUN_ONCE_ARGS}": 1,
    f"collect --messages {MESSAGES} --topic @out {RUN_ONCE_ARGS} --files-per-batch 1": 1,
    f"archive-topic {TOPIC} --archive @out {RUN_ONCE_ARGS}": 3,
    f"summarize {TOPIC} --index @out --log @log --summarizer key-sentences {RUN_ONCE_ARGS}": 3,
    f"summarize-unique {TOPIC} --index @out {RUN_ONCE_ARGS}": 1,
    f"reply {INDEX} --outbox @out {RUN_ONCE_ARGS}": 2,
    f"catch-up {INDEX} --outbox @out": 2,
    f"backlog {INDEX} --receipts @send_receipts.parquet --outbox @out": 1,
    "dashboard --pattern @message_i* --start 2024-03-02 --output @out --stop-words @stop_words.parquet": 5,
    f"export {INDEX} --end 2024-03-02 --output @out": 1,
    f"backfill --messages {MESSAGES} --index @out --load first": 1,
    f"deduplicate {INDEX} --output @out": 1,
    f"compact {INDEX} --output @out": 2,
    f"split-monthly {INDEX} --output @out --load first": 2,
    f"validate {TOPIC} --output @out --load first": 3,
    f"expire {TOPIC} {INDEX} --output @out/topic --archive @out/archive --present 2024-03-02 --hours 1": 3,
    f"evaluate {INDEX} --summarizer key-sentences --output @out": 2,
    "erase --data @ --output @out": 15,
    "report --plan dashboard.group_activity --data @ --output @out": 1,
}


@pytest.mark.parametrize("line", EXPECTED_ROW_COUNTS, ids=lambda line: line.split()[0])
def test_command_writes_expected_row_count(spark, work, run, line):
    run(line)
    assert (
        spark.read.parquet(f"{work}/out", recursiveFileLookup=True).count()
        == EXPECTED_ROW_COUNTS[line]
    )


def test_bot_and_deliver_end_to_end(spark, work, run):
    run(
        f"bot --updates @bot_updates.parquet --topic @topic --index @index --outbox @outbox --zone Asia/Tokyo {RUN_ONCE_ARGS}"
    )
    run(
        "deliver --outbox @outbox --table @sent --sender tests.test_cli:connect --checkpoint @sending --once"
    )
    assert sorted_rows(read_index(spark, f"{work}/index"), "timestamp") == [
        ("2024-03-01T21:00:00.000+09",)
    ]
    assert sorted_rows(
        read_deliveries(spark, f"{work}/sent"), "reply_to_message_id", "status"
    ) == [(8, "sent")]


def test_bot_delivers_replies_when_sender_is_configured(spark, work, run):
    path_args = "--updates @bot_updates.parquet --topic @topic --index @index --outbox @outbox --deliveries @sent"
    run(
        f"bot {path_args} --send-with tests.test_cli:connect --retry-failed {RUN_ONCE_ARGS}"
    )
    assert sorted_rows(
        read_deliveries(spark, f"{work}/sent"), "reply_to_message_id", "status"
    ) == [(8, "sent")]


def test_summary_stream_supports_connector_and_console_sinks(spark, work, run, capsys):
    run(
        f"summarize {TOPIC} --index @out --connector json --connector-option ignoreNullFields=false {RUN_ONCE_ARGS}"
    )
    run(f"watch {TOPIC} --checkpoint @watched --once --show-rows 1 --whole-values")
    assert (
        spark.read.text(f"{work}/out").filter("""value LIKE '%"text":null%'""").count()
        == 1
    )
    assert capsys.readouterr().out.count("2024-03-01T13:00:00.000+01") == 1


def test_keep_snapshot_merge_and_rollup_materialize_tables(spark, work, run):
    run(f"keep --kind chats --sources {MESSAGES} --table @chats {RUN_ONCE_ARGS}")
    run("snapshot --kind chats --table @chats --output @plain")
    run(f"merge {INDEX} {TOPIC} --table @merged")
    run(f"roll-up {INDEX} {TOPIC} --table @rollup --checkpoint @rolled --once")
    assert sorted_rows(spark.read.parquet(f"{work}/plain")) == [
        (-1001, "ops", 1, NOON, NOON)
    ]
    assert sorted_rows(
        MergedIndex(spark, f"{work}/merged").documents.read(), "doc_seq"
    ) == [(2,), (4,)]
    assert sorted_rows(DailyRollup(spark, f"{work}/rollup").read(), "doc_count") == [
        (1,),
        (3,),
    ]


def test_saved_models_can_be_used_for_inference(spark, work, run):
    run(
        f"learn-themes {INDEX} --labels @theme_labels.parquet --train-before 2024-03-02 --saved-model @themes"
    )
    run(f"classify {INDEX} --saved-model @themes --output @themed")
    run(f"learn-sentences {INDEX} --train-before 2024-03-02 --saved-model @sentences")
    run(f"resummarize {INDEX} --output @new --summarizer sentences:@sentences")
    assert sorted_rows(spark.read.parquet(f"{work}/themed")) == [
        (1, "release"),
        (2, "release"),
    ]
    assert (
        sorted_rows(read_index(spark, f"{work}/new"), "summary")
        == [("Build fixed.",)] * 2
    )


def test_search_prints_matches(run, capsys):
    run(f"search {INDEX} --searches hello")
    assert capsys.readouterr().out.count("fixed") == 2


def test_search_can_use_term_table(run, capsys):
    run(f"index-terms {INDEX} --output @terms")
    run(f"search {INDEX} --term-table @terms --searches hello")
    assert capsys.readouterr().out.count("fixed") == 2


def test_compacts_streamed_index_in_place(spark, work, run, capsys):
    run(f"summarize {TOPIC} --index @out {RUN_ONCE_ARGS}")
    run("compact-in-place --index @out")
    assert "Compacted 1 loads" in capsys.readouterr().out
    assert sorted_rows(read_index(spark, f"{work}/out"), "doc_seq") == [
        (3,),
        (4,),
        (5,),
    ]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["summarize", "--topic", "t", "--index", "i"])
    assert "required: --checkpoint" in capsys.readouterr().err
