"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.functions.times import DEFAULT_ZONE
from chatdigest.models.classification import classify_themes
from chatdigest.models.evaluation import evaluate_summarizer
from chatdigest.models.loaders import get_summarizer
from chatdigest.models.sentences import SentenceModel, learn_sentence_summaries
from chatdigest.models.themes import ThemeModel
from chatdigest.operators import audits, maintenance, panels, replies, retention
from chatdigest.operators.rollup import DailyRollup
from chatdigest.operators.search import (
    search_messages,
    search_term_table,
    write_term_postings,
)
from chatdigest.schemas import MESSAGE, RECEIPT, THEME_LABEL
from chatdigest.session import get_session
from chatdigest.sources.dataset import Dataset, read_stop_words
from chatdigest.sources.index import append_monthly, compact_loads, read_index
from chatdigest.sources.tables import read_table
from chatdigest.sources.topic import read_topic
from chatdigest.streaming import jobs, live
from chatdigest.streaming.runner import Pace, await_queries
from chatdigest.streaming.sinks import Display, read_console_totals

_LIVE_TABLES = {
    "messages": live.CurrentMessages,
    "chats": live.ChatDirectory,
    "activity": live.SlidingActivity,
    "top-chats": live.GroupActivityPanel,
    "daily-terms": live.DailyTerms,
    "conversations": live.Conversations,
    "reply-matches": live.ReplyMatches,
}

# Each command's options are derived from its function's parameter names. Options without a default are required.
_OPTIONS = {
    "updates": {"help": "table of raw updates"},
    "messages": {"help": "table of message records"},
    "topic": {"help": "kafka://host:port/name, or a table of topic records"},
    "archive": {"help": "table of topic records"},
    "index": {"help": "message index"},
    "pattern": {"help": "path of the indexes to read, such as '/data/messages*'"},
    "outbox": {"help": "table of replies"},
    "receipts": {"help": "table of send receipts"},
    "labels": {"help": "table of theme labels"},
    "table": {"help": "table that the job keeps"},
    "output": {"help": "folder to write to; nothing in it is ever replaced"},
    "checkpoint": {"help": "folder in which the job keeps its progress"},
    "data": {"help": "folder with the input tables as <name>.parquet"},
    "plan": {
        "help": "module and function in chatdigest.plans, such as dashboard.word_cloud"
    },
    "sender": {
        "help": "package.module:function that connects to the chat service and returns a sender"
    },
    "send_with": {
        "help": "also send the replies, through this package.module:function",
        "default": None,
    },
    "deliveries": {
        "help": "table in which to record what came of each sent reply",
        "default": None,
    },
    "retry_failed": {
        "help": "first try the failed replies again",
        "action": "store_true",
        "default": False,
    },
    "connector": {
        "help": "write to an outside index through this Spark connector",
        "default": None,
    },
    "connector_option": {
        "help": "key=value for the connector; can be repeated",
        "action": "append",
        "default": [],
    },
    "present": {
        "help": "ISO 8601 time from which to look back (default: that of the newest record)",
        "default": None,
    },
    "hours": {
        "help": "how long records are kept (default: %(default)s)",
        "type": float,
        "default": 168,
    },
    "saved_model": {"help": "folder of the learned model"},
    "train_before": {
        "help": "learn from the documents before this ISO 8601 time, and test on the rest"
    },
    "kind": {"help": "which live table it is", "choices": list(_LIVE_TABLES)},
    "sources": {
        "help": "its input; for reply-matches the index and then the receipts",
        "nargs": "+",
    },
    "searches": {"help": "what to search for", "nargs": "+"},
    "term_table": {
        "help": "search this table from index-terms, and read no text",
        "default": None,
    },
    "log": {
        "help": "also append to this text log, and print each batch",
        "default": None,
    },
    "start": {"help": "first instant, in ISO 8601", "default": None},
    "end": {"help": "last instant, in ISO 8601", "default": None},
    "load": {"help": "name of this load; a name that was loaded before is skipped"},
    "zone": {
        "help": "time zone of local times (default: %(default)s)",
        "default": DEFAULT_ZONE,
    },
    "stop_words": {
        "help": "table of stop words (default: the English list)",
        "default": None,
    },
    "summarizer": {
        "help": "lead (default), key-sentences, sentences:<saved model>, or a pretrained model's name or path",
        "default": "lead",
    },
}

_COMMANDS: list[Callable] = []


def _command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


@_command
def produce(spark, updates, topic, checkpoint, pace):
    """Extract text messages from raw updates and publish them to the topic."""
    await_queries(jobs.producer_stream(spark, updates, topic, checkpoint, pace))


@_command
def collect(spark, messages, topic, checkpoint, pace):
    """Publish posted message records to the topic."""
    await_queries(jobs.collector_stream(spark, messages, topic, checkpoint, pace))


@_command
def archive_topic(spark, topic, archive, checkpoint, pace):
    """Copy the topic's records to a table."""
    await_queries(jobs.archive_stream(spark, topic, archive, checkpoint, pace))


@_command
def summarize(
    spark,
    topic,
    index,
    checkpoint,
    summarizer,
    zone,
    log,
    connector,
    connector_option,
    display,
    pace,
):
    """Summarise and index every topic record."""
    sink_args = {
        "connector": connector,
        "connector_options": dict(pair.split("=", 1) for pair in connector_option),
    }
    await_queries(
        jobs.summary_stream(
            spark,
            topic,
            index,
            checkpoint,
            summarizer,
            zone,
            log,
            pace,
            display,
            **sink_args,
        )
    )


@_command
def watch(spark, topic, checkpoint, summarizer, zone, display, pace):
    """Print summarised topic records without storing them, then print the totals."""
    await_queries(
        jobs.console_stream(spark, topic, checkpoint, summarizer, zone, pace, display)
    )
    read_console_totals(spark, checkpoint).show()


@_command
def summarize_unique(spark, topic, index, checkpoint, summarizer, zone, pace):
    """Deduplicate, summarise and index the topic's messages."""
    await_queries(
        jobs.unique_summary_stream(
            spark, topic, index, checkpoint, summarizer, zone, pace
        )
    )


@_command
def reply(spark, index, outbox, checkpoint, pace):
    """Append a reply to the outbox for each new document."""
    await_queries(jobs.reply_stream(spark, index, outbox, checkpoint, pace))


@_command
def bot(
    spark,
    updates,
    topic,
    index,
    outbox,
    checkpoint,
    summarizer,
    zone,
    send_with,
    deliveries,
    retry_failed,
    pace,
):
    """Run the produce, summarize and reply jobs together, plus deliver if a sender is given."""
    delivery_args = {
        "connect": send_with and resolve_name(send_with),
        "deliveries": deliveries,
        "retry_failed": retry_failed,
    }
    jobs.run_bot(
        spark,
        updates,
        topic,
        index,
        outbox,
        checkpoint,
        summarizer,
        zone,
        pace,
        **delivery_args,
    )


@_command
def keep(spark, kind, sources, table, checkpoint, summarizer, zone, stop_words, pace):
    """Run the streaming job that maintains a live table."""
    start_stream = _LIVE_TABLES[kind](spark, table).start
    available_args = {
        "summarizer": summarizer,
        "zone": zone,
        "stop_words": stop_words,
        "pace": pace,
    }
    supported_args = {
        name: value
        for name, value in available_args.items()
        if name in inspect.signature(start_stream).parameters
    }
    await_queries(start_stream(*sources, checkpoint, **supported_args))


@_command
def snapshot(spark, kind, table, output):
    """Write a live table's current rows as plain Parquet, for other tools to read."""
    _LIVE_TABLES[kind](spark, table).read().write.parquet(output)


@_command
def catch_up(spark, index, outbox):
    """Resume from the outbox's saved cursor and append replies in pages, oldest first."""
    replies.catch_up(read_index(spark, index), outbox)


@_command
def backlog(spark, index, receipts, outbox):
    """Append a reply to the outbox for each message that has no receipt confirming a reply."""
    backlog_df = replies.reply_backlog(
        read_index(spark, index), read_table(spark, receipts, RECEIPT)
    )
    replies.append_to_outbox(backlog_df, outbox)


@_command
def deliver(spark, outbox, table, checkpoint, sender, retry_failed, pace):
    """Send the outbox's replies to the chat service and record their delivery status in a table."""
    await_queries(
        jobs.delivery_stream(
            spark, outbox, table, checkpoint, resolve_name(sender), pace, retry_failed
        )
    )


@_command
def dashboard(spark, pattern, start, end, output, stop_words):
    """Write one table per dashboard panel."""
    panels.write_dashboard(spark, pattern, start, end, output, stop_words)


@_command
def index_terms(spark, index, output, stop_words):
    """Write a term postings table so that searches don't need to scan document text."""
    write_term_postings(read_index(spark, index), output, stop_words)


@_command
def search(spark, index, searches, term_table, stop_words):
    """Print the top matches for each search query."""
    if term_table:
        results_df = search_term_table(
            read_index(spark, index), term_table, searches, stop_words=stop_words
        )
    else:
        results_df = search_messages(
            read_index(spark, index), searches, stop_words=stop_words
        )
    results_df.orderBy("search", "rank").show(10 * len(searches), truncate=False)


@_command
def export(spark, index, start, end, output):
    """Export the documents in a time range."""
    maintenance.export_time_range(read_index(spark, index), start, end, output)


@_command
def backfill(spark, messages, index, load, summarizer, zone):
    """Summarise and index stored messages in batch."""
    maintenance.backfill(
        read_table(spark, messages, MESSAGE), index, load, summarizer, zone
    )


@_command
def deduplicate(spark, index, output):
    """Write a new index with one document per message."""
    maintenance.write_deduplicated(read_index(spark, index), output)


@_command
def compact(spark, index, output):
    """Write a copy of an index compacted into a few large files, sorted by time."""
    maintenance.write_compacted(read_index(spark, index), output)


@_command
def compact_in_place(spark, index):
    """Compact an active index's new loads into large files without stopping its jobs."""
    print(f"Compacted {compact_loads(spark, index)} loads")


@_command
def resummarize(spark, index, output, summarizer):
    """Write a new index with all summaries regenerated."""
    maintenance.write_resummarized(read_index(spark, index), output, summarizer)


@_command
def split_monthly(spark, index, output, load):
    """Append an index's documents to one index per month."""
    append_monthly(read_index(spark, index), output, load)


@_command
def merge(spark, index, topic, table, summarizer, zone):
    """Upsert topic records by message key into a table seeded from the index."""
    merged_index = maintenance.MergedIndex(spark, table)
    merged_index.seed(read_index(spark, index))
    merged_index.merge(read_topic(spark, topic), summarizer=summarizer, zone=zone)


@_command
def roll_up(spark, index, topic, table, checkpoint, summarizer, zone, pace):
    """Aggregate new topic records into a daily rollup seeded from the index."""
    rollup = DailyRollup(spark, table, zone)
    rollup.seed(read_index(spark, index))
    await_queries(
        jobs.rollup_stream(spark, topic, rollup, checkpoint, summarizer, pace)
    )


@_command
def validate(spark, topic, output, load):
    """Split the topic into accepted messages and quarantined records."""
    audits.validate_topic(read_topic(spark, topic), output, load)


@_command
def expire(spark, topic, index, output, archive, present, hours):
    """Write a new topic without expired records, archiving expired records that are missing from the index."""
    records_df = read_topic(spark, topic)
    present = present or retention.get_last_append_time(records_df)
    retention.expire_records(
        records_df,
        read_index(spark, index),
        output,
        archive,
        present,
        timedelta(hours=hours),
    )


@_command
def erase(spark, data, output):
    """Copy all stores, excluding chats that have removed the bot, and write an erasure report."""
    dataset = Dataset(spark, data)
    purged_dataset = retention.erase_chats(
        dataset, retention.find_removed_chats(dataset.receipts()), output
    )
    retention.erasure_report(dataset, purged_dataset).write.parquet(
        purged_dataset.path("erasure_report")
    )


@_command
def evaluate(spark, index, summarizer, output):
    """Write a summariser's ROUGE scores against the stored summaries, and log their means."""
    evaluate_summarizer(read_index(spark, index), summarizer).documents.write.parquet(
        output
    )


@_command
def learn_themes(spark, index, labels, train_before, saved_model, stop_words):
    """Train a theme classifier on labelled documents, log its accuracy and save the model."""
    labels_df = read_table(spark, labels, THEME_LABEL)
    classify_themes(
        read_index(spark, index), labels_df, train_before, stop_words
    ).model.save(spark, saved_model)


@_command
def classify(spark, index, saved_model, output, stop_words):
    """Predict each document's theme with a saved model and write the predictions."""
    predictions_df = ThemeModel.load(spark, saved_model).classify(
        read_index(spark, index), stop_words
    )
    predictions_df.select("doc_seq", "theme").write.parquet(output)


@_command
def learn_sentences(spark, index, train_before, saved_model, stop_words):
    """Train a sentence summariser on stored summaries, log its overlap score and save the model."""
    learn_sentence_summaries(
        read_index(spark, index), train_before, stop_words
    ).model.save(spark, saved_model)


@_command
def report(spark, plan, data, output):
    """Run a plan on a directory of input tables and write its result."""
    resolve_name(f"chatdigest.plans.{plan}")(spark, data).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatdigest").setLevel(logging.INFO)
    spark = get_session()
    if "once" in options:
        trigger_keys = (
            "files_per_batch",
            "records_per_batch",
            "interval",
            "partitions",
        )
        options["pace"] = Pace(
            continuous=not options.pop("once"),
            **{name: options.pop(name) for name in trigger_keys},
        )
    if "show_rows" in options:
        options["display"] = Display(
            options.pop("show_rows"), cut=not options.pop("whole_values")
        )
    if "summarizer" in options:
        options["summarizer"] = _load_summarizer(spark, options["summarizer"])
    if "stop_words" in options:
        options["stop_words"] = _load_stop_words(spark, options["stop_words"])
    options.pop("command")(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chatdigest", description="Summarise, index, answer and analyse chats."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name in list(inspect.signature(command).parameters)[1:]:
        if name == "pace":
            parser.add_argument(
                "--once",
                action="store_true",
                help="stop after catching up with the input",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="most input files in one micro-batch",
            )
            parser.add_argument(
                "--interval", help="time between micro-batches, such as '1 minute'"
            )
            parser.add_argument(
                "--records-per-batch",
                type=int,
                help="most Kafka records in one micro-batch",
            )
            parser.add_argument(
                "--partitions",
                type=int,
                help="tasks to share each micro-batch among, for slow models",
            )
        elif name == "display":
            parser.add_argument(
                "--show-rows",
                type=int,
                default=Display.rows,
                help="rows to print of each batch",
            )
            parser.add_argument(
                "--whole-values",
                action="store_true",
                help="don't cut long values when printing",
            )
        else:
            option = _OPTIONS[name]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required="default" not in option,
                **option,
            )


def _load_summarizer(spark: SparkSession, name: str) -> Summarizer:
    if name == "lead":
        return lead_summary
    if name.startswith("sentences:"):
        return SentenceModel.load(spark, name.removeprefix("sentences:")).summarize
    return get_summarizer(spark, name)


def _load_stop_words(spark: SparkSession, path: str | None) -> StopWords:
    return read_stop_words(spark, path) if path else ENGLISH_STOP_WORDS
