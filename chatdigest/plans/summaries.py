"""Streaming and batch jobs that summarise and index messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from chatdigest.functions.payloads import format_log_line
from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.operators import enrich, maintenance, quality
from chatdigest.operators.documents import with_event_time
from chatdigest.operators.ingest import flatten_sender
from chatdigest.plans import sql
from chatdigest.schemas import DOCUMENT, MESSAGE, MESSAGE_KEY
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.index import read_index
from chatdigest.sources.scratch import create_workspace
from chatdigest.sources.text_log import append_log, read_log
from chatdigest.streaming import jobs
from chatdigest.streaming.runner import CATCH_UP, Pace, await_queries
from chatdigest.streaming.sinks import Display, read_console_totals


def summary_stream(
    spark: SparkSession,
    data_dir: str,
    summarizer: Summarizer = lead_summary,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Run the summary stream over the whole topic and return the resulting index.

    Every record, including duplicate and malformed ones, becomes one document with a summary, text and
    summary lengths, and a Europe/Rome timestamp.
    """
    workdir = create_workspace(spark)
    topic = Dataset(spark, data_dir).path("topic_records")
    await_queries(
        jobs.summary_stream(
            spark,
            topic,
            f"{workdir}/index",
            f"{workdir}/checkpoint",
            summarizer,
            pace=pace,
        )
    )
    return flatten_sender(
        read_index(spark, f"{workdir}/index")
        .select(DOCUMENT.fieldNames())
        .drop("doc_seq")
    )


INDEXED_TOPIC_SQL = f"""
SELECT {sql.MESSAGE_COLUMNS}, summary, text_length, summary_length FROM {sql.enriched(sql.DECODED)}"""


def summary_stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary stream with index, console and text log sinks, and return both stored outputs as log lines.

    The ``sink`` column identifies where each line was read from. The shared format makes it possible to
    check that both sinks hold the same documents.
    """
    workdir = create_workspace(spark)
    topic = Dataset(spark, data_dir).path("topic_records")
    await_queries(
        jobs.summary_stream(
            spark,
            topic,
            f"{workdir}/index",
            f"{workdir}/checkpoint",
            log=f"{workdir}/log",
        )
    )
    lines = read_index(spark, f"{workdir}/index").select(
        lit("index").alias("sink"), format_log_line().alias("line")
    )
    return lines.unionByName(
        read_log(spark, f"{workdir}/log").withColumn("sink", lit("log"))
    )


SINK_LINES_SQL = f"""
SELECT unnest(['index', 'log']) AS sink, {sql.LOG_LINE} AS line FROM {sql.enriched(sql.DECODED)}"""


def connector_index_stream(
    spark: SparkSession, data_dir: str, summarizer: Summarizer = lead_summary
) -> DataFrame:
    """Run the summary stream with Spark's JSON connector as a stand-in for an external search index.

    Returns each raw JSON ``document`` along with its parsed fields.
    """
    workdir = create_workspace(spark)
    data = Dataset(spark, data_dir)
    paths = data.path("topic_records"), f"{workdir}/documents", f"{workdir}/checkpoint"
    options = {"ignoreNullFields": "false"}
    await_queries(
        jobs.summary_stream(
            spark, *paths, summarizer, connector="json", connector_options=options
        )
    )
    lines = spark.read.text(f"{workdir}/documents", lineSep="\n").toDF("document")
    schema = enrich.to_search_documents(spark.range(0).to(DOCUMENT)).schema
    parsed = lines.select(inline(array(from_json("document", schema))), "document")
    return flatten_sender(parsed.withColumnRenamed("Summary", "summary"))


def console_sink(
    spark: SparkSession, data_dir: str, display: Display = Display()
) -> DataFrame:
    """Run the summary stream to the console without storing documents, and return one row of totals.

    The totals cover all input to the sink, including rows and characters truncated from the display.
    """
    checkpoint = create_workspace(spark)
    await_queries(
        jobs.console_stream(
            spark,
            Dataset(spark, data_dir).path("topic_records"),
            checkpoint,
            display=display,
        )
    )
    return read_console_totals(spark, checkpoint)


CONSOLE_TOTALS_SQL = f"""
SELECT count(*) AS records, count(*) - count(nullif(text, '')) AS no_text, count(*) - count("timestamp") AS undated,
       coalesce(sum(text_length), 0)::BIGINT AS text_chars, coalesce(sum(summary_length), 0)::BIGINT AS summary_chars
FROM {sql.enriched(sql.DECODED)}"""


def stream_unique_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary stream with deduplication, so a redelivered message isn't summarised or answered again.

    Returns one document per message, from the record with the lowest offset. Records without a message
    key are dropped.
    """
    workdir = create_workspace(spark)
    topic = Dataset(spark, data_dir).path("topic_records")
    await_queries(
        jobs.unique_summary_stream(
            spark, topic, f"{workdir}/index", f"{workdir}/checkpoint"
        )
    )
    offset = col("doc_seq").alias("record_offset")
    return jobs.read_unique_index(spark, f"{workdir}/index").select(
        *MESSAGE_KEY, offset, "text", "timestamp", "summary"
    )


FIRST_RECORDS_SQL = f"""
SELECT id_chat, id_message, record_offset, text, "timestamp", summary
FROM {sql.enriched(sql.deduplicate_messages(sql.DECODED, "record_offset"))}"""


def summarize_messages(
    spark: SparkSession, data_dir: str, summarizer: Summarizer = lead_summary
) -> DataFrame:
    """Summarise the stored messages in batch, returning one row per input row.

    Use :func:`chatdigest.models.inference.model_summarizer` to wrap any model as a summariser.
    """
    return enrich.summarize(
        Dataset(spark, data_dir).messages().select(*MESSAGE_KEY, "text"),
        "text",
        summarizer,
    )


MESSAGE_SUMMARIES_SQL = f"SELECT id_chat, id_message, text, {sql.summary('text')} AS summary FROM chat_messages"


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model prompt for each non-empty message and the number of words lost to truncation.

    Each word counts as one token, and the prompt prefix uses one token of the 512-token limit.
    """
    return enrich.summary_prompts(Dataset(spark, data_dir).messages())


SUMMARY_PROMPTS_SQL = f"""
SELECT id_chat, id_message, 'summarize: ' || coalesce(array_to_string(w[1:511], ' '), '') AS prompt,
       (1 + len(w[1:511]))::INT AS tokens, len(w[512:])::INT AS dropped_words
FROM (SELECT *, {sql.words("text")} AS w FROM chat_messages WHERE text <> '')"""


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill messages that were never published to the topic, and return the index.

    The documents have the same format as the summary stream's, so both jobs can share an index.
    """
    index_path = f"{create_workspace(spark)}/index"
    maintenance.backfill(Dataset(spark, data_dir).messages(), index_path)
    derived_cols = ["event_ms", "summary", "text_length", "summary_length"]
    return flatten_sender(
        with_event_time(read_index(spark, index_path)).select(
            *MESSAGE.fieldNames(), *derived_cols
        )
    )


ENRICHED_MESSAGES_SQL = f"""
SELECT {sql.MESSAGE_COLUMNS}, event_ms, summary, text_length, summary_length FROM {sql.enriched(sql.MESSAGES)}"""


def text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index to a human-readable, greppable text log and return the log lines.

    Line breaks inside a message are escaped, so each document takes exactly one line.
    """
    log_path = create_workspace(spark)
    append_log(Dataset(spark, data_dir).index(), log_path, "index")
    return read_log(spark, log_path)


LOG_LINES_SQL = f"SELECT {sql.LOG_LINE} AS line FROM {sql.DOCUMENTS}"


def summary_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary compression ratio per chat and text length bucket.

    A ``ratio`` near or above 1, typical for short texts, means the summaries are about as long as the
    original messages or longer.
    """
    return quality.summary_compression(Dataset(spark, data_dir).index())


SUMMARY_COMPRESSION_SQL = """
SELECT id_chat, CASE WHEN text_length < 100 THEN 'short' WHEN text_length < 1000 THEN 'medium'
                     ELSE 'long' END AS band,
       count(*) AS doc_count, sum(text_length)::BIGINT AS text_chars, sum(summary_length)::BIGINT AS summary_chars,
       summary_chars / text_chars AS ratio, count(*) FILTER (summary_length > text_length) AS longer_summaries
FROM message_index WHERE id_chat IS NOT NULL AND text_length > 0 AND summary_length IS NOT NULL
GROUP BY 1, 2"""


def summary_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure term overlap between text and summary for each document that has both.

    Low ``grounded`` and many ``added`` terms suggest hallucination; low ``coverage`` suggests omissions.
    """
    data = Dataset(spark, data_dir)
    return quality.summary_fidelity(data.index(), data.stop_words())


SUMMARY_FIDELITY_SQL = f"""
WITH terms AS (
    SELECT doc_seq, term, t.term IS NOT NULL AS in_text, s.term IS NOT NULL AS in_summary
    FROM {sql.explode_terms("message_index", "text")} t FULL JOIN {sql.explode_terms("message_index")} s
    USING (doc_seq, term))
SELECT doc_seq, (count(*) FILTER (in_text AND in_summary))::INT AS shared,
       shared / nullif(count(*) FILTER (in_summary), 0) AS grounded,
       shared / nullif(count(*) FILTER (in_text), 0) AS coverage,
       coalesce(string_agg(term, ' ' ORDER BY term) FILTER (NOT in_text), '') AS added
FROM message_index LEFT JOIN terms USING (doc_seq)
WHERE text <> '' AND summary IS NOT NULL GROUP BY doc_seq"""
