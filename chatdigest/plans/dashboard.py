"""Plans for the dashboard, its individual panels and the generic aggregations they use."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from chatdigest.operators import buckets, panels
from chatdigest.operators.buckets import Field
from chatdigest.operators.enrich import summarize
from chatdigest.operators.ingest import decode_messages
from chatdigest.operators.rollup import DailyRollup
from chatdigest.plans import sql
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import create_workspace
from chatdigest.streaming.jobs import rollup_stream
from chatdigest.streaming.runner import await_queries

_PANEL_COLUMNS = (
    "panel rank event_ms chat id_message text summary term doc_count "
    "font_size avg_text_length avg_summary_length share_percent"
).split()


def _drill_down_sql(documents: str, levels: list[str], metric: str = "count(*)") -> str:
    """Build SQL for a nested aggregation that keeps the top ten buckets per parent at each level."""
    join_sql = ""
    for depth, level in enumerate(levels):
        group_cols = ", ".join(levels[: depth + 1])
        parent_cols = ", ".join(levels[:depth])
        source_sql = sql.explode_terms(documents) if level == "term" else documents
        agg_sql = f"(SELECT {group_cols}, {metric} AS {level}_value FROM {source_sql} WHERE {level} IS NOT NULL GROUP BY ALL)"
        top_n_sql = sql.top_n(
            agg_sql,
            f"{level}_value DESC NULLS LAST, {level}",
            10,
            parent_cols,
            f"{level}_rank",
        )
        join_sql += f" JOIN {top_n_sql} USING ({parent_cols})" if depth else top_n_sql
    return sql.top_n(
        join_sql, ", ".join(f"{level}_rank" for level in levels), 10 ** len(levels)
    )


def _summary_table_sql(documents: str) -> str:
    buckets_sql = _drill_down_sql(
        documents, ["event_ms", "chat", "id_message", "text", "summary"]
    )
    return f"SELECT rank, event_ms, chat, id_message, text, summary, summary_value AS doc_count FROM {buckets_sql}"


def _term_frequency_sql(documents: str, size: int) -> str:
    counts_sql = f"(SELECT term, count(*) AS doc_count FROM {sql.explode_terms(documents)} GROUP BY term)"
    return f"SELECT term, rank, doc_count FROM {sql.top_n(counts_sql, 'doc_count DESC, term', size)}"


def _word_cloud_sql(documents: str, size: int) -> str:
    return f"""
    SELECT *, coalesce(18 + 54 * (doc_count - min(doc_count) OVER ())
                       / nullif(max(doc_count) OVER () - min(doc_count) OVER (), 0), 72) AS font_size
    FROM ({_term_frequency_sql(documents, size)})"""


def _length_comparison_sql(documents: str) -> str:
    return f"""
    SELECT id_message, chat, rank, avg(text_length) AS avg_text_length, avg(summary_length) AS avg_summary_length
    FROM {_drill_down_sql(documents, ["id_message", "chat"], "avg(text_length)")}
    JOIN {documents} USING (id_message, chat) GROUP BY ALL"""


def group_activity_sql(documents: str) -> str:
    """Build SQL for the chat activity panel over any table with a ``chat`` column."""
    counts_sql = f"(SELECT chat, count(*) AS doc_count FROM {documents} WHERE chat IS NOT NULL GROUP BY chat)"
    return f"""
    SELECT chat, rank, doc_count, floor(10000 * doc_count / sum(doc_count) OVER () + 0.5) / 100 AS share_percent
    FROM {sql.top_n(counts_sql, "doc_count DESC, chat", 10)}"""


def dashboard(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01T00:00:00Z",
    end: str = "2024-07-01T00:00:00Z",
) -> DataFrame:
    """Write the five panels for an inclusive time range and return their union.

    Rows are keyed by ``panel`` and ``rank``. Columns that don't apply to a panel are null.
    """
    dataset = Dataset(spark, data_dir)
    tables = panels.write_dashboard(
        spark,
        dataset.path("message_index"),
        start,
        end,
        create_workspace(spark),
        dataset.stop_words(),
    )
    panel_dfs = [table.withColumn("panel", lit(name)) for name, table in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    ).select(_PANEL_COLUMNS)


DASHBOARD_SQL = f"""
WITH shown AS (SELECT * FROM {sql.DOCUMENTS}
               WHERE event_ms BETWEEN epoch_ms(TIMESTAMP '2024-01-01') AND epoch_ms(TIMESTAMP '2024-07-01'))
SELECT {", ".join(_PANEL_COLUMNS)} FROM (
    SELECT 'summary_table' AS panel, * FROM ({_summary_table_sql("shown")})
    UNION ALL BY NAME SELECT 'word_cloud' AS panel, * FROM ({_word_cloud_sql("shown", 40)})
    UNION ALL BY NAME SELECT 'term_frequency' AS panel, * FROM ({_term_frequency_sql("shown", 20)})
    UNION ALL BY NAME SELECT 'length_comparison' AS panel, * FROM ({_length_comparison_sql("shown")})
    UNION ALL BY NAME SELECT 'group_activity' AS panel, * FROM ({group_activity_sql("shown")}))"""


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel that lists texts alongside their summaries.

    Drills down by event time, chat name, message ID, text and summary, keeping the top ten buckets by
    document count at each level. ``rank`` is the display order.
    """
    return panels.summary_table(Dataset(spark, data_dir).index())


SUMMARY_TABLE_SQL = _summary_table_sql(sql.DOCUMENTS)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 summary terms by document count for the bar chart.

    Ties are broken by code point order, as in every panel.
    """
    dataset = Dataset(spark, data_dir)
    return panels.term_frequency(dataset.index(), stop_words=dataset.stop_words())


TERM_FREQUENCY_SQL = _term_frequency_sql("message_index", 20)


def topic_to_term_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency panel from raw topic records, without requiring an index.

    Decoding, summarising and counting run in a single pass over the topic.
    """
    dataset = Dataset(spark, data_dir)
    return panels.term_frequency(
        summarize(decode_messages(dataset.topic())), stop_words=dataset.stop_words()
    )


TOPIC_TERM_FREQUENCY_SQL = _term_frequency_sql(sql.enriched(sql.DECODED), 20)


def word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the large word cloud: the top 200 summary terms, with font sizes scaled from 18 to 72 by count."""
    dataset = Dataset(spark, data_dir)
    return panels.word_cloud(
        dataset.index(), panels.SAVED_CLOUD_SIZE, dataset.stop_words()
    )


WORD_CLOUD_SQL = _word_cloud_sql("message_index", 200)


def length_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text and summary lengths for the longest messages.

    Returns the top ten message IDs by average text length across all chats, each broken down into its
    top ten chats by the same metric.
    """
    return panels.length_comparison(Dataset(spark, data_dir).index())


LENGTH_COMPARISON_SQL = _length_comparison_sql("message_index")


def group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active chat names for the pie chart, each with its percentage of their total.

    Grouping is by display name, so chats with the same name are merged and a renamed chat is split.
    """
    return panels.group_activity(Dataset(spark, data_dir).index())


GROUP_ACTIVITY_SQL = group_activity_sql("message_index")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six top-ten rankings, demonstrating that a panel can use any field and metric.

    The fields are chat name, username and text terms; the metrics are document count and average
    text length.
    """
    dataset = Dataset(spark, data_dir)
    text_field = Field.analysed("text", stop_words=dataset.stop_words(), name="text")
    metrics = {"count": count("*"), "avg_text_length": avg("text_length")}
    fields = [Field.exact("chat"), Field.exact("sender.username"), text_field]
    return buckets.top_terms_by_metric(dataset.index(), fields, metrics)


TOP_TERMS_SQL = f"""
WITH placed AS (
    SELECT 'chat' AS field, chat AS bucket, text_length FROM message_index
    UNION ALL SELECT 'username', sender.username, text_length FROM message_index
    UNION ALL SELECT 'text', term, text_length FROM {sql.explode_terms("message_index", "text")}),
measured AS (
    SELECT field, bucket, unnest(['count', 'avg_text_length']) AS metric,
           unnest([count(*)::DOUBLE, avg(text_length)]) AS metric_value
    FROM placed WHERE bucket IS NOT NULL GROUP BY field, bucket)
SELECT field, metric, rank, bucket, metric_value
FROM {sql.top_n("measured", "metric_value DESC NULLS LAST, bucket", 10, "field, metric")}"""


def nested_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten chats, the top ten senders per chat and the top ten summary terms per chat and sender.

    Each row is one (chat, sender, term) combination, with its rank and document count at every level.
    """
    dataset = Dataset(spark, data_dir)
    summary_field = Field.analysed("summary", stop_words=dataset.stop_words())
    levels = [Field.exact("chat"), Field.exact("sender.username"), summary_field]
    return buckets.nested_top_terms(dataset.index(), levels).select(
        "chat",
        "username",
        "term",
        "chat_rank",
        col("username_rank").alias("sender_rank"),
        "term_rank",
        col("chat_doc_count").alias("chat_docs"),
        col("username_doc_count").alias("sender_docs"),
        col("term_doc_count").alias("term_docs"),
    )


NESTED_TOP_TERMS_SQL = f"""
SELECT chat, username, term, chat_rank, username_rank AS sender_rank, term_rank,
       chat_value AS chat_docs, username_value AS sender_docs, term_value AS term_docs
FROM {_drill_down_sql(sql.DOCUMENTS, ["chat", "username", "term"])}"""


def dashboard_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily rollup from the index, update it incrementally from the topic and return it.

    The rollup has one row per day (Europe/Rome) and chat name, so panels can avoid scanning the
    documents. Duplicates are counted, as they are in the index.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = create_workspace(spark)
    rollup = DailyRollup(spark, f"{work_dir}/rollup")
    rollup.seed(dataset.index())
    await_queries(
        rollup_stream(
            spark, dataset.path("topic_records"), rollup, f"{work_dir}/checkpoint"
        )
    )
    return rollup.read()


DAILY_ROLLUP_SQL = f"""
SELECT {sql.to_rome_time("event_ms")}::DATE AS day, chat, count(*) AS doc_count,
       avg(text_length) AS avg_text_length, avg(summary_length) AS avg_summary_length
FROM (SELECT event_ms, chat, text_length, summary_length FROM {sql.DOCUMENTS}
      UNION ALL SELECT event_ms, chat, text_length, summary_length FROM {sql.enriched(sql.DECODED)})
WHERE chat IS NOT NULL AND event_ms IS NOT NULL GROUP BY ALL"""
