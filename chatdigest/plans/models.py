"""Jobs for model training, inference and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.models.classification import classify_themes
from chatdigest.models.condense import conversation_summaries
from chatdigest.models.discovery import discover_themes
from chatdigest.models.evaluation import evaluate_summarizer
from chatdigest.models.length_fit import LengthFit
from chatdigest.models.loaders import resolve_model_name, get_splitter, get_summarizer
from chatdigest.models.sentences import learn_sentence_summaries
from chatdigest.plans.summaries import summary_stream
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import create_workspace
from chatdigest.streaming.runner import Pace

TRAIN_BEFORE = "2024-05-01T00:00:00Z"


def abstractive_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary stream with the pretrained model set by ``spark.chatdigest.model`` (default ``t5-small``).

    Falls back to an extractive summariser if no model is available. The ``model`` column records which one ran.
    """
    model_name = resolve_model_name(spark)
    trigger = Pace(partitions=spark.sparkContext.defaultParallelism)
    return summary_stream(
        spark, data_dir, get_summarizer(spark, model_name), trigger
    ).withColumn("model", lit(model_name))


def abstractive_conversation_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conversation with the same ``model`` as :func:`abstractive_summary_stream`."""
    name = resolve_model_name(spark)
    summarizer = get_summarizer(spark, name)
    summaries = conversation_summaries(
        Dataset(spark, data_dir).messages(), summarizer, get_splitter(spark, name)
    )
    return summaries.withColumn("model", lit(name))


def theme_classification(
    spark: SparkSession,
    data_dir: str,
    train_before: str = TRAIN_BEFORE,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a classifier on the manual theme labels, and classify every text with at least one term.

    Trains on labelled documents before ``train_before`` and logs accuracy on the remaining labelled
    documents.
    """
    data = Dataset(spark, data_dir)
    result = classify_themes(
        data.index(), data.theme_labels(), train_before, data.stop_words()
    )
    result.model.save(spark, model_path or f"{create_workspace(spark)}/model")
    return result.documents


def theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into eight themes without supervision, each named by up to five of its terms.

    The manual labels are used only for evaluation; their agreement with the result is logged.
    """
    data = Dataset(spark, data_dir)
    return discover_themes(
        data.index(), data.theme_labels(), stop_words=data.stop_words()
    ).documents


def learned_sentence_summaries(
    spark: SparkSession,
    data_dir: str,
    train_before: str = TRAIN_BEFORE,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a single-sentence extractive model, using the stored summaries as references.

    Returns the selected sentence for each held-out multi-sentence text at or after ``train_before``.
    Logs a comparison with the first-sentence baseline.
    """
    data = Dataset(spark, data_dir)
    result = learn_sentence_summaries(data.index(), train_before, data.stop_words())
    result.model.save(spark, model_path or f"{create_workspace(spark)}/model")
    return result.documents


def summarizer_evaluation(
    spark: SparkSession, data_dir: str, summarizer: Summarizer = lead_summary
) -> DataFrame:
    """Score a candidate summariser against each stored summary with ROUGE-1, ROUGE-2 and ROUGE-L.

    Scoring is case-insensitive and includes stop words. The mean scores are logged.
    """
    return evaluate_summarizer(Dataset(spark, data_dir).index(), summarizer).documents


def summary_length_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possibly truncated or padded summaries: under a third of, or over three times, the expected length.

    The expected length is a power law of text length, fitted to the whole index. Its coefficients are logged.
    """
    index = Dataset(spark, data_dir).index()
    return LengthFit.of(index).compare(index)


LENGTH_FIT_SQL = """
WITH measured AS (
    SELECT doc_seq, summary_length, ln(text_length) AS x, ln(summary_length) AS y
    FROM message_index WHERE text_length > 0 AND summary_length > 0),
fitted AS (
    SELECT *, CASE WHEN min(x) OVER () < max(x) OVER () THEN regr_slope(y, x) OVER () ELSE 0 END AS slope,
           avg(x) OVER () AS mean_x, avg(y) OVER () AS mean_y
    FROM measured)
SELECT doc_seq, exp(mean_y + slope * (x - mean_x)) AS expected_length, summary_length / expected_length AS ratio,
       ratio > 3 OR ratio < 1 / 3 AS unusual
FROM fitted"""
