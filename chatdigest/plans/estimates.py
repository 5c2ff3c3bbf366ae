"""Approximate aggregations with fixed-size state. Tests verify their documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from chatdigest.operators import estimates
from chatdigest.sources.dataset import Dataset


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 200 most frequent terms in the full texts without shuffling their large vocabulary.

    The error of each estimate is at most 0.01% of the total count across all terms.
    """
    dataset = Dataset(spark, data_dir)
    return estimates.approx_top_terms(dataset.index(), stop_words=dataset.stop_words())


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active senders, within about 1%, per day with messages (Europe/Rome)."""
    return estimates.approx_active_senders(Dataset(spark, data_dir).index())


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 text and summary lengths per chat name, since a few long texts skew the mean.

    Each percentile is an observed value with a rank error of at most 0.05% of the group size.
    """
    return estimates.approx_length_percentiles(Dataset(spark, data_dir).index())


def approx_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for the bot's first delivered reply, per week (Europe/Rome).

    ``answered`` is the number of that week's messages included in the percentiles.
    """
    dataset = Dataset(spark, data_dir)
    return estimates.approx_reply_latency(dataset.index(), dataset.receipts())
