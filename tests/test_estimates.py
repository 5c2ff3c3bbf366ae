"""Tests that each approximate aggregate is within its documented error bound of the exact value."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, format_string, struct

from chatdigest.operators import estimates as operators
from chatdigest.plans import estimates, sql
from tests.support import sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_top_terms(result, exact_counts):
    error_bound = sum(exact_counts.values()) / 10_000
    ranked = sorted_rows(result, "rank", "term", "estimate")
    approx_counts = {term: estimate for _, term, estimate in ranked}
    assert [rank for rank, _, _ in ranked] == list(
        range(1, min(200, len(exact_counts)) + 1)
    )
    assert [term for _, term, _ in ranked] == sorted(
        approx_counts, key=lambda term: (-approx_counts[term], term)
    )
    assert all(
        abs(estimate - exact_counts[term]) <= error_bound
        for term, estimate in approx_counts.items()
    )
    max_omitted_count = max(
        (count for term, count in exact_counts.items() if term not in approx_counts),
        default=0,
    )
    assert all(
        max_omitted_count <= exact_counts[term] + 2 * error_bound
        for term in approx_counts
    )


def assert_quantiles(approx_quantiles, values, probabilities):
    values = sorted(values or [])
    for estimate, probability in zip(approx_quantiles, probabilities, strict=True):
        low = math.floor((probability - 0.005) * len(values))
        high = math.ceil((probability + 0.005) * len(values))
        assert estimate in (values[max(low, 1) - 1 : high] or [None])


def test_top_terms(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"SELECT term, count(*) FROM {sql.explode_terms('message_index', 'text')} GROUP BY term",
    )
    assert_top_terms(
        estimates.approx_top_terms(spark, data_dir), dict(sorted_rows(exact_counts))
    )


@pytest.mark.parametrize("common", [300, 3])
def test_top_terms_when_vocabulary_exceeds_sketch_capacity(spark, common):
    num_rows = 150_000
    index_df = spark.range(num_rows, numPartitions=2).select(
        format_string("rare%d common%d", "id", col("id") % common)
    )
    exact_counts = {
        **{f"rare{n}": 1 for n in range(num_rows)},
        **{f"common{n}": num_rows // common for n in range(common)},
    }
    assert_top_terms(operators.approx_top_terms(index_df.toDF("text")), exact_counts)


def test_active_senders(spark, data_dir):
    query = f"""
        SELECT {sql.to_rome_time("event_ms")}::DATE, list(id_sender) FROM {sql.TIMESTAMPED_DOCUMENTS} WHERE id_sender IS NOT NULL GROUP BY 1"""
    senders_by_day = dict(sorted_rows(run_sql(data_dir, query)))
    result = sorted_rows(estimates.approx_active_senders(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(ids)) for day, ids in senders_by_day.items()
    ]
    for day, _, *approx_counts in result:
        for estimate, window_days in zip(approx_counts, (1, 7, 30), strict=True):
            exact = len(
                {
                    sender
                    for lag in range(window_days)
                    for sender in senders_by_day.get(day - timedelta(lag), [])
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_senders_when_cardinality_exceeds_sketch_exact_range(spark):
    index_df = spark.range(200_000).select(
        struct(col("id").alias("id_sender")).alias("sender"),
        (col("id") % 2 * 86_400_000).alias("event_ms"),
    )
    first_day, second_day = sorted_rows(
        operators.approx_active_senders(index_df, spans=(1, 2))
    )
    assert first_day[2:] + second_day[2:] == pytest.approx(
        (100_000, 100_000, 100_000, 200_000), rel=0.05
    )


def test_length_percentiles(spark, data_dir):
    query = """
        SELECT chat, measure, list(length)
        FROM message_index UNPIVOT (length FOR measure IN (text_length, summary_length))
        WHERE chat IS NOT NULL GROUP BY ALL"""
    result = sorted_rows(estimates.approx_length_percentiles(spark, data_dir))
    for row, (chat, measure, lengths) in zip(
        result, sorted_rows(run_sql(data_dir, query)), strict=True
    ):
        assert row[:3] == (chat, measure, len(lengths))
        assert_quantiles(row[3:], lengths, (0.5, 0.9, 0.99))


def test_reply_latency(spark, data_dir):
    query = f"""
        SELECT date_trunc('week', {sql.to_rome_time("event_ms")})::DATE, count(*), count(sent_ms),
               list(sent_ms - event_ms) FILTER (sent_ms IS NOT NULL)
        FROM {sql.LATEST_DOCUMENTS} LEFT JOIN (
            SELECT chat_id AS id_chat, reply_to_message_id AS id_message, epoch_us(min(sent_at)) // 1000 AS sent_ms
            FROM send_receipts WHERE status_code = 200 GROUP BY ALL) USING (id_chat, id_message)
        GROUP BY 1"""
    result = sorted_rows(estimates.approx_reply_latency(spark, data_dir))
    for row, exact_row in zip(
        result, sorted_rows(run_sql(data_dir, query)), strict=True
    ):
        assert row[:3] == exact_row[:3]
        assert_quantiles(row[3:], exact_row[3], (0.5, 0.95, 0.99))
