"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from chatdigest.operators import joins, ordered
from chatdigest.operators.joins import (
    having_keys,
    lacking_keys,
    salted_lookup,
    split_hot_keys,
    with_group_size,
)
from tests.support import assert_results_equal, physical_plan, sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows share the same key and time."""
    is_hot = col("id") % 2 == 0
    return spark.range(ROW_COUNT).select(
        "id",
        when(is_hot, 50).otherwise(col("id") % 97).alias("key"),
        when(is_hot, 0).otherwise(F.hash("id") % 50).alias("time"),
        nullif(F.hash("id", "id") % 1000, lit(7)).alias("value"),
    )


def get_max_partition_fraction(df, partition_col):
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / ROW_COUNT


def test_range_partitioning_splits_hot_key(rows):
    ranged_df = ordered.with_range_id(rows, ["key", "time", "id"])
    assert get_max_partition_fraction(ranged_df, ordered.RANGE_ID) < 0.25
    assert (
        get_max_partition_fraction(
            ordered.repartition_by_range_id(ranged_df), spark_partition_id()
        )
        < 0.25
    )


def test_sorted_row_numbers_match_global_window(rows):
    expected_df = rows.withColumn(
        "n", row_number().over(Window.orderBy("time", "id")).cast("bigint") - 1
    )
    assert_results_equal(
        ordered.with_sorted_row_number(rows, ["time", "id"], "n"), expected_df
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_match_window_functions(rows, group):
    value_col = col("value")
    order_cols = ["time", "id"]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_df = ordered.with_preceding_max(rows, group, order_cols, value_col, "max")
    assert_results_equal(
        max_df.select("id", "max"),
        rows.select("id", F.max(value_col).over(preceding_window).alias("max")),
    )
    sum_df = ordered.with_preceding_sum(
        rows, group, order_cols, value_col, "sum", total="total"
    )
    total_col = F.sum(value_col).over(Window.partitionBy(*group)).alias("total")
    expected_df = rows.select(
        "id",
        zeroifnull(F.sum(value_col).over(preceding_window)).alias("sum"),
        total_col,
    )
    assert_results_equal(sum_df.select(expected_df.columns), expected_df)


def test_salted_lookup_matches_left_join_and_splits_hot_keys(spark, rows):
    lookup_df = spark.range(20, 200).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = salted_lookup(rows, lookup_df, ["key"], ["id"], rows_per_salt=50)
    assert_results_equal(joined_df, rows.join(lookup_df, "key", "left"))
    assert (
        get_max_partition_fraction(
            joined_df.filter(col("found").isNull() | (col("found") < 0)),
            spark_partition_id(),
        )
        < 0.25
    )


@pytest.mark.parametrize("max_share, hot_keys", [(0.4, []), (0.3, [1]), (0.0, [1, 2])])
def test_split_hot_keys_preserves_rows_and_caps_hot_key_count(
    spark, monkeypatch, max_share, hot_keys
):
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", 2)
    keys = [None, 1, 1, 1, 1, 2, 2, 2, 3, 3, 3]
    regular_df, hot_df = split_hot_keys(
        spark.createDataFrame(keys, "int"), ["value"], max_share
    )
    assert sorted_rows(regular_df) == [(key,) for key in keys if key not in hot_keys]
    assert sorted_rows(hot_df) == [(key,) for key in keys if key in hot_keys]


def test_group_sizes_match_window_count(rows):
    expected_df = rows.select(
        "id", count("*").over(Window.partitionBy("key")).alias("size")
    )
    assert_results_equal(
        with_group_size(rows, ["key"], ["id"], "size").select("id", "size"), expected_df
    )


@pytest.mark.parametrize("limit, broadcast", [(3, True), (2, False)])
def test_semi_join_broadcasts_keys_only_within_limit(spark, limit, broadcast):
    matched_df = having_keys(
        spark.range(9), spark.range(3).union(spark.range(3)), max_broadcast=limit
    )
    assert ("BroadcastHashJoin LeftSemi" in physical_plan(matched_df)) == broadcast
    assert sorted_rows(matched_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_anti_join_drops_matches_and_keeps_null_keys_regardless_of_broadcast_limit(
    spark, rows, max_broadcast
):
    excluded_keys_df = spark.range(-500, 500).toDF("value")
    expected_df = rows.filter("value IS NULL OR value NOT BETWEEN -500 AND 499")
    assert_results_equal(
        lacking_keys(rows, excluded_keys_df, max_broadcast), expected_df
    )
