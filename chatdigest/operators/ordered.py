"""Row numbering and running aggregates over ordered groups that are too large for one task.

A window function processes each group in a single task. Here the rows are split into evenly sized ranges, one
per shuffle partition. Each range is processed independently, and only its totals carry over to later ranges.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from chatdigest.functions.literals import literal
from chatdigest.sources import files
from chatdigest.sources.scratch import materialize

RANGE_ID = "_slice"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the 0-based index of a row within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def with_range_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a range partition ID that is non-decreasing in ``order_cols`` order.

    The result is materialized, since Spark resamples the range boundaries on every evaluation.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(RANGE_ID, spark_partition_id())
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition :func:`with_range_id` output for a window. Hashing would assign several ranges to some tasks."""
    # Each range was written as one file.
    return df.repartitionById(max(files.count_input_files(df), 1), RANGE_ID)


def with_sorted_row_number(
    df: DataFrame, order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_cols``, using a single shuffle."""
    return with_row_number(
        df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols), name
    )


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a consecutive 0-based row number in partition order, without shuffling the rows."""
    numbered = materialize(
        df.withColumns({RANGE_ID: spark_partition_id(), name: row_index_in_partition()})
    )
    # Safe to collect: there is one row per shuffle partition.
    row_counts = dict(numbered.groupBy(RANGE_ID).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    return numbered.withColumn(
        name, col(name) + get(literal(offsets, "array<bigint>"), RANGE_ID)
    ).drop(RANGE_ID)


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Add the ``aggregate`` of ``value`` over the preceding rows in each row's group.

    ``merge`` combines two partial aggregates, either of which may be null. ``total`` names
    an optional column for the aggregate over the whole group. Group keys must not be null.
    """
    partition_cols = [RANGE_ID, *group_cols]
    partitioned = with_range_id(df, [*group_cols, *order_cols])
    group_window = Window.partitionBy(*group_cols)
    partial_aggs = (
        partitioned.groupBy(partition_cols)
        .agg(aggregate(value).alias("_part"))
        .select(
            *partition_cols,
            aggregate(col("_part"))
            .over(_preceding_rows_frame(group_window.orderBy(RANGE_ID)))
            .alias("_carried"),
            aggregate(col("_part")).over(group_window).alias("_total"),
            (count("*").over(group_window) > 1).alias("_cut"),
        )
    )
    # Only a range's first and last groups can span other ranges, so this broadcasts at most two rows per range.
    spanning_groups = broadcast(partial_aggs.filter("_cut"))

    local_window = Window.partitionBy(partition_cols)
    new_cols = {
        name: merge(
            col("_carried"),
            aggregate(value).over(
                _preceding_rows_frame(local_window.orderBy(*order_cols))
            ),
        )
    }
    if total:
        new_cols[total] = coalesce("_total", aggregate(value).over(local_window))
    return (
        repartition_by_range_id(partitioned)
        .join(spanning_groups, partition_cols, "left")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def with_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in the group, or null for the first row."""
    return with_preceding_aggregate(
        df, group_cols, order_cols, value, F.max, greatest, name
    )


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group, or 0 for the first row."""

    def add_null_safe(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    return with_preceding_aggregate(
        df, group_cols, order_cols, value, F.sum, add_null_safe, name, total
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
