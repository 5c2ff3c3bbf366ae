"""Skew-tolerant helpers for deduplicating and ranking rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

Order = Sequence[Column | str]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines an expression into every downstream filter on its result. Producing the column
    with a generator blocks that predicate pushdown, while filters on other columns are still pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, with any ``aggregates`` computed per key."""
    return _one_per_key(df, keys, max_by, order_by, aggregates)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key in ``order_by`` order."""
    return _one_per_key(df, keys, min_by, order_by, ())


def top_rows(
    df: DataFrame, order_by: Order, limit: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, ranked from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` in each group, ranked from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit before
    the shuffle too, so a group receives at most ``limit`` rows from each task however large it is.
    """
    if not group_by:
        return top_rows(df, order_by, limit, rank_column)
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def concat_in_order(column: str, order_by: list[str], separator: str) -> Column:
    """Build an aggregate that concatenates non-null strings sorted by ``order_by``. Use only on bounded groups."""
    values = collect_list(when(col(column).isNotNull(), struct(*order_by, column)))
    return array_join(sort_array(values)[column], separator)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Order,
    aggregates: Sequence[Column],
) -> DataFrame:
    # Partial aggregation lets each task deduplicate to one row per key before the shuffle.
    value_struct = struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_picked"), *aggregates
    )
    return grouped.select(*keys, "_picked.*", *grouped.columns[len(keys) + 1 :])
