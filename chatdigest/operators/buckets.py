"""Flat and nested top-N bucket aggregations, used by every dashboard panel.

Nulls are excluded, and there is no "other" bucket. Buckets are ranked by the first metric,
descending with nulls last, and then by their value. Counts are exact for any number of partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    bit_count,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    grouping_id,
    lit,
    when,
)

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.operators.documents import explode_terms
from chatdigest.operators.rows import top_per_group, top_rows
from chatdigest.sources.scratch import materialize

# Aggregate expressions by name, such as {"avg_text_length": F.avg("text_length")}.
Metrics = Mapping[str, Column]

_MAX_BROADCAST_PATHS = 100_000


@dataclass(frozen=True)
class Field:
    """A grouping key: a column's exact value or, if stop words are given, its distinct terms."""

    name: str
    column: str
    size: int
    stop_words: StopWords | None = None

    @classmethod
    def exact(cls, column: str, size: int = 10) -> "Field":
        """Create a field for the top ``size`` values of a column, which may be nested like ``sender.username``."""
        return cls(column.rpartition(".")[2], column, size)

    @classmethod
    def analysed(
        cls,
        column: str,
        size: int = 10,
        stop_words: StopWords = ENGLISH_STOP_WORDS,
        name: str = "term",
    ) -> "Field":
        """Create a field for the top ``size`` terms of a text column. Each row counts once per distinct term."""
        return cls(name, column, size, stop_words)

    def assign(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and matching bucket, with the bucket key in the ``self.name`` column."""
        if self.stop_words is not None:
            return explode_terms(df, self.column, self.stop_words, self.name)
        return df.withColumn(self.name, col(self.column)).filter(
            col(self.name).isNotNull()
        )


def top_terms(df: DataFrame, field: Field, metrics: Metrics | None = None) -> DataFrame:
    """Return the top buckets of a field with their ``rank`` and metrics (``doc_count`` by default)."""
    metrics = metrics or _doc_count()
    buckets = field.assign(df).groupBy(field.name).agg(*_alias_metrics(metrics))
    ranked = top_rows(
        buckets, _ranking_order(next(iter(metrics)), field.name), field.size
    )
    return ranked.select(field.name, "rank", *metrics)


def top_terms_by_metric(
    df: DataFrame, fields: Sequence[Field], metrics: Metrics
) -> DataFrame:
    """Return the top buckets for each field and metric, using one aggregation per field."""

    def rank_buckets(field: Field) -> DataFrame:
        double_metrics = {
            name: metric.cast("double") for name, metric in metrics.items()
        }
        buckets = (
            field.assign(df).groupBy(field.name).agg(*_alias_metrics(double_metrics))
        )
        unpivoted = buckets.unpivot(field.name, list(metrics), "metric", "metric_value")
        ranked = top_per_group(
            unpivoted,
            ["metric"],
            _ranking_order("metric_value", field.name),
            field.size,
        )
        bucket = col(field.name).cast("string").alias("bucket")
        return ranked.select(
            lit(field.name).alias("field"), "metric", "rank", bucket, "metric_value"
        )

    return reduce(DataFrame.unionByName, map(rank_buckets, fields))


def nested_top_terms(
    df: DataFrame, levels: Sequence[Field], metrics: Metrics | None = None
) -> DataFrame:
    """Return the top buckets of each level within each top bucket of its parent level.

    Parent metrics cover all the parent's rows, including those dropped at a deeper level. The result has
    one row per complete path, with ``<level>``, ``<level>_rank`` and ``<level>_<metric>`` for each level
    and ``rank`` for the display order.

    Each level aggregates only the rows of the paths selected so far. The number of paths is bounded
    by the product of the level sizes, and they are broadcast while that bound is within a threshold.
    """
    metrics = metrics or _doc_count()
    candidates, parents, path, max_paths = df, [], [], 1
    for level in levels:
        buckets = (
            level.assign(candidates)
            .groupBy(*parents, level.name)
            .agg(*_alias_metrics(metrics, f"{level.name}_"))
        )
        order = _ranking_order(f"{level.name}_{next(iter(metrics))}", level.name)
        top_buckets = top_per_group(
            buckets, path, order, level.size, f"{level.name}_rank"
        )

        parents, path, max_paths = (
            top_buckets.columns,
            [*path, level.name],
            max_paths * level.size,
        )
        df = level.assign(df)
        candidates = df.join(
            (
                broadcast(top_buckets)
                if max_paths <= _MAX_BROADCAST_PATHS
                else top_buckets
            ),
            path,
        )
    return top_rows(top_buckets, [f"{name}_rank" for name in path], max_paths)


def top_paths(df: DataFrame, path: Sequence[str], size: int = 10) -> DataFrame:
    """Compute :func:`nested_top_terms` by count over exact column values.

    Returns ``rank``, the path columns and the full path's ``doc_count``.

    One rollup counts the buckets of all levels and one window ranks them, so there are two shuffles regardless
    of path depth. Children of dropped parents are ranked too, so this is best suited to filtered input.
    """
    depth = len(path) - bit_count(grouping_id())
    counts = df.rollup(*path).agg(depth.alias("depth"), count("*").alias("doc_count"))
    non_null_count = sum(col(name).isNotNull().cast("int") for name in path)
    parents = {
        f"parent{level}": when(col("depth") > level, col(name))
        for level, name in enumerate(path[:-1], 1)
    }
    buckets = counts.filter(non_null_count == col("depth")).withColumns(parents)
    ranked = top_per_group(
        buckets, ["depth", *parents], [desc("doc_count"), *path], size
    ).drop(*parents)
    top_n, paths = materialize(ranked), None
    for level in range(1, len(path) + 1):
        child = top_n.filter(f"depth = {level}").select(
            *path[:level], col("rank").alias(f"rank{level}"), "doc_count"
        )
        if paths is not None:
            parent = paths.drop("doc_count")
            can_broadcast = size ** (level - 1) <= _MAX_BROADCAST_PATHS
            child = child.join(
                broadcast(parent) if can_broadcast else parent, list(path[: level - 1])
            )
        paths = child
    rank_columns = [f"rank{level}" for level in range(1, len(path) + 1)]
    return top_rows(paths, rank_columns, size ** len(path)).select(
        "rank", *path, "doc_count"
    )


def _doc_count() -> Metrics:
    return {"doc_count": count("*")}


def _alias_metrics(metrics: Metrics, prefix: str = "") -> list[Column]:
    return [metric.alias(prefix + name) for name, metric in metrics.items()]


def _ranking_order(metric_column: str, bucket_column: str) -> list[Column]:
    return [desc_nulls_last(metric_column), asc(bucket_column)]
