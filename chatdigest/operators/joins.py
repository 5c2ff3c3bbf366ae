"""Skew-resistant joins that broadcast only inputs known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_KEYS = 1_000_000
ROWS_PER_SALT = 100_000
SALT = "_salt"

# Caps the broadcast size. Any key outside the top 10,000 accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def having_keys(
    rows: DataFrame, wanted: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join ``rows`` to ``wanted``, using all columns of ``wanted`` as the join key.

    The distinct keys are counted first. Up to ``max_broadcast`` keys are broadcast to avoid shuffling
    ``rows``; larger key sets use a salted lookup.
    """
    keys, key_cols = wanted.distinct(), wanted.columns
    if keys.count() <= max_broadcast:
        return rows.join(broadcast(keys), key_cols, "left_semi")
    flagged = salted_lookup(
        rows.dropna(subset=key_cols),
        keys.withColumn("_wanted", lit(True)),
        key_cols,
        rows.columns,
    )
    return flagged.filter("_wanted").drop("_wanted")


def lacking_keys(
    rows: DataFrame, excluded: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Anti-join ``rows`` to ``excluded``, keeping rows with a null key. The complement of :func:`having_keys`."""
    keys = excluded.distinct()
    key_cols = excluded.columns
    if keys.count() <= max_broadcast:
        return rows.join(broadcast(keys), key_cols, "left_anti").select(rows.columns)
    flagged = salted_lookup(
        rows.dropna(subset=key_cols),
        keys.withColumn("_unwanted", lit(True)),
        key_cols,
        rows.columns,
    )
    null_key_rows = rows.filter(" OR ".join(f"`{name}` IS NULL" for name in key_cols))
    return null_key_rows.unionByName(
        flagged.filter("_unwanted IS NULL").drop("_unwanted")
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    size_column: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Left-join rows with non-null keys to a lookup table that has at most one row per key.

    A table within Spark's broadcast threshold is joined directly, since ``rows`` then needs no shuffle.
    Otherwise the rows of each hot key are hashed on ``salt_cols`` into buckets of about ``rows_per_salt``,
    and only the lookup rows for hot keys are replicated, once per bucket. Hot keys are detected by
    counting ``rows``, unless the table already provides each key's count in ``size_column``.
    ``partitions`` sets the partition count for a shuffle join and defaults to the session setting.
    """
    keys = list(keys)
    if _will_be_broadcast(table):
        return rows.join(table, keys, "left")
    left, right = salt_join_inputs(
        rows, table, keys, salt_cols, rows_per_salt, size_column
    )
    if partitions:
        left, right = (
            side.repartition(partitions, *keys, SALT) for side in (left, right)
        )
    return left.join(right, [*keys, SALT], "left").drop(SALT)


def salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    size_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` join key to both inputs, splitting hot keys in ``rows`` and replicating them in ``table``."""
    keys = list(keys)
    key_counts = (
        table.withColumnRenamed(size_column, "count")
        if size_column
        else rows.groupBy(keys).count()
    )
    top_keys = (
        key_counts.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(
        top_keys.select(*keys, ceil(col("count") / rows_per_salt).alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    left = rows.join(hot_keys, keys, "left").withColumn(
        SALT, pmod(xxhash64(*salt_cols), num_salts)
    )
    right = table.join(hot_keys, keys, "left").withColumn(
        SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return left.drop("_salts"), right.drop("_salts")


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_share: float
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a regular or null key and those with a hot key (over ``max_share`` of all rows).

    Only the top ``_MAX_HOT_KEYS`` keys can count as hot, so the broadcast stays small at any input size.
    """
    keys = list(keys)
    key_counts = rows.groupBy(keys).count()
    frequent_keys = key_counts.filter(
        col("count") > max_share * key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = broadcast(
        frequent_keys.orderBy(desc("count"), *keys).limit(_MAX_HOT_KEYS).select(keys)
    )
    return rows.join(hot_keys, keys, "left_anti"), rows.join(
        hot_keys, keys, "left_semi"
    )


def with_group_size(
    rows: DataFrame, group: Sequence[str], salt_cols: Sequence[str], name: str
) -> DataFrame:
    """Add each group's row count to its rows, without shuffling the group into one partition as a window would."""
    group_sizes = rows.groupBy(*group).agg(count("*").alias(name))
    return salted_lookup(rows, group_sizes, group, salt_cols, size_column=name)


def _will_be_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
