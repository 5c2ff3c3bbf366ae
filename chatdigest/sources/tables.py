"""Batch reads, streaming reads and idempotent appends for Parquet tables.

A load is an atomically committed directory ``<table>/load=<load_id>``. Appending the same load ID
again is a no-op, so batch and streaming jobs can share a table and both can be retried.
"""

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatdigest.sources import files

logger = logging.getLogger(__name__)

# Spark silently skips files this much older than the newest file it has seen. Archived files keep their
# modification times when moved in, so the limit must cover any timestamp, even the Unix epoch.
MAX_FILE_AGE = "36500d"


def load_path(table_path: str, load_id: str) -> str:
    """Validate a load ID and return the load's directory within a table."""
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError(
            f"A load name has only letters, digits, '_', '.' and '-', unlike {load_id!r}"
        )
    return f"{table_path}/load={load_id}"


def append_load(
    rows: DataFrame,
    table_path: str,
    load_id: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> bool:
    """Append rows unless the table already has this load ID. Returns whether they were appended."""
    writer = rows.write.format(file_format).partitionBy(*partition_by)
    return files.write_once(
        rows.sparkSession, load_path(table_path, load_id), writer.save
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a new table and read it back. Fails if the path exists."""
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file, or recursively read all Parquet files under a directory."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Stream a table's existing files and then new arrivals, regardless of their modification times.

    A shorter ``max_file_age`` lets the stream stop tracking older files, but it also skips new arrivals that old.
    """
    if max_file_age != MAX_FILE_AGE:
        logger.warning(
            "Files that arrive in %s dated over %s before its newest will not be read",
            path,
            max_file_age,
        )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=max_file_age
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def append_to_partitions(
    rows: DataFrame, table_path: str, load_id: str, partition_column: str
) -> list[str]:
    """Append rows as a load in each partition ``<table_path>/<partition_column>=<value>`` and return those paths.

    A partition can then be read without listing the others. Retrying a load writes only to partitions missing it.
    """
    spark, partition_paths = rows.sparkSession, []
    with files.staging_folder(spark, table_path) as staging_path:
        rows.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(staging_path)
        for staged_partition in files.glob_paths(
            spark, f"{staging_path}/{partition_column}=*"
        ):
            partition_paths.append(
                f"{table_path}/{staged_partition.rpartition('/')[2]}"
            )
            if not files.exists(
                spark, target := load_path(partition_paths[-1], load_id)
            ):
                files.move(spark, staged_partition, target)
    return partition_paths


def read_folders(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Recursively read the Parquet files under zero or more directories."""
    if paths := list(paths):
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
    return spark.range(0).limit(0).to(schema.toNullable())
