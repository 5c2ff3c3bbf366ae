"""The message index: a Parquet table of documents, written in loads partitioned by UTC month."""

import hashlib
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from chatdigest.functions.times import index_millis, utc_month
from chatdigest.schemas import DOCUMENT
from chatdigest.sources import files
from chatdigest.sources.tables import append_load, load_path, read_folders, read_table

MONTH = "month"

# Size of the sequence number range reserved for each job that writes to an index.
SEQUENCE_RANGE = 2**55

# Spark ignores directories with a leading underscore, so streams reading an index never see compacted files.
_COMPACTIONS = "_compacted/documents"
_COMPACTED_LOADS = "_covered/loads"


def create_index(spark: SparkSession, index: str) -> bool:
    """Create an empty index with the document schema if none exists. Returns whether it was created."""
    return files.write_once(spark, index, _empty_documents(spark).write.parquet)


def reserve_sequence_range(spark: SparkSession, index: str, job_id: str) -> int:
    """Reserve a non-overlapping ``doc_seq`` range for a job and return its first value.

    A new job reserves the next range above all stored documents and earlier reservations, and reuses it on
    later runs. The first job on an empty index starts at 0. Start new jobs on the same index one at a time.
    """
    created = create_index(spark, index)
    job_hash = hashlib.sha256(job_id.encode()).hexdigest()
    ranges = dict(
        posixpath.basename(path).split("-")
        for path in files.glob_paths(spark, f"{index}/_ranges/*")
    )
    if job_hash not in ranges:
        max_seq = (
            None
            if created
            else read_index(spark, index).agg(F.max("doc_seq")).first()[0]
        )
        used_ranges = [
            -1,
            *map(int, ranges.values()),
            *([] if max_seq is None else [max_seq // SEQUENCE_RANGE]),
        ]
        ranges[job_hash] = max(used_ranges) + 1
        files.make_folder(spark, f"{index}/_ranges/{job_hash}-{ranges[job_hash]}")
    return int(ranges[job_hash]) * SEQUENCE_RANGE


def append_to_index(documents: DataFrame, index: str, load_id: str) -> bool:
    """Append documents unless the index already has this load ID. Returns whether they were appended."""
    return append_load(_stored(documents), index, load_id, partition_by=[MONTH])


def write_new_index(documents: DataFrame, index: str) -> DataFrame:
    """Write documents, including any extra columns, as a new index and read them back.

    The write is atomic and never overwrites an existing index.
    """
    spark = documents.sparkSession
    writer = _with_month(documents).write.partitionBy(MONTH)
    if not files.write_once(
        spark, index, lambda path: writer.parquet(load_path(path, "initial"))
    ):
        raise FileExistsError(f"The index {index} exists already")
    return read_table(spark, index, documents.schema)


def append_monthly(
    documents: DataFrame, root: str, load_id: str, prefix: str = "messages"
) -> None:
    """Append each document to the index for its UTC month under ``root``, creating the index if needed.

    Indexes are named like ``messages_2024_03``; documents without a timestamp go to ``undated_messages``.
    All indexes are written in a single pass. Retrying a load adds only the missing partitions.
    """
    spark = documents.sparkSession
    with files.staging_folder(spark, root) as staging_path:
        _stored(documents).write.partitionBy(MONTH).parquet(staging_path)
        for staged_partition in files.glob_paths(spark, f"{staging_path}/{MONTH}=*"):
            month = staged_partition.rpartition("=")[2]
            index_name = f"undated_{prefix}"
            if month.isdigit():
                index_name = f"{prefix}_{int(month) // 100:04d}_{int(month) % 100:02d}"
            target = f"{load_path(f'{root}/{index_name}', load_id)}/{MONTH}={month}"
            if not files.exists(spark, target):
                files.move(spark, staged_partition, target)


def compact_loads(spark: SparkSession, index: str) -> int:
    """Compact loads added since the last compaction into large, time-ordered files. Returns the load count.

    Jobs can keep appending to and streaming from the index. A compaction is committed atomically with a manifest
    of the loads it covers, after which :func:`read_index` neither lists nor opens their files. The original files
    are retained for streaming readers, so the documents are stored twice.
    """
    compactions = _list_compactions(spark, index)
    # Skip empty loads: in a monthly index, the load directory is created just before its data is moved in.
    loads = [
        path
        for path in _list_uncompacted_loads(spark, index, compactions)
        if files.glob_paths(spark, f"{path}/*")
    ]

    def write_compaction(staging_path: str) -> None:
        documents = read_folders(spark, loads, DOCUMENT).repartitionByRange(
            index_millis(col("timestamp")), "doc_seq"
        )
        _with_month(documents).write.partitionBy(MONTH).parquet(staging_path)
        manifest_df = spark.createDataFrame(
            [(posixpath.basename(path),) for path in loads], "name string"
        )
        manifest_df.coalesce(1).write.parquet(f"{staging_path}/{_COMPACTED_LOADS}")

    # Compactions are numbered, so only one of two concurrent runs can commit.
    target = load_path(f"{index}/{_COMPACTIONS}", str(len(compactions)))
    return (
        len(loads) if loads and files.write_once(spark, target, write_compaction) else 0
    )


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """Read an index's documents with their ``month`` partition value, which is null for unpartitioned files."""

    def read_paths(*paths: str, **options: str) -> DataFrame:
        return spark.read.schema(DOCUMENT).options(**options).parquet(*paths)

    compactions = _list_compactions(spark, index)
    documents = (
        read_paths(*compactions, basePath=f"{index}/{_COMPACTIONS}")
        if compactions
        else read_paths(index)
    )
    if compactions and (
        uncompacted_loads := _list_uncompacted_loads(spark, index, compactions)
    ):
        documents = documents.unionByName(
            read_paths(*uncompacted_loads, basePath=index), allowMissingColumns=True
        )
    # Spark ignores files next to partition directories, such as those of an originally unpartitioned index.
    if (compactions or MONTH in documents.columns) and (
        root_files := files.glob_paths(spark, f"{index}/*.parquet")
    ):
        documents = documents.unionByName(
            read_paths(*root_files), allowMissingColumns=True
        )
    month = col(MONTH) if MONTH in documents.columns else lit(None)
    return documents.select(*DOCUMENT.fieldNames(), month.cast("int").alias(MONTH))


def scan_indexes(spark: SparkSession, pattern: str) -> DataFrame:
    """Union the documents of all indexes matching a glob pattern such as ``/data/messages*``.

    ``index_name`` identifies each document's source index. The result is empty if no index matches.
    """
    indexes = {
        path: posixpath.basename(path) for path in files.glob_paths(spark, pattern)
    }
    index_dfs = [
        read_index(spark, path).withColumn("index_name", lit(name))
        for path, name in indexes.items()
        if not name.startswith(("_", "."))
    ]
    if not index_dfs:
        null_columns = {
            MONTH: lit(None).cast("int"),
            "index_name": lit(None).cast("string"),
        }
        return _empty_documents(spark).withColumns(null_columns)
    return reduce(DataFrame.unionByName, index_dfs)


def _list_compactions(spark: SparkSession, index: str) -> list[str]:
    return (
        files.glob_paths(spark, f"{index}/{_COMPACTIONS}/load=*")
        if files.is_folder(spark, index)
        else []
    )


def _list_uncompacted_loads(
    spark: SparkSession, index: str, compactions: list[str]
) -> list[str]:
    # Safe to collect: there is one name per load directory, so this is no larger than the index listing.
    names = read_folders(
        spark,
        [f"{path}/{_COMPACTED_LOADS}" for path in compactions],
        StructType.fromDDL("name string"),
    )
    compacted = {row.name for row in names.collect()}
    return [
        path
        for path in files.glob_paths(spark, f"{index}/load=*")
        if posixpath.basename(path) not in compacted
    ]


def _stored(documents: DataFrame) -> DataFrame:
    return _with_month(documents.select(*DOCUMENT.fieldNames()).to(DOCUMENT))


def _with_month(documents: DataFrame) -> DataFrame:
    return documents.withColumn(MONTH, utc_month(index_millis(col("timestamp"))))


def _empty_documents(spark: SparkSession) -> DataFrame:
    return spark.range(0).to(DOCUMENT)
