"""The message topic, backed by Kafka or by a Parquet table of records.

A topic is addressed as ``kafka://host:port[,host:port]/name`` or by the table's path. Kafka requires
Spark's ``spark-sql-kafka`` package on the classpath.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from chatdigest.operators.ordered import with_row_number
from chatdigest.schemas import TOPIC_RECORD
from chatdigest.sources import files
from chatdigest.sources.scratch import scratch_scope
from chatdigest.sources.tables import (
    MAX_FILE_AGE,
    append_load,
    load_path,
    read_table,
    stream_table,
)

_MAX_KAFKA_PARTITIONS = 100_000


def is_kafka(topic: str) -> bool:
    """Return whether a topic address is a Kafka URI rather than a table path."""
    return topic.startswith("kafka://")


def kafka_options(
    topic: str, writing: bool = False, records_per_batch: int | None = None
) -> dict[str, str]:
    """Build the connector options for writing to a Kafka topic or reading it from the earliest offset."""
    uri = urlsplit(topic)
    topic_name = uri.path.strip("/")
    if not uri.netloc or not topic_name:
        raise ValueError(f"Expected kafka://host:port/name, got {topic!r}")
    topic_options = (
        {"topic": topic_name}
        if writing
        else {"subscribe": topic_name, "startingOffsets": "earliest"}
    )
    rate_limit_options = (
        {"maxOffsetsPerTrigger": str(records_per_batch)} if records_per_batch else {}
    )
    return {
        "kafka.bootstrap.servers": uri.netloc,
        **topic_options,
        **rate_limit_options,
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records with globally unique offsets that preserve per-partition order."""
    return kafka_df.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias(
            "record_offset"
        ),
        col("timestamp").alias("appended_at"),
        "value",
    )


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all records currently in a topic as a batch."""
    if is_kafka(topic):
        return from_kafka(
            spark.read.format("kafka").options(**kafka_options(topic)).load()
        )
    return read_table(spark, topic, TOPIC_RECORD)


def topic_source(
    spark: SparkSession,
    topic: str,
    files_per_batch: int | None = None,
    records_per_batch: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Stream a topic from the earliest offset. Batches are limited by file count (table) or record count (Kafka)."""
    if is_kafka(topic):
        reader = spark.readStream.format("kafka").options(
            **kafka_options(topic, records_per_batch=records_per_batch)
        )
        # Split offset ranges so that even a single-partition topic uses every core.
        return from_kafka(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )
    return stream_table(spark, topic, TOPIC_RECORD, files_per_batch, max_file_age)


class TopicWriter:
    """Appends keyless payloads to a topic.

    Table writes are exactly-once per load and require a single writer at a time. Kafka writes are at-least-once.
    """

    def __init__(self, spark: SparkSession, topic: str):
        self._topic = topic
        # Path to scan for the maximum offset: the whole table at first, then the most recently written load.
        self._newest = topic
        self._next_offset = 0
        if not is_kafka(topic):
            files.make_folder(spark, topic)

    def append(self, payloads: DataFrame, load_id: str) -> None:
        """Append the ``value`` column, with offsets continuing from the topic's current maximum."""
        if is_kafka(self._topic):
            options = kafka_options(self._topic, writing=True)
            payloads.select("value").write.format("kafka").options(**options).save()
            return
        self._pass_stored_offsets(payloads.sparkSession)
        with scratch_scope(payloads.sparkSession):
            records = with_row_number(payloads.select("value"), "number").select(
                (col("number") + self._next_offset).alias("record_offset"),
                current_timestamp().alias("appended_at"),
                "value",
            )
            if append_load(records, self._topic, load_id):
                self._newest = load_path(self._topic, load_id)

    def _pass_stored_offsets(self, spark: SparkSession) -> None:
        records = read_topic(spark, self._newest)
        max_offset = (
            records.agg(F.max("record_offset")).first()[0]
            if files.count_input_files(records)
            else None
        )
        if max_offset is not None:
            self._next_offset = max_offset + 1
