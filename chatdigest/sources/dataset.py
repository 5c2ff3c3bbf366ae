"""Readers for the input tables stored under a common root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatdigest import schemas
from chatdigest.sources.index import read_index
from chatdigest.sources.tables import read_table

# Stop words are embedded in every query plan that uses them, so the list size is capped.
MAX_STOP_WORDS = 10_000


def read_stop_words(spark: SparkSession, path: str) -> list[str]:
    """Read a stop word table into a sorted list."""
    stop_words_df = read_table(spark, path, schemas.STOP_WORD).dropna()
    rows = stop_words_df.orderBy("word").limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(
            f"{path} has more than {MAX_STOP_WORDS} words, which is no stop list"
        )
    return [row.word for row in rows]


@dataclass(frozen=True)
class Dataset:
    """Input tables stored at ``<root>/<name>.parquet``, each as a file or a directory."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table_name}.parquet"

    def index(self) -> DataFrame:
        """Read the documents in the message index."""
        return read_index(self.spark, self.path("message_index"))

    def topic(self) -> DataFrame:
        """Read the archived records of the message topic."""
        return read_table(self.spark, self.path("topic_records"), schemas.TOPIC_RECORD)

    def messages(self) -> DataFrame:
        """Read the message records that have not been summarised yet."""
        return read_table(self.spark, self.path("chat_messages"), schemas.MESSAGE)

    def updates(self) -> DataFrame:
        """Read the raw updates from the chat service."""
        return read_table(self.spark, self.path("bot_updates"), schemas.UPDATE)

    def receipts(self) -> DataFrame:
        """Read the chat service's responses to reply delivery attempts."""
        return read_table(self.spark, self.path("send_receipts"), schemas.RECEIPT)

    def theme_labels(self) -> DataFrame:
        """Read the theme labels that readers assigned to documents."""
        return read_table(self.spark, self.path("theme_labels"), schemas.THEME_LABEL)

    def stop_words(self) -> list[str]:
        """Read the stop words excluded from analysed fields."""
        return read_stop_words(self.spark, self.path("stop_words"))
