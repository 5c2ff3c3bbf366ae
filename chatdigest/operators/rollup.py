"""Daily rollup for the activity and length panels, updated incrementally from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, try_divide, year, zeroifnull
from pyspark.sql.types import DateType, LongType, StringType

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.functions.times import DEFAULT_ZONE, local_date
from chatdigest.operators.documents import timed
from chatdigest.operators.enrich import records_to_documents
from chatdigest.schemas import record
from chatdigest.sources.keyed import KeyedTable
from chatdigest.sources.scratch import materialize, scratch_scope

_KEY_COLUMNS = ["day", "chat"]

# Store sums and counts, since averages aren't additive.
_TOTAL_COLUMNS = ["doc_count", "text_chars", "texts", "summary_chars", "summaries"]
_SCHEMA = record(
    month=LongType(),
    day=DateType(),
    chat=StringType(),
    **dict.fromkeys(_TOTAL_COLUMNS, LongType()),
)


class DailyRollup:
    """Document counts and lengths per local day and chat name, partitioned so a batch reads only its own months."""

    def __init__(self, spark: SparkSession, path: str, zone: str = DEFAULT_ZONE):
        self._table = KeyedTable(
            spark, path, _SCHEMA, ["month", *_KEY_COLUMNS], part="month"
        )
        self._zone = zone

    def seed(self, index: DataFrame) -> None:
        """Backfill the rollup from an index. Does nothing if the rollup is already populated."""
        if self._table.is_new():
            self._fold_in(index, "seed")

    def add(
        self, records: DataFrame, load_id: str, summarizer: Summarizer = lead_summary
    ) -> None:
        """Add all the given topic records to the rollup, unless ``load_id`` has already been applied."""
        self._fold_in(records_to_documents(records, summarizer, self._zone), load_id)

    def read(self) -> DataFrame:
        """Return the document count and the average text and summary lengths per day and chat name."""
        return self._table.read().select(
            *_KEY_COLUMNS,
            "doc_count",
            try_divide("text_chars", "texts").alias("avg_text_length"),
            try_divide("summary_chars", "summaries").alias("avg_summary_length"),
        )

    def _fold_in(self, documents: DataFrame, load_id: str) -> None:
        day = local_date(col("event_ms"), self._zone).alias("day")
        increments = (
            timed(documents.filter(col("chat").isNotNull()))
            .groupBy(day, "chat")
            .agg(
                count("*").alias("doc_count"),
                F.sum("text_length").alias("text_chars"),
                count("text_length").alias("texts"),
                F.sum("summary_length").alias("summary_chars"),
                count("summary_length").alias("summaries"),
            )
        )
        with scratch_scope(documents.sparkSession):
            increments = materialize(
                increments.withColumn("month", year("day") * 100 + month("day"))
            )
            # Safe to collect, since the number of distinct months is small.
            existing = self._table.read(
                [row.month for row in increments.select("month").distinct().collect()]
            )
            joined = increments.alias("new").join(
                existing.alias("old"), ["month", *_KEY_COLUMNS], "left"
            )
            totals = [
                (zeroifnull(f"new.{name}") + zeroifnull(f"old.{name}")).alias(name)
                for name in _TOTAL_COLUMNS
            ]
            self._table.upsert(joined.select("month", *_KEY_COLUMNS, *totals), load_id)
