"""The text log: UTF-8 files with one human-readable line per enriched message."""

from pyspark.sql import DataFrame, SparkSession

from chatdigest.functions.payloads import format_log_line
from chatdigest.sources.tables import append_load


def append_log(enriched_df: DataFrame, log_path: str, load_id: str) -> bool:
    """Append one line per message unless the log already has this load ID. Existing lines are preserved."""
    return append_load(
        enriched_df.select(format_log_line().alias("line")),
        log_path,
        load_id,
        file_format="text",
    )


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read a log into a DataFrame with a single ``line`` column."""
    return spark.read.text(log_path, lineSep="\n", recursiveFileLookup=True).toDF(
        "line"
    )
