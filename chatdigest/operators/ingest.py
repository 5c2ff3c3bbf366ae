"""Convert raw updates to messages, and serialize messages to and from topic payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros

from chatdigest.functions.payloads import chat_name, encode_message, parse_message
from chatdigest.functions.times import epoch_seconds
from chatdigest.operators.rows import with_column_once


def filter_text_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that contain a new message with non-null (possibly empty) text."""
    return updates.filter(col("message.text").isNotNull())


def updates_to_messages(updates: DataFrame) -> DataFrame:
    """Return one message record for each update that contains a new text message."""
    sender = struct(
        col("message.from_user.username"),
        col("message.from_user.id").alias("id_sender"),
    )
    return filter_text_updates(updates).select(
        col("message.message_id").alias("id_message"),
        col("message.text"),
        sender.alias("sender"),
        chat_name(col("message.chat")).alias("chat"),
        col("message.chat.id").alias("id_chat"),
        epoch_seconds(col("message.date")).alias("timestamp"),
    )


def message_versions(updates: DataFrame) -> DataFrame:
    """Extract every original and edited version of each message's text from the updates."""

    def build_version(field: str, edited: bool) -> Column:
        edit_date = col(f"{field}.edit_date") if edited else lit(None).cast("timestamp")
        return struct(
            col(f"{field}.chat.id").alias("id_chat"),
            col(f"{field}.message_id").alias("id_message"),
            lit(edited).alias("edited"),
            unix_micros(edit_date).alias("edit_us"),
            col(f"{field}.text").alias("text"),
        )

    versions = array(
        build_version("message", edited=False),
        build_version("edited_message", edited=True),
    )
    return updates.select("update_id", inline(versions)).dropna(
        subset=["id_chat", "id_message", "text"]
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Serialize messages as topic payloads in a binary ``value`` column."""
    return messages.select(encode_message().alias("value"))


def with_message(records: DataFrame) -> DataFrame:
    """Add each topic record's parsed ``message``, which is null if the payload is malformed."""
    return with_column_once(records, "message", parse_message(col("value")))


def decode_messages(
    records: DataFrame, keep: tuple[str, ...] = ("record_offset",)
) -> DataFrame:
    """Decode one message per topic record, passing through the ``keep`` columns. Malformed payloads yield nulls."""
    return with_message(records).select(*keep, "message.*")


def flatten_sender(messages: DataFrame) -> DataFrame:
    """Replace the ``sender`` struct with top-level ``username`` and ``id_sender`` columns."""
    return messages.select(
        *("sender.*" if name == "sender" else name for name in messages.columns)
    )
