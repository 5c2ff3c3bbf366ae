"""JSON serialisation, parsing and log formatting for messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    json_object_keys,
    lit,
    nullif,
    replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from chatdigest.schemas import MESSAGE

_CORRUPT_RECORD_COLUMN = "_flawed_payload"
_MESSAGE_WITH_CORRUPT_RECORD = StructType(
    [*MESSAGE.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
)
_KEEP_NULLS = {"ignoreNullFields": "false"}


def chat_name(chat: Column) -> Column:
    """Return a chat's display name: the group title, falling back to the user's first and last name."""
    full_name = concat_ws(" ", chat["first_name"], chat["last_name"])
    return coalesce(chat["title"], nullif(full_name, lit("")))


def encode_message() -> Column:
    """Serialise a row's message columns as single-line UTF-8 JSON, including null fields."""
    return to_json(struct(*MESSAGE.fieldNames()), _KEEP_NULLS).cast("binary")


def parse_message(payload: Column) -> Column:
    """Parse a JSON payload into a message struct, or return null if it isn't a well-formed JSON object.

    A missing, mistyped or overflowing field becomes null without affecting the other fields.
    """
    json_text = payload.cast("string")
    parsed = from_json(
        json_text,
        _MESSAGE_WITH_CORRUPT_RECORD,
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    # from_json keeps the leading fields of a payload truncated inside the sender struct, so only
    # records flagged as corrupt are parsed again to distinguish invalid fields from malformed JSON.
    def null_if_malformed(message: Column) -> Column:
        is_well_formed = (
            message[_CORRUPT_RECORD_COLUMN].isNull()
            | json_object_keys(json_text).isNotNull()
        )
        return when(is_well_formed, message.dropFields(_CORRUPT_RECORD_COLUMN))

    return transform(array(parsed), null_if_malformed)[0]


def format_log_line() -> Column:
    """Format an enriched message as a single log line of labelled fields, escaping line breaks."""
    fields = {
        "id_message": col("id_message"),
        "text": col("text"),
        "sender": to_json("sender", _KEEP_NULLS),
        "chat": col("chat"),
        "id_chat": col("id_chat"),
        "timestamp": col("timestamp"),
        "Summary": col("summary"),
    }
    parts = [
        concat(lit(f"{label}: "), coalesce(value.cast("string"), lit("null")))
        for label, value in fields.items()
    ]
    line = replace(concat_ws(", ", *parts), lit("\n"), lit("\\n"))
    return replace(line, lit("\r"), lit("\\r"))
