"""Explicit schemas for every pipeline stage. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_MESSAGE_FIELDS = {
    "id_message": IntegerType(),
    "text": StringType(),
    "sender": record(username=StringType(), id_sender=LongType()),
    "chat": StringType(),
    "id_chat": LongType(),
}

_POST_FIELDS = {
    "message_id": IntegerType(),
    "text": StringType(),
    "date": TimestampType(),
    "from_user": record(id=LongType(), username=StringType()),
    "chat": record(
        id=LongType(),
        title=StringType(),
        first_name=StringType(),
        last_name=StringType(),
    ),
    "reply_to_message_id": IntegerType(),
}

# Message ids are only unique within a chat, so a composite key is required.
MESSAGE_KEY = ("id_chat", "id_message")

# A raw update from the chat service: a new message, an edit, or neither.
UPDATE = record(
    update_id=LongType(),
    message=record(**_POST_FIELDS),
    edited_message=record(**_POST_FIELDS, edit_date=TimestampType()),
)

# The JSON payload of a topic record. The timestamp is in Unix seconds.
MESSAGE = record(**_MESSAGE_FIELDS, timestamp=DoubleType())

TOPIC_RECORD = record(
    record_offset=LongType(), appended_at=TimestampType(), value=BinaryType()
)

# A row of the index. doc_seq is its arrival sequence number; the timestamp is local time with a UTC offset.
DOCUMENT = record(
    doc_seq=LongType(),
    **_MESSAGE_FIELDS,
    timestamp=StringType(),
    summary=StringType(),
    text_length=IntegerType(),
    summary_length=IntegerType(),
)

REPLY = record(
    doc_seq=LongType(),
    chat_id=LongType(),
    reply_to_message_id=IntegerType(),
    text=StringType(),
    event_ms=LongType(),
)

# The chat service's response to one reply delivery attempt.
RECEIPT = record(
    receipt_id=LongType(),
    chat_id=LongType(),
    reply_to_message_id=IntegerType(),
    sent_at=TimestampType(),
    status_code=IntegerType(),
)

THEME_LABEL = record(doc_seq=LongType(), theme=StringType())

STOP_WORD = record(word=StringType())
