"""Test data builders and result comparison helpers. All chat content in the tests is synthetic."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chatdigest import schemas
from chatdigest.functions.text import ENGLISH_STOP_WORDS
from chatdigest.functions.times import UNIX_EPOCH
from chatdigest.sources import files

TABLE_SCHEMAS = {
    "message_index": schemas.DOCUMENT,
    "topic_records": schemas.TOPIC_RECORD,
    "chat_messages": schemas.MESSAGE,
    "bot_updates": schemas.UPDATE,
    "send_receipts": schemas.RECEIPT,
    "theme_labels": schemas.THEME_LABEL,
    "stop_words": schemas.STOP_WORD,
}

NOON = 1_709_294_400  # 2024-03-01T12:00:00Z


def to_datetime(seconds):
    return None if seconds is None else UNIX_EPOCH + timedelta(seconds=seconds)


def format_index_time(seconds, offset_hours=1):
    """Format Unix seconds as an index timestamp string."""
    local_time = to_datetime(seconds + 3600 * offset_hours)
    offset = f"{offset_hours:+03d}" if offset_hours else "Z"
    return (
        f"{local_time:%Y-%m-%dT%H:%M:%S}.{local_time.microsecond // 1000:03d}{offset}"
    )


def message(id_message=1, text="Build fixed", **fields):
    sender = {"username": "ada", "id_sender": 7}
    defaults = {
        "sender": sender,
        "chat": "ops",
        "id_chat": -1001,
        "timestamp": float(NOON),
    }
    return {"id_message": id_message, "text": text, **defaults, **fields}


def document(doc_seq, seconds=NOON, **fields):
    row = {
        **message(doc_seq),
        "doc_seq": doc_seq,
        "timestamp": format_index_time(seconds),
        "summary": "fixed",
        **fields,
    }
    lengths = {
        f"{name}_length": None if row[name] is None else len(row[name])
        for name in ("text", "summary")
    }
    return {**lengths, **row}


def make_topic_record(offset, payload, appended_seconds=NOON):
    """Build a topic record from a message dict or a raw string payload."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "record_offset": offset,
        "appended_at": to_datetime(appended_seconds),
        "value": None if text is None else text.encode(),
    }


def post(
    message_id,
    text="Build fixed",
    chat=-1001,
    sender=7,
    reply_to=None,
    seconds=NOON,
    **fields,
):
    return {
        "message_id": message_id,
        "text": text,
        "date": to_datetime(seconds),
        "from_user": (
            None if sender is None else {"id": sender, "username": f"user{sender}"}
        ),
        "chat": (
            chat
            if chat is None or isinstance(chat, dict)
            else {"id": chat, "title": "ops"}
        ),
        "reply_to_message_id": reply_to,
        **fields,
    }


def receipt(receipt_id, id_message, status_code=200, seconds=NOON, chat=-1001):
    message_key = {"chat_id": chat, "reply_to_message_id": id_message}
    return {
        "receipt_id": receipt_id,
        **message_key,
        "sent_at": to_datetime(seconds),
        "status_code": status_code,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name, rows) -> DataFrame:
    """Create a DataFrame from dicts using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_stream_input(input_dir, table_name, rows):
    """Atomically add a new Parquet file to a streaming source directory."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), f"{input_dir}/.{filename}")
    Path(f"{input_dir}/.{filename}").rename(f"{input_dir}/{filename}")
    return str(input_dir)


def write_dataset(data_dir, **tables) -> str:
    """Write all input tables. Omitted tables are empty, except ``stop_words``, which defaults to English."""
    tables.setdefault("stop_words", [{"word": word} for word in ENGLISH_STOP_WORDS])
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def sorted_rows(result, *columns) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def assert_results_equal(result, expected):
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    result, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (result, expected)
    )
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(result) == len(expected)
    for row, expected_row in zip(sorted_rows(result), sorted_rows(expected)):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"


def evaluate(spark, column_fn, values, data_type="string") -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(column_fn(df["value"])).toArrow().column(0).to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def crash_after_load(path_part="/load="):
    """Inject a crash between publishing the first load and committing its batch, and expect the stream to fail."""
    original_move = files.move

    def move_then_crash(spark, source, target):
        original_move(spark, source, target)
        if path_part in target:
            raise ConnectionError("made-up crash")

    with patch.object(files, "move", move_then_crash), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        yield


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given files so that a job fails if it reads any of them."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def _sort_key(row):
    def normalize(value):
        if isinstance(value, dict):
            return _sort_key(value.values())
        if isinstance(value, float):
            return (1, 0.0) if math.isnan(value) else (0, float(f"{value:.13g}"))
        return value

    return [(value is not None, normalize(value)) for value in row]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
