import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from chatdigest.sources.keyed import KeyedTable
from tests.support import sorted_rows


@pytest.fixture(autouse=True, params=[1 << 40, 0], ids=["small base", "large base"])
def both_ways_of_reading(request, monkeypatch):
    monkeypatch.setattr("chatdigest.sources.keyed.LARGE_BASE_BYTES", request.param)


def make_keyed_table(spark, path, **options):
    return KeyedTable(
        spark, path, StructType.fromDDL("key string, value bigint"), ["key"], **options
    )


def upsert(table, load_id, deleted=False, **values):
    columns = {
        "key": list(values),
        "value": pa.array(values.values(), "int64"),
        "deleted": [deleted] * len(values),
    }
    return table.upsert(table.spark.createDataFrame(pa.table(columns)), load_id)


def test_upsert_keeps_latest_value_and_skips_duplicate_load(spark, work):
    table = make_keyed_table(spark, work)
    assert table.is_new()
    assert sorted_rows(table.read()) == []
    assert [
        upsert(table, "z", a=1, b=2),
        upsert(table, "y-z", b=None, c=3),
        upsert(table, "z", a=9),
    ] == [1, 2, 1]
    assert sorted_rows(table.read(versions=True)) == [
        ("a", 1, 1, 1),
        ("b", None, 1, 2),
        ("c", 3, 2, 2),
    ]


def test_precedence_columns_override_upsert_order(spark, work):
    table = make_keyed_table(spark, work, precedence=["value"])
    upsert(table, "first", a=5, b=None, c=1)
    upsert(table, "second", a=4, b=0, c=None)
    assert sorted_rows(table.read()) == [("a", 5), ("b", 0), ("c", 1)]


def test_deleted_key_is_absent_until_reinserted(spark, work):
    table = make_keyed_table(spark, work)
    upsert(table, "first", a=1, b=2)
    upsert(table, "second", deleted=True, a=1, b=2)
    upsert(table, "third", b=3)
    assert sorted_rows(table.read()) == [("b", 3)]


def test_compacted_table_reads_from_snapshot_and_preserves_rows(spark, work):
    table = make_keyed_table(spark, work, compact_every=3)
    upsert(table, "first", a=1, b=2, c=3)
    upsert(table, "second", deleted=True, a=1)
    upsert(table, "third", b=4)
    assert all("snapshot=" in path for path in table.read().inputFiles())
    assert [path.rpartition("-")[2] for path in table.superseded()] == [
        "first",
        "second",
    ]
    assert upsert(table, "third", b=9) == 3
    assert upsert(table, "fourth", c=5) == 4
    assert sorted_rows(table.read(versions=True)) == [("b", 4, 1, 3), ("c", 5, 1, 4)]
