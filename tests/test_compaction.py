"""Tests for compacting an index that is still receiving appends. All messages are synthetic."""

from pathlib import Path

from chatdigest.schemas import DOCUMENT
from chatdigest.sources.index import (
    compact_loads,
    append_to_index,
    create_index,
    read_index,
)
from chatdigest.sources.tables import stream_table
from tests.support import (
    write_stream_input,
    assert_results_equal,
    document,
    make_df,
    sorted_rows,
    unreadable,
)


def append(spark, index_path, load_id, *rows):
    return append_to_index(make_df(spark, "message_index", rows), index_path, load_id)


def numbers(documents_df):
    return [doc_seq for (doc_seq,) in sorted_rows(documents_df, "doc_seq")]


def test_read_skips_compacted_loads_and_includes_new_loads(spark, work):
    index_path = write_stream_input(f"{work}/index", "message_index", [document(0)])
    append(spark, index_path, "a", document(1), document(2, timestamp=None))
    append(spark, index_path, "b", document(3, seconds=0))
    append(spark, index_path, "empty")
    before_compaction = read_index(spark, index_path).toArrow()
    assert [compact_loads(spark, index_path), compact_loads(spark, index_path)] == [
        3,
        0,
    ]
    with unreadable(Path(index_path).glob("load=*/*/*.parquet")):
        assert_results_equal(read_index(spark, index_path), before_compaction)
        assert not append(spark, index_path, "a", document(1))
        assert append(spark, index_path, "c", document(4))
        assert numbers(read_index(spark, index_path)) == [0, 1, 2, 3, 4]
        assert compact_loads(spark, index_path) == 1
        assert numbers(read_index(spark, index_path)) == [0, 1, 2, 3, 4]
        assert numbers(read_index(spark, index_path).filter("month = 202403")) == [1, 4]


def test_stream_reads_each_document_once_across_compactions(spark, work):
    index_path, seen = f"{work}/index", []
    create_index(spark, index_path)
    assert compact_loads(spark, index_path) == 0
    for doc_seq in range(2):
        append(spark, index_path, f"batch-{doc_seq}", document(doc_seq))
        compact_loads(spark, index_path)
        writer = stream_table(spark, index_path, DOCUMENT).writeStream.option(
            "checkpointLocation", f"{work}/checkpoint"
        )
        query = (
            writer.foreachBatch(lambda batch_df, _: seen.extend(numbers(batch_df)))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    assert seen == [0, 1]


def test_compaction_skips_in_progress_load(spark, work):
    Path(f"{work}/index/load=coming").mkdir(parents=True)
    append(spark, f"{work}/index", "done", document(1))
    assert compact_loads(spark, f"{work}/index") == 1
    assert numbers(read_index(spark, f"{work}/index")) == [1]
