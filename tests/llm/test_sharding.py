"""Tests for the balance and stability of consistent-hash sharding, using synthetic texts."""

import zlib
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from chatdigest.llm import queries
from chatdigest.llm.sharding import (
    assign_shards,
    shard_capacities,
    build_hash_ring,
    write_shards,
)
from tests.support import read_rows, sorted_rows


def shard_sizes(assigned):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    shard_slots = sorted_rows(assigned, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    return list(sizes.values())


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_ring_traversal(spark, as_if_large, slack):
    df = spark.range(1003).toDF("doc_id").withColumn("hashed", xxhash64("doc_id"))
    node_hashes, owners = zip(*build_hash_ring(7, 3))
    capacity = shard_capacities(1003, 7, slack)
    expected = {}
    for node, _, doc_id in sorted(
        (bisect_right(node_hashes, key_hash) % 21, key_hash, key)
        for key, key_hash in sorted_rows(df)
    ):
        shard = next(
            owners[(node + step) % 21]
            for step in range(21)
            if capacity[owners[(node + step) % 21]]
        )
        capacity[shard] -= 1
        expected[doc_id] = shard
    assigned = assign_shards(df, 7, virtual_nodes=3, slack=slack)
    assert dict(sorted_rows(assigned, "doc_id", "shard")) == expected
    assert max(shard_sizes(assigned)) == (158 if slack else 144)


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(50_000).toDF("doc_id")
    before, after = (
        sorted_rows(assign_shards(df, n_shards), "doc_id", "shard")
        for n_shards in (24, 25)
    )
    assert sum(old != new for old, new in zip(before, after)) < 0.1 * len(before)


def test_skewed_key_assignment_is_balanced_and_independent_of_partitioning(spark, work):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id) AS text"
    )
    assigned = assign_shards(df, 24, key="text")
    assert shard_sizes(assigned) == [125] * 24
    assert sorted_rows(assign_shards(df.repartition(5), 24, key="text")) == sorted_rows(
        assigned
    )
    write_shards(assigned, f"{work}/shards")
    assert sorted_rows(
        spark.read.parquet(f"{work}/shards").select(assigned.columns)
    ) == sorted_rows(assigned)


def test_handles_edge_case_rows_and_empty_input(odd):
    assigned = assign_shards(odd.withColumn("shard", lit("replaced")), 4)
    assert shard_sizes(assigned) == [3, 3, 2, 2]
    assert sorted_rows(assigned.drop("shard", "slot")) == sorted_rows(odd)
    assert assign_shards(odd.limit(0), 4).isEmpty()


def test_sample_manifest_has_expected_sizes_and_checksums(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    manifest = queries.ring_shards(spark, sample_dir)
    expected = [
        (key, len(texts[key]) + 8, zlib.crc32(texts[key])) for key in sorted(texts)
    ]
    assert sorted_rows(manifest, "doc_id", "size", "text_crc32") == expected
    assert shard_sizes(manifest) == shard_capacities(len(texts), 24, 0)
