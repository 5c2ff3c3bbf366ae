"""Sharding by consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring. A row is assigned to the next node clockwise
from its key's hash, skipping nodes whose shards are full. No shard exceeds its capacity,
and changing the number of shards or rows reassigns few rows.

Rows are assigned in ring order, so planning the assignment only requires the row count
of each arc of the ring.
"""

import hashlib
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from chatdigest.llm.batches import step_function
from chatdigest.operators.ordered import with_sorted_row_number
from chatdigest.sources.scratch import materialize, stored


@stored
def assign_shards(
    rows: DataFrame,
    shards: int,
    key: Column | str = "doc_id",
    tie_break: Column | str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Slots are consecutive from 0 within each shard.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With no slack, row counts
    differ by at most one; more slack means fewer reassigned rows. Rows with equal keys, including null, go to
    the same shard until it is full, then overflow in ``tie_break`` order. Duplicate rows each get their own
    slot, and empty input produces empty output.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs at least one shard, one virtual node and a slack that isn't negative"
        )
    node_hashes, node_shards = zip(*build_hash_ring(shards, virtual_nodes))
    lookup_arc = step_function(node_hashes, arc=[*range(1, len(node_hashes)), 0])
    row = struct("*").dropFields("shard", "slot")
    hashed_df = rows.select(
        row.alias("row"), xxhash64(key).alias("point"), struct(tie_break).alias("tie")
    )
    ring_df = materialize(hashed_df.withColumn("arc", lookup_arc("point")["arc"]))

    arc_sizes = dict(ring_df.groupBy("arc").count().collect())
    ranges = _assign_shard_ranges(
        arc_sizes, node_shards, shard_capacities(sum(arc_sizes.values()), shards, slack)
    )
    starts, target_shards, slot_offsets = zip(*ranges or [(0, 0, 0)])
    shard_range = step_function(starts, shard=target_shards, shift=slot_offsets)(
        "position"
    )
    assigned_df = with_sorted_row_number(
        ring_df, ["arc", "point", "tie"], "position"
    ).withColumn("run", shard_range)
    slot = col("position") - col("run.shift")
    return assigned_df.select(
        "row.*", col("run.shard").cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with rows sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the virtual nodes as sorted (hash, shard) pairs. A shard's hashes don't depend on the other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack:
        return [math.ceil((1 + slack) * total_rows / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def _assign_shard_ranges(
    arc_sizes: Mapping[int, int], node_shards: tuple[int, ...], capacities: list[int]
) -> list[tuple[int, int, int]]:
    """Assign contiguous row ranges to shards, returning (start position, shard, position minus slot) tuples."""
    ranges = []
    loads = [0] * len(capacities)
    position = 0
    for node, remaining in sorted(arc_sizes.items()):
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if n_assigned := min(remaining, capacities[shard] - loads[shard]):
                ranges.append((position, shard, position - loads[shard]))
                loads[shard] += n_assigned
                position += n_assigned
                remaining -= n_assigned
            node += 1
    return ranges
