"""Find forest roots and connected components using iterative joins and aggregations.

Each iteration is materialized to shared storage, which truncates the lineage and limits recomputation
after an executor failure to one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from chatdigest.operators.joins import salted_lookup
from chatdigest.sources.scratch import materialize

_ANCESTOR_SCHEMA = "scope bigint, node bigint, root bigint, depth bigint, above bigint"


def find_roots(links: DataFrame, block_size: int = 8192) -> DataFrame:
    """Return the ``root`` and ``depth`` of every node in a forest of arbitrary depth.

    ``links`` has one row per ``scope`` and ``node``, with its ``parent`` in that scope. A parent
    is valid only if it exists and has a smaller ID than the node, which also rules out cycles.

    Most links connect nearby IDs, so blocks of ``block_size`` consecutive IDs are first resolved in
    memory. Only the targets of cross-block links are then self-joined (pointer jumping), with
    each join doubling the distance covered.
    """
    parent = when(col("parent") < col("node"), col("parent")).otherwise(col("node"))
    nodes = links.select("scope", "node", parent.alias("parent"))
    blocks = nodes.repartition("scope", expr(f"node div {int(block_size)}"))
    ancestors = materialize(
        blocks.sortWithinPartitions("scope", "node").mapInPandas(
            _make_local_roots_task(), _ANCESTOR_SCHEMA
        )
    )

    is_unresolved = col("above") != col("root")
    if not ancestors.where(is_unresolved).isEmpty():
        boundary_keys = (
            ancestors.where(is_unresolved)
            .select("scope", col("above").alias("node"))
            .distinct()
        )
        boundary_nodes = materialize(
            ancestors.join(boundary_keys, ["scope", "node"], "left_semi")
        )
        while not boundary_nodes.where(is_unresolved).isEmpty():
            boundary_nodes = materialize(_jump_pointers(boundary_nodes, boundary_nodes))
        ancestors = _jump_pointers(ancestors, boundary_nodes)
    return ancestors.drop("above")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with the smallest node ID in its ``component``.

    Each iteration links every node to its smallest neighbour and contracts each tree to its root.
    Any two iterations halve a component's node count, regardless of its diameter. Before edges are
    materialized, each batch is reduced to star graphs with the same connectivity, which saves most iterations.
    """

    def simplify_edges(pairs: DataFrame) -> DataFrame:
        distinct_edges = pairs.where(col("a") != col("b")).select("a", "b").distinct()
        return materialize(
            distinct_edges.mapInPandas(
                _make_local_components_task(), "a bigint, b bigint"
            )
        )

    def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        lookup = labels.select(col("node").alias(column), col("root").alias("_label"))
        joined = salted_lookup(df, lookup, [column], df.columns)
        return joined.withColumn(column, coalesce("_label", column)).drop("_label")

    levels = []
    edges = simplify_edges(edges)
    while not edges.isEmpty():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a")
        parent_links = (
            endpoints.groupBy("node")
            .agg(F.min("a").alias("parent"))
            .withColumn("scope", lit(0))
        )
        roots = materialize(find_roots(parent_links).select("node", "root"))
        levels.append(roots)
        edges = simplify_edges(relabel(relabel(edges, "a", roots), "b", roots))

    labels = levels.pop() if levels else edges.toDF("node", "root")
    for roots in reversed(levels):
        labels = relabel(roots, "root", labels)
    return labels.select("node", col("root").alias("component"))


def _make_local_roots_task():
    """Return a ``mapInPandas`` function that follows parent pointers within each batch.

    ``root`` is the furthest ancestor in the batch. ``above`` is its parent, or the root itself if it has none.
    """

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scope, node, parent = (
                batch[name].to_numpy("int64") for name in ("scope", "node", "parent")
            )
            parent_idx = pd.MultiIndex.from_arrays([scope, node]).get_indexer(
                pd.MultiIndex.from_arrays([scope, parent])
            )
            row_idx = np.arange(len(batch))
            root_idx = np.where(parent_idx < 0, row_idx, parent_idx)
            depth = (root_idx != row_idx).astype("int64")
            while (root_idx[root_idx] != root_idx).any():
                depth = depth + depth[root_idx]
                root_idx = root_idx[root_idx]
            yield pd.DataFrame(
                dict(
                    scope=scope,
                    node=node,
                    root=node[root_idx],
                    depth=depth,
                    above=parent[root_idx],
                )
            )

    return find_local_roots


def _make_local_components_task():
    """Return a ``mapInPandas`` function that links each node ``b`` to the smallest node ``a`` reachable in its batch."""

    def reduce_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, endpoints = np.unique(batch.to_numpy("int64"), return_inverse=True)
            endpoints = endpoints.reshape(-1, 2)
            root_idx = np.arange(len(nodes))
            while (endpoints[:, 0] != endpoints[:, 1]).any():
                np.minimum.at(root_idx, endpoints.max(axis=1), endpoints.min(axis=1))
                while (root_idx[root_idx] != root_idx).any():
                    root_idx = root_idx[root_idx]
                endpoints = root_idx[endpoints]
            yield pd.DataFrame({"a": nodes[root_idx], "b": nodes})[
                nodes[root_idx] != nodes
            ]

    return reduce_to_stars


def _jump_pointers(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Extend each unresolved path by its ``above`` node's path in ``ancestors``, or mark it resolved if unmatched."""
    is_unresolved = col("above") != col("root")
    next_hops = ancestors.select(
        "scope",
        col("node").alias("above"),
        struct("root", "depth", "above").alias("onward"),
    )
    extended = salted_lookup(
        nodes.where(is_unresolved), next_hops, ["scope", "above"], ["node"]
    ).select(
        "scope",
        "node",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + zeroifnull(col("onward.depth") + 1)).alias("depth"),
        coalesce("onward.above", "root").alias("above"),
    )
    return nodes.where(~is_unresolved).unionByName(extended)
