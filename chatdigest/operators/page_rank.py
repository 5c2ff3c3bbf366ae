"""PageRank by block Jacobi iteration.

Dangling nodes distribute their score evenly across all nodes. That only rescales the solution of
``x = 1 + damping * P @ x``, where ``P`` is the transition matrix, so this equation is solved and the
result is normalised once at the end.

Plain power iteration needs over a hundred shuffles, mostly because scores converge slowly within dense
clusters. The graph is therefore partitioned into blocks of bounded size that keep communities together.
Each pass propagates scores between blocks with a join, then solves each block locally in a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    zeroifnull,
    zip_with,
)

from chatdigest.functions.literals import literal
from chatdigest.operators.joins import salted_lookup
from chatdigest.operators.ordered import with_preceding_sum
from chatdigest.sources.scratch import materialize

_ANDERSON_HISTORY_SIZE = 8


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    block_size: int = 2_000_000,
    max_passes: int = 300,
) -> DataFrame:
    """Compute the PageRank ``score`` of nodes ``(node, community)`` from distinct edges ``(source, target, weight)``.

    Communities are only a partitioning hint and don't affect the result. There are at least as many blocks
    as cores, and each holds at most about ``block_size`` nodes and edges combined. Iteration stops once a pass
    changes the scores by at most ``tolerance`` of their total. Raises ``RuntimeError`` after ``max_passes``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1")
    node_blocks = materialize(assign_blocks(nodes, edges, block_size))
    transitions = materialize(_build_transitions(edges, node_blocks, damping))
    intra_block = transitions.filter(col("block") == col("target_block"))
    cross_block = transitions.filter(col("block") != col("target_block"))

    accelerator = _AndersonAccelerator()
    state = accelerator.with_empty_history(node_blocks)
    for _ in range(max_passes):
        estimate = state.withColumn("score", accelerator.start)
        state = materialize(
            _solve_blocks(
                estimate,
                _compute_cross_block_inflows(estimate, cross_block),
                intra_block,
            )
        )
        total, residual = accelerator.learn(state)
        if not residual or residual <= tolerance * total:
            return state.select(
                "node", (col("results")[0] / lit(total or 1.0)).alias("score")
            )
    raise RuntimeError(f"PageRank hasn't converged after {max_passes} passes")


class _AndersonAccelerator:
    """Anderson acceleration: each pass starts from the combination of past results that minimises the residual.

    Each node's row stores its recent ``results`` and residuals (``changes``); the driver holds only dot products.
    """

    def __init__(self):
        self.start = lit(1.0)
        self._products = np.zeros((0, 0))

    @staticmethod
    def with_empty_history(nodes: DataFrame) -> DataFrame:
        return nodes.withColumns(
            dict.fromkeys(["results", "changes"], literal([], "array<double>"))
        )

    def learn(self, state: DataFrame) -> tuple[float, float]:
        """Update the next pass's starting estimate. Return the latest total score and the residual's L1 norm."""
        dot_exprs = (
            f"sum(changes[0] * get(changes, {lag}))"
            for lag in range(_ANDERSON_HISTORY_SIZE)
        )
        ((total, residual, *dots),) = state.selectExpr(
            "sum(results[0])", "sum(abs(changes[0]))", *dot_exprs
        ).collect()
        if residual:
            gram = self._products = np.pad(self._products, (1, 0))[
                :_ANDERSON_HISTORY_SIZE, :_ANDERSON_HISTORY_SIZE
            ]
            gram[0, :] = gram[:, 0] = dots[: len(gram)]
            norms = np.sqrt(gram.diagonal())
            cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
            weights = np.linalg.solve(cosines, 1 / norms) / norms
            coeffs = literal((weights / weights.sum()).tolist(), "array<double>")
            self.start = aggregate(
                zip_with("results", coeffs, lambda a, b: a * b),
                lit(0.0),
                lambda a, b: a + b,
            )
        return total, residual


def assign_blocks(nodes: DataFrame, edges: DataFrame, block_size: int) -> DataFrame:
    """Return each node with its ``block``, its out-degree (``links``) and its total ``outgoing`` weight."""
    by_source = edges.groupBy(col("source").alias("node"))
    degrees = nodes.join(
        by_source.agg(count("*").alias("links"), F.sum("weight").alias("outgoing")),
        "node",
        "left",
    )
    offsets = with_preceding_sum(
        degrees, [], ["community", "node"], zeroifnull("links") + 1, "before", "total"
    )
    size = least(
        col("total") / nodes.sparkSession.sparkContext.defaultParallelism,
        lit(block_size),
    )
    return offsets.select(
        "node", floor(col("before") / size).alias("block"), "links", "outgoing"
    ).fillna(0, "links")


def _build_transitions(
    edges: DataFrame, node_blocks: DataFrame, damping: float
) -> DataFrame:
    """Return each edge with its damped transition probability (``share``) and its source and target blocks."""
    targets = node_blocks.select(
        col("node").alias("target"), col("block").alias("target_block")
    )
    sources = node_blocks.withColumnRenamed("node", "source")
    with_source = salted_lookup(
        edges, sources, ["source"], ["target"], size_column="links"
    )
    share = (damping * col("weight") / col("outgoing")).alias("share")
    return salted_lookup(
        with_source.select("source", "target", "block", share),
        targets,
        ["target"],
        ["source"],
    )


def _compute_cross_block_inflows(state: DataFrame, cross_block: DataFrame) -> DataFrame:
    """Sum each node's contributions from other blocks into a row flagged ``outside``, with the total as ``share``."""
    scores = state.selectExpr("node AS source", "score", "links")
    contributions = salted_lookup(
        cross_block, scores, ["source"], ["target"], size_column="links"
    )
    inflows = contributions.groupBy("target_block", "target").agg(
        expr("sum(share * score) AS share")
    )
    return inflows.selectExpr(
        "target_block AS block",
        "target AS source",
        "target",
        "share",
        "true AS outside",
    )


def _solve_blocks(
    state: DataFrame, inflows: DataFrame, intra_block: DataFrame
) -> DataFrame:
    """Solve each block with its inflows held fixed, and prepend the converged score to each node's history."""
    history_size = _ANDERSON_HISTORY_SIZE

    def solve_block(nodes: pa.Table, edges: pa.Table) -> pa.Table:
        source, target = (
            pc.index_in(edges[endpoint], nodes["node"]).to_numpy()
            for endpoint in ("source", "target")
        )
        share = edges["share"].to_numpy()
        is_inflow = edges["outside"].to_numpy()
        score = delta = 1.0 + np.bincount(target, share * is_inflow, len(nodes))
        while np.abs(delta).max() > 1e-13:
            delta = np.bincount(target, share * ~is_inflow * delta[source], len(nodes))
            score = score + delta
        result = nodes.select(["node", "block", "links"])
        for name, latest in {
            "results": score,
            "changes": score - nodes["score"].to_numpy(),
        }.items():
            previous = pc.list_flatten(nodes[name]).to_numpy().reshape(len(nodes), -1)
            history = np.column_stack([latest, previous])[:, :history_size]
            offsets = np.arange(len(nodes) + 1, dtype=np.int32) * history.shape[1]
            result = result.append_column(
                name, pa.ListArray.from_arrays(offsets, history.ravel())
            )
        return result

    transitions = inflows.union(
        intra_block.selectExpr("block", "source", "target", "share", "false")
    )
    schema = "node bigint, block bigint, links bigint, results array<double>, changes array<double>"
    return (
        state.groupBy("block")
        .cogroup(transitions.groupBy("block"))
        .applyInArrow(solve_block, schema)
    )
