"""Tests for the graph algorithms against reference solutions."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatdigest.operators.graphs import connected_components, find_roots
from chatdigest.operators.page_rank import page_rank, assign_blocks
from chatdigest.plans.threads import sender_influence
from tests.support import read_rows, sorted_rows


def table(spark, names, rows):
    columns = [pa.array(values, "int64") for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=names.split()))


def solve_page_rank(nodes, edge_weights):
    """Compute the PageRank fixed point by solving a linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15)) / len(nodes)
        )
    )


def test_find_roots_handles_deep_wide_and_malformed_trees(spark, as_if_large):
    rng = random.Random(1)
    parents = {(1, node): node - 1 for node in range(300)}
    parents |= {(2, node): 0 for node in range(100)}
    for node in rng.sample(range(-99, 99), 180):
        parents[3, node] = rng.choice([None, *range(node - 9, node + 3)])
    expected = {}
    for (scope, node), parent in sorted(parents.items()):
        root, depth = expected.get((scope, parent), (node, -1))
        expected[scope, node] = root, depth + 1
    edges_df = table(
        spark, "scope node parent", [(*key, parent) for key, parent in parents.items()]
    )
    assert sorted_rows(find_roots(edges_df, block_size=40)) == [
        (*key, *value) for key, value in expected.items()
    ]


def test_connected_components_of_shuffled_path_star_and_cycle(spark, as_if_large):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((2**60, leaf) for leaf in range(100, 130)),
        (-3, -2),
        (-2, -1),
        (-1, -3),
        (-2, -3),
    ]
    expected = {
        **dict.fromkeys(path, 0),
        **dict.fromkeys([*range(100, 130), 2**60], 100),
        -3: -3,
        -2: -3,
        -1: -3,
    }
    assert sorted_rows(connected_components(table(spark, "a b", edges))) == sorted(
        expected.items()
    )


def test_page_rank_across_blocks_with_hub_closed_cycles_and_dangling_nodes(
    spark, as_if_large
):
    edge_weights = {(0, node): node for node in range(1, 12)}
    edge_weights |= {(1, 2): 1, (2, 1): 1, (3, 4): 2, (4, 5): 1, (5, 3): 1, (6, 0): 3}
    edges_df = table(
        spark,
        "source target weight",
        [(*edge, weight) for edge, weight in edge_weights.items()],
    )
    scores_df = page_rank(
        spark.range(14).selectExpr("id AS node", "id div 5 AS community"),
        edges_df,
        block_size=6,
    )
    assert dict(sorted_rows(scores_df)) == pytest.approx(
        solve_page_rank(range(14), edge_weights), rel=1e-8
    )


def test_small_graph_has_block_per_core_and_non_convergence_raises(spark):
    nodes_df = spark.range(400).selectExpr("id AS node", "0 AS community")
    edges_df = spark.range(399).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight"
    )
    assert (
        len(set(sorted_rows(assign_blocks(nodes_df, edges_df, 10**6), "block")))
        >= spark.sparkContext.defaultParallelism
    )
    with pytest.raises(RuntimeError, match="hasn't converged"):
        page_rank(nodes_df, edges_df, max_passes=1)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_sender_influence_matches_exact_page_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    posts = {}
    for update in sorted(
        read_rows(data_dir, "bot_updates"), key=lambda row: row["update_id"]
    ):
        post = update["message"] or {}
        key = (post.get("chat") or {}).get("id"), post.get("message_id")
        if None not in key:
            posts.setdefault(
                key, ((post["from_user"] or {}).get("id"), post["reply_to_message_id"])
            )
    reply_edges = [
        (sender, posts[chat_id, parent_id][0])
        for (chat_id, message_id), (sender, parent_id) in posts.items()
        if (chat_id, parent_id) in posts and parent_id < message_id
    ]
    edge_weights = Counter(
        edge for edge in reply_edges if None not in edge and edge[0] != edge[1]
    )
    senders = sorted({sender for sender, _ in posts.values()} - {None})
    replies_received = Counter(target for _, target in edge_weights.elements())

    result = sender_influence(spark, data_dir).toArrow()
    assert sorted_rows(result, "id_sender", "replies_received") == [
        (sender, replies_received[sender]) for sender in senders
    ]
    assert dict(sorted_rows(result, "id_sender", "influence")) == pytest.approx(
        solve_page_rank(senders, edge_weights), rel=1e-8
    )
