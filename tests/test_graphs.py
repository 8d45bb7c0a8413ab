"""Tests for graph operators against exact reference solutions."""

from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from poolstay.operators.graphs import connected_components, page_rank
from poolstay.plans.wallets import pool_migration_rank
from poolstay.session import checkpoint
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    frame,
    physical_plan,
    to_sorted_tuples,
)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_edges = [(node, node + 1) for node in range(999)]
    star_edges = [(node, 1000) for node in range(1001, 2000)]
    cycle_edges = [
        (2000 + offset, 2000 + (offset + 1) % 1000) for offset in range(1000)
    ]
    labels = to_sorted_tuples(
        connected_components(
            frame(
                spark,
                path_edges + star_edges + cycle_edges + path_edges[:5],
                "a int, b int",
            )
        )
    )
    assert [node for node, _ in labels] == list(range(3000))
    assert (
        len({label for _, label in labels})
        == len({(node // 1000, label) for node, label in labels})
        == 3
    )


def solve_page_rank(nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    transitions = np.where(weights.any(axis=0), weights, 1)
    n_nodes = len(nodes)
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(n_nodes, 0.15 / n_nodes),
    )


def test_page_rank_handles_closed_cycles_and_dangling_and_isolated_nodes(spark):
    rng = Random(1)
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 5),
        *((source, rng.randrange(3, 12), 2) for source in range(2, 9)),
    ]
    nodes = list(range(14))
    scores = page_rank(
        frame(spark, zip(nodes), "node int"),
        frame(spark, edges, "source int, target int, weight int"),
    )
    assert_same_rows(scores, zip(nodes, solve_page_rank(nodes, edges)), tolerance=1e-8)


def test_page_rank_iterations_do_not_broadcast(spark):
    nodes, edges = [0, 1, 2], [(0, 1, 1), (1, 2, 1)]
    graph = frame(spark, zip(nodes), "node int"), frame(
        spark, edges, "source int, target int, weight int"
    )
    with patch(
        "poolstay.operators.graphs.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        assert_same_rows(
            page_rank(*graph), zip(nodes, solve_page_rank(nodes, edges)), tolerance=1e-8
        )
    plans = "".join(
        physical_plan(call.args[0]) for call in checkpoint_spy.call_args_list
    )
    assert "Join" in plans and "Broadcast" not in plans


@pytest.mark.parametrize("exports", ["sample", "awkward"])
def test_pool_migration_rank_matches_exact_page_rank(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    pools = sorted(
        {
            row[:2]
            for row in to_sorted_tuples(run_reference_sql("lp_positions", export_dir))
        }
    )
    edges = [
        (row[:2], row[2:4], row[4])
        for row in to_sorted_tuples(
            run_reference_sql("pool_migration_flows", export_dir)
        )
    ]
    expected = [
        (
            *pool,
            sum(n for _, target, n in edges if target == pool),
            sum(n for source, _, n in edges if source == pool),
            score,
        )
        for pool, score in zip(pools, solve_page_rank(pools, edges))
    ]
    assert_same_rows(pool_migration_rank(spark, export_dir), expected, tolerance=1e-8)
