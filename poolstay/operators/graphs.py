"""Connected components and PageRank as iterative joins, with checkpoints to truncate the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs
from poolstay.operators.joins import lookup_join, union_by_name
from poolstay.session import checkpoint, materialise_as_parquet

_STEPS_PER_CHECKPOINT = 6
_MAX_CHECKPOINTS = 500


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)`` and return ``(node, component)`` rows.

    Each iteration contracts every node into its neighbour with the smallest hash, using a new hash seed.
    The graph shrinks by a constant factor regardless of its shape, so even long chains take O(log n)
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    leader_mappings: list[DataFrame] = []
    edges = checkpoint(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders = checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
        for endpoint in ("a", "b"):
            edges_with_leader = lookup_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges_with_leader.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        edges = materialise_as_parquet(_normalize_edges(edges))
        leader_mappings.append(leaders)

    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for leaders in reversed(leader_mappings):
        resolved_leaders = lookup_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = resolved_leaders.select(
            "node", *alias_exprs(leader="coalesce(final, leader)")
        )
    return labels.toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank for ``nodes (node)`` and ``edges (source, target, weight)`` as ``(node, score)`` rows.

    A dangling node (one with no outgoing edges) distributes its score uniformly. Up to a normalising factor,
    the scores solve ``x = 1 + damping * received(x)``, which needs no global sum, so several iterations can
    run in one query plan. Iteration stops when no score's relative change exceeds ``tolerance``.

    All joins are shuffle joins, because a broadcast would send edges or scores through the driver on every iteration.
    """
    out_weights = (
        edges.groupBy("source")
        .agg(*alias_exprs(outgoing="sum(weight)"))
        .hint("shuffle_hash")
    )
    share = f"{damping}D * weight / outgoing"
    weighted_edges = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", *alias_exprs(share=share)
    )
    # Zero-weight self-loops keep every node in each iteration and carry its previous score forward.
    self_loops = lookup_join(
        nodes.select(*alias_exprs(source="node", target="node")),
        out_weights,
        ["source"],
        "left",
    ).select(
        "source",
        "target",
        *alias_exprs(share="0D", lost=f"if(outgoing IS NULL, 1, 1 - {damping}D)"),
    )
    transitions = materialise_as_parquet(union_by_name([weighted_edges, self_loops]))

    scores = checkpoint(nodes.select(*alias_exprs(source="node", score="1D")))
    for _ in range(_MAX_CHECKPOINTS):
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _propagate_scores(transitions, scores)
        scores = checkpoint(scores)
        stats = scores.agg(
            *alias_exprs(
                change="max(abs(1 - previous / score))",
                total="sum(score)",
                balance="count(*) / sum(lost * score)",
            )
        ).first()
        if stats.change is None or stats.change <= tolerance:
            return scores.select(
                *alias_exprs(node="source", score=f"score / {stats.total or 1!r}D")
            )
        # At the fixed point, the score lost to damping and dangling nodes equals what the constant term adds.
        # Rescaling to that balance removes the slowest-decaying error component.
        scores = scores.select(
            "source", *alias_exprs(score=f"score * {stats.balance!r}D")
        )
    raise ArithmeticError(
        f"PageRank did not converge in {_MAX_CHECKPOINTS * _STEPS_PER_CHECKPOINT} steps"
    )


def _propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    contributions = lookup_join(
        transitions, scores.select("source", "score").hint("shuffle_hash"), ["source"]
    ).drop("source")
    return contributions.groupBy(*alias_exprs(source="target")).agg(
        *alias_exprs(
            score="1 + sum(share * score)",
            previous="max(if(lost IS NULL, NULL, score))",
            lost="max(lost)",
        )
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(*alias_exprs(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"least(struct(xxhash64({seed}, a) AS draw, a AS node), struct(xxhash64({seed}, b) AS draw, b AS node))"
    candidates = edges.select(
        *alias_exprs(offer=min_hash_endpoint, node="explode(array(a, b))")
    )
    return candidates.groupBy("node").agg(*alias_exprs(leader="min(offer).node"))
