"""Clustering of near duplicates by connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs
from poolstay.operators.graphs import connected_components
from poolstay.operators.joins import lookup_join


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` reachable from each row's ``node`` via ``edges (a, b)``."""
    labelled = lookup_join(nodes, connected_components(edges), ["node"], "left")
    labelled = labelled.select(
        *nodes.columns, *alias_exprs(component="coalesce(component, node)")
    )
    component_ids = labelled.groupBy("component").agg(
        *alias_exprs(component_id="min(first_id)")
    )
    return lookup_join(labelled, component_ids, ["component"]).drop("component")
