"""Near-duplicate detection for embeddings using cross-polytope LSH.

Each hash applies a pseudo-random rotation (three rounds of random sign flips and a fast Hadamard
transform) and returns the nearest signed axis (Andoni et al., "Practical and optimal LSH for angular
distance", 2015). In each table, several such hashes determine a vector's *home* bucket. With
multi-probing, it also probes the buckets where one hash is replaced by its second-nearest axis.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs
from poolstay.llm.batches import (
    BatchColumns,
    from_list_array,
    map_batches,
    to_list_array,
)
from poolstay.llm.classes import assign_component_ids
from poolstay.llm.storage import Materializer, materialize, temporary_tables
from poolstay.llm.words import mix64
from poolstay.operators.joins import lookup_join, union_by_name

_AXES = 64
_IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class LshConfig:
    """LSH index parameters. The defaults miss fewer than 1 in 10,000 pairs at a cosine similarity of 0.98.

    A lower threshold needs more ``tables``. Each additional hash per table makes buckets 128 times
    smaller. Buckets of any size are compared in blocks of about ``block_vectors`` vectors.
    """

    tables: int = 8
    hashes_per_table: int = 3
    block_vectors: int = 256
    seed: int = 0


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.98, hashing: LshConfig = LshConfig()
) -> DataFrame:
    """Cluster rows ``(vec_id, embedding, label)`` with the same label and cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows matched directly), ``component_id`` (the
    minimum id in the connected component) and ``kept``. Every candidate pair is verified in double
    precision, so there are no false positives. Identical vectors are indexed once, and the pairs in a
    large bucket are counted without being emitted.

    The output has one row per input row, so empty input gives empty output. Other columns are ignored.
    A row matches nothing and is kept if its id or label is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite value. Vectors of different dimensions never match. Duplicate
    rows match each other.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    rows = vectors.select(
        "label", "embedding", *alias_exprs(vec_id="cast(vec_id AS bigint)")
    )
    valid_rows = rows.filter(_IS_VALID_VECTOR)
    with temporary_tables(vectors.sparkSession) as store:
        distinct = valid_rows.groupBy("label", "embedding").agg(
            *alias_exprs(copies="count(*)", first_id="min(vec_id)")
        )
        nodes = store(
            distinct.select("*", *alias_exprs(node="monotonically_increasing_id()"))
        )
        tiles = _build_tiles(nodes, hashing, store)
        matches = store(
            map_batches(
                tiles,
                partial(_verify_candidates, threshold, hashing),
                "node long, partners long, root long",
            )
        )
        match_counts = matches.groupBy("node").agg(
            *alias_exprs(partners="sum(partners)")
        )
        components = assign_component_ids(
            nodes.select("node", "first_id"),
            matches.select(*alias_exprs(a="node", b="root")),
        )
        node_results = nodes.join(components.drop("first_id"), "node").join(
            match_counts, "node", "left"
        )
        clustered = lookup_join(valid_rows, node_results, ["label", "embedding"])
        clustered = clustered.select(
            "vec_id",
            *alias_exprs(n_links="copies - 1 + coalesce(partners, 0)"),
            "component_id",
        )
        invalid_rows = rows.filter(f"({_IS_VALID_VECTOR}) IS NOT TRUE").select(
            "vec_id", *alias_exprs(n_links="0L", component_id="vec_id")
        )
        return materialize(
            clustered.unionByName(invalid_rows).select(
                "*", *alias_exprs(kept="vec_id <=> component_id")
            )
        )


def compute_probe_buckets(
    vectors: np.ndarray, scopes: np.ndarray, hashing: LshConfig
) -> np.ndarray:
    """Return each vector's probe buckets per table, home bucket first. Different ``scopes`` share no buckets."""
    n_vectors, dim = vectors.shape
    padded = np.zeros((max(_AXES, 1 << (dim - 1).bit_length()), n_vectors), np.float32)
    padded[:dim] = _rescale_vectors(vectors).T
    rng = np.random.default_rng(hashing.seed)
    buckets = np.empty(
        (n_vectors, hashing.tables, hashing.hashes_per_table + 1), np.uint64
    )
    for table in range(hashing.tables):
        bucket_ids = np.tile(
            mix64(mix64(scopes.view(np.uint64)) + np.uint64(table)),
            (hashing.hashes_per_table + 1, 1),
        )
        for probe in range(1, hashing.hashes_per_table + 1):
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (3, len(padded), 1)):
                rotated = _hadamard_transform(rotated * signs)
            projections = np.concatenate(
                [rotated[:_AXES].T, -rotated[:_AXES].T], axis=1
            )
            axes = np.tile(projections.argmax(axis=1), (len(bucket_ids), 1))
            projections[np.arange(n_vectors), axes[0]] = -np.inf
            axes[probe] = projections.argmax(axis=1)
            bucket_ids = mix64(bucket_ids + axes.astype(np.uint64))
        buckets[:, table] = bucket_ids.T
    return buckets.view(np.int64)


def _hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column in place."""
    for level in range(len(columns).bit_length() - 1):
        upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to roughly unit magnitude by a power of two, avoiding both rounding error and overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _hash_batch(hashing: LshConfig, batch: pa.RecordBatch) -> BatchColumns:
    offsets, values = from_list_array(batch["embedding"])
    dims = np.diff(offsets)
    n_probes = hashing.tables * (hashing.hashes_per_table + 1)
    buckets = np.empty((batch.num_rows, n_probes), np.int64)
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        vectors = values.to_numpy()[offsets[indices, None] + np.arange(dim)]
        buckets[indices] = compute_probe_buckets(
            vectors, batch["scope"].to_numpy()[indices], hashing
        ).reshape(-1, n_probes)
    return {
        "node": batch["node"],
        "buckets": to_list_array(
            np.arange(batch.num_rows + 1) * n_probes, buckets.ravel()
        ),
    }


def _build_tiles(
    nodes: DataFrame, hashing: LshConfig, store: Materializer
) -> DataFrame:
    """Split verification into tiles: rows with a ``bucket`` and one or two blocks of its ``members``.

    Vectors are shuffled only to buckets that have multiple entries and are some vector's home bucket.
    """
    scoped = nodes.select(
        "node", "embedding", *alias_exprs(scope="xxhash64(label, size(embedding))")
    )
    hashed = store(
        map_batches(
            scoped, partial(_hash_batch, hashing), "node long, buckets array<long>"
        )
    )
    entries = hashed.selectExpr("node", "posexplode(buckets) AS (probe, bucket)")
    bucket_sizes = entries.groupBy("bucket").agg(
        *alias_exprs(
            size="count(*)",
            homes=f"count_if(probe % {hashing.hashes_per_table + 1} = 0)",
        )
    )
    n_blocks_sql = f"ceil(size / {hashing.block_vectors})"
    candidate_buckets = bucket_sizes.filter("size > 1 AND homes > 0").select(
        "bucket", *alias_exprs(n_blocks=n_blocks_sql)
    )
    blocks = store(
        lookup_join(entries.drop("probe"), candidate_buckets, ["bucket"])
        .join(nodes.join(hashed, "node"), "node")
        .groupBy(
            "bucket", "n_blocks", *alias_exprs(block="pmod(xxhash64(node), n_blocks)")
        )
        .agg(
            *alias_exprs(
                members="collect_list(struct(node, copies, buckets, embedding))"
            )
        )
    )
    left_blocks = blocks.filter("block > 0").select(
        "bucket", "members", *alias_exprs(other="explode(sequence(0, block - 1))")
    )
    block_pairs = left_blocks.join(
        blocks.select("bucket", *alias_exprs(other="block", others="members")),
        ["bucket", "other"],
    )
    block_pairs = block_pairs.select(
        "bucket", *alias_exprs(members="concat(members, others)", split="size(members)")
    )
    return union_by_name([blocks.select("bucket", "members"), block_pairs])


def _verify_candidates(
    threshold: float, hashing: LshConfig, batch: pa.RecordBatch
) -> BatchColumns:
    """Return each matched node's match count (``partners``) and component ``root`` within each tile.

    A pair that collides in several buckets is counted only in the one with the smallest id.
    """
    offsets, members = from_list_array(batch["members"])
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    probes = (
        members.field("buckets")
        .flatten()
        .to_numpy()
        .reshape(len(nodes), hashing.tables, -1)
    )
    value_offsets, values = from_list_array(members.field("embedding"))
    values = values.to_numpy()
    match_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for bucket, split, start, end in zip(
        batch["bucket"].to_pylist(), batch["split"].to_pylist(), offsets, offsets[1:]
    ):
        vectors = _rescale_vectors(
            values[value_offsets[start] : value_offsets[end]].reshape(end - start, -1)
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        is_home_bucket = (probes[start:end, :, 0] == bucket).any(axis=1)
        is_similar = (
            vectors[:split] @ vectors[split:].T / np.outer(norms[:split], norms[split:])
            >= threshold
        )
        a, b = np.nonzero(
            is_similar & (is_home_bucket[:split, None] | is_home_bucket[split:])
        )
        b += split or 0
        a, b = _deduplicate_bucket_pairs(bucket, probes[start:end], a[a < b], b[a < b])
        if len(a):
            np.add.at(
                match_counts, start + np.append(a, b), copies[start + np.append(b, a)]
            )
            roots[start:end] = nodes[start + _label_components(a, b, end - start)]
    has_match = match_counts > 0
    return {
        "node": nodes[has_match],
        "partners": match_counts[has_match],
        "root": roots[has_match],
    }


def _deduplicate_bucket_pairs(
    bucket: int, probes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs where either vector probes a home bucket of the other whose id is smaller than ``bucket``."""
    for _ in range(2):
        home_buckets = probes[a, :, :1]
        is_first_collision = ~(
            (probes[b] == home_buckets) & (home_buckets < bucket)
        ).any(axis=(1, 2))
        a, b = b[is_first_collision], a[is_first_collision]
    return a, b


def _label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the minimum index in its connected component, given edges ``(a, b)``."""
    labels = np.arange(n_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, np.append(a, b), labels[np.append(b, a)])
        labels = labels[labels]
    return labels
