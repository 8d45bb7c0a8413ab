import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from poolstay.llm import queries
from poolstay.llm.embedding_dedup import (
    LshConfig,
    compute_probe_buckets,
    find_similar_vectors,
)
from tests.llm.support import (
    assert_rows_equal,
    reference_connected_components,
    make_df_with_conflicting_columns,
)


def table(spark, rows):
    ids, vectors, labels = zip(*rows) if rows else ((), (), ())
    return make_df_with_conflicting_columns(
        spark,
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(vectors, pa.list_(pa.float64())),
        label=pa.array(labels, pa.int32()),
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(ids, vectors, labels):
    adjacency = (
        l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    component_ids = reference_connected_components(
        ids, np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, int(n) - 1, component_id, i == component_id)
        for i, n, component_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]


def test_lsh_buckets_collide_at_threshold_but_not_for_orthogonal_vectors():
    rng = np.random.default_rng(0)
    for dim in (3, 64, 200):
        base, noise = l2_normalise(rng.normal(size=(1000, dim))), rng.normal(
            size=(1000, dim)
        )
        orthogonal = l2_normalise(
            noise - (noise * base).sum(axis=1, keepdims=True) * base
        )
        similar = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
        a, b, c = (
            compute_probe_buckets(vectors, np.zeros(1000, np.int64), LshConfig())
            for vectors in (base, similar, orthogonal)
        )
        assert ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any(
            axis=(1, 2)
        ).mean() >= 0.999
        assert not (a[:, :, :1] == c).any()


def test_counts_large_near_duplicate_cluster_in_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 48))
    vectors = (
        centres[np.maximum(rng.integers(-30, 40, 400), 0)]
        + rng.normal(size=(400, 48)) * 0.13
    )
    vectors[300:] = vectors[rng.integers(0, 5, 100)]
    ids = rng.permutation(400).tolist()
    labels = rng.integers(0, 2, 400).tolist()
    result_df = find_similar_vectors(
        table(spark, list(zip(ids, vectors, labels))),
        hashing=LshConfig(block_vectors=16),
    )
    assert_rows_equal(result_df, brute_force_dedup(ids, vectors, labels))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    singleton_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singleton_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
    ]
    singleton_rows += [
        (23, [1.0, 2.0, 0.0], 1),
        (24, [-1.0, -2.0], 1),
        (25, [1.0] * 5000, 1),
    ]
    parallel_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected = [(i, 0, i, True) for i, _, _ in singleton_rows] + [
        (i, 3, 30, i == 30) for i, _, _ in parallel_rows
    ]
    assert_rows_equal(
        find_similar_vectors(table(spark, singleton_rows + parallel_rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus):
    embeddings = pq.read_table(f"{corpus}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(
        embeddings["vec_id"], np.array(embeddings["embedding"]), embeddings["label"]
    )
    assert_rows_equal(queries.near_duplicate_vectors(spark, corpus), expected)
